"""Fit the last-value and moving-average models, alone or together with exponential smoothing.

All take a ``training_history``. They intentionally handle duplicate days differently: the last-value and
moving-average models treat a later report as a restatement, while smoothing uses every report.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, COUNT, DAY, ATM_ID, SEQ
from tillcast.functions.numbers import finite_or_null, non_negative_or_zero
from tillcast.models.catalog import MOVING_AVERAGE, NAIVE, SES
from tillcast.models.smoothing import fit_ses
from tillcast.operators.daily import keep_last
from tillcast.operators.ordering import latest_n_rows
from tillcast.operators.skew import join_lookup

AVERAGE_WINDOW = 14
_BLOCK_DAYS = 32


def recent_reports(history: DataFrame, n_days: int = AVERAGE_WINDOW) -> DataFrame:
    """Return all reports from each machine's latest ``n_days`` reported days, plus at most a month of earlier ones.

    Reported days are counted with one bitmap per calendar block, which avoids sorting or shuffling the history.
    """
    epoch_day = F.unix_date(DAY)
    block = F.floor(epoch_day / _BLOCK_DAYS)
    bit = F.pmod(epoch_day, F.lit(_BLOCK_DAYS))
    day_bitmap = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    n_later_days = F.sum("n_days").over(
        Window.partitionBy(ATM_ID).orderBy(F.desc("block"))
    ) - F.col("n_days")
    start_blocks_df = (
        history.groupBy(ATM_ID, block.alias("block"))
        .agg(F.bit_count(day_bitmap).alias("n_days"))
        .withColumn("needed", n_later_days < n_days)
        .filter("needed")
        .groupBy(ATM_ID)
        .agg(F.min("block").alias("start"))
    )
    return (
        join_lookup(history, start_blocks_df, [ATM_ID], [DAY])
        .filter(block >= F.col("start"))
        .select(*history.columns)
    )


def fit_naive(history: DataFrame) -> DataFrame:
    """Return each machine's amount and count from the last report of its latest day."""
    latest_df = history.groupBy(ATM_ID).agg(
        F.max(F.struct(DAY, SEQ, AMOUNT, COUNT)).alias("last")
    )
    return latest_df.select(
        ATM_ID,
        F.col("last")[AMOUNT].alias(NAIVE.amount),
        F.col("last")[COUNT].alias(NAIVE.count),
    )


def fit_moving_average(history: DataFrame, window: int = AVERAGE_WINDOW) -> DataFrame:
    """Average each machine's amount and count over its latest ``window`` reported days, skipping missing days."""
    return (
        latest_n_rows(keep_last(history), window)
        .groupBy(ATM_ID)
        .agg(
            non_negative_or_zero(finite_or_null(F.avg(AMOUNT))).alias(
                MOVING_AVERAGE.amount
            ),
            non_negative_or_zero(finite_or_null(F.avg(COUNT))).alias(
                MOVING_AVERAGE.count
            ),
            F.lit(window).alias("window_size"),
            F.count("*").alias("n_used"),
        )
    )


FITTERS = {
    NAIVE.name: fit_naive,
    MOVING_AVERAGE.name: fit_moving_average,
    SES.name: fit_ses,
}


def train_all(history: DataFrame) -> dict[str, DataFrame]:
    """Fit all three baselines and return their parameter tables, keyed by model name."""
    return {name: fit(history) for name, fit in FITTERS.items()}


def join_model_params(models: dict[str, DataFrame]) -> DataFrame:
    """Join the parameter tables of all models into one row per machine."""
    return reduce(lambda left, right: left.join(right, ATM_ID), models.values())
