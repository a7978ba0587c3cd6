"""Streaming jobs that serve forecast requests and monitor forecast error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.columns import (
    AMOUNT,
    DAY,
    FORECAST_COLUMNS,
    ATM_ID,
    KEY_COLUMNS,
    PREDICTED_AMOUNT,
    SEQ,
)
from tillcast.functions.numbers import (
    floor_at_zero,
    mean_absolute_error,
    non_negative_or_zero,
    root_mean_square,
)
from tillcast.models.catalog import SES, Baseline
from tillcast.operators.forecast import (
    distinct_requests,
    finalize_forecast,
    select_model_levels,
)
from tillcast.operators.standardize import drop_null_keys, rejected_reports, typed_rows
from tillcast.session import checkpoint_dataframe
from tillcast.sources.publications import Publication
from tillcast.sources.tables import Table
from tillcast.streaming.runner import each_batch

# Maps the actual and predicted amount columns to the column holding their source row's seq.
_SEQ_COLUMN_BY_MEASURE = {AMOUNT: "actual_seq", PREDICTED_AMOUNT: "forecast_seq"}


def serve_requests(
    requests: DataFrame, params: DataFrame, output: str, model: Baseline = SES
) -> DataStreamWriter:
    """Append one forecast per requested ATM-day to ``answers``, and requests with missing keys to ``bad_requests``."""
    levels = select_model_levels(params, model).withColumn("modelled", F.lit(True))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        Table(batch_df.sparkSession, f"{output}/bad_requests").append(
            rejected_reports(batch_df), batch_label
        )
        forecasts = finalize_forecast(
            distinct_requests(batch_df).join(levels, ATM_ID, "left")
        ).fillna(False)
        table = Table(batch_df.sparkSession, f"{output}/answers", key=(DAY, ATM_ID))
        table.insert_new(forecasts.select(*FORECAST_COLUMNS, "modelled"), batch_label)

    return each_batch(requests, output, "answers", process_batch)


def _get_latest_amounts(rows: DataFrame) -> DataFrame:
    """Return the latest actual and predicted amounts for each ATM-day, each chosen by its highest seq."""
    latest_exprs = (
        F.max_by(amount_col, seq_col).alias(amount_col)
        for amount_col, seq_col in _SEQ_COLUMN_BY_MEASURE.items()
    )
    return rows.groupBy(*KEY_COLUMNS).agg(
        *latest_exprs,
        *(F.max(seq_col).alias(seq_col) for seq_col in _SEQ_COLUMN_BY_MEASURE.values()),
    )


def _compute_daily_scores(latest_amounts: DataFrame) -> DataFrame:
    error = floor_at_zero(AMOUNT) - non_negative_or_zero(PREDICTED_AMOUNT)
    return (
        latest_amounts.dropna(subset=[AMOUNT, _SEQ_COLUMN_BY_MEASURE[PREDICTED_AMOUNT]])
        .groupBy(DAY)
        .agg(
            F.count("*").alias("n_pairs"),
            root_mean_square(error).alias("rmse_kwd"),
            mean_absolute_error(error).alias("mae_kwd"),
        )
    )


def monitor_error(
    actuals: DataFrame, forecasts: DataFrame, output: str
) -> DataStreamWriter:
    """Maintain daily forecast error metrics in ``scores`` as actuals and forecasts arrive or are restated.

    A stream-stream join cannot retract an emitted row, so both streams are merged into the ``standing``
    state table, from which the dates affected by each batch are rescored. With one row per day, ``scores``
    is small enough to overwrite in full.
    """

    def prepare_stream(rows: DataFrame, amount_col: str) -> DataFrame:
        return drop_null_keys(typed_rows(rows, [amount_col])).withColumnRenamed(
            SEQ, _SEQ_COLUMN_BY_MEASURE[amount_col]
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        state_table = Table(
            batch_df.sparkSession, f"{output}/standing", key=(DAY, ATM_ID)
        )
        scores = Publication(batch_df.sparkSession, f"{output}/scores")
        updates = checkpoint_dataframe(_get_latest_amounts(batch_df))
        state_table.merge(updates, _get_latest_amounts, batch_label)
        affected_dates = updates.select(DAY).distinct()
        new_scores = _compute_daily_scores(state_table.read(matching=affected_dates))
        scores.replace(
            (
                new_scores.union(scores.read().join(affected_dates, DAY, "left_anti"))
                if scores.exists()
                else new_scores
            ),
            batch_label,
        )

    combined_stream = prepare_stream(actuals, AMOUNT).unionByName(
        prepare_stream(forecasts, PREDICTED_AMOUNT), allowMissingColumns=True
    )
    return each_batch(combined_stream, output, "scores", process_batch)
