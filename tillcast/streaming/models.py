"""Streaming jobs that incrementally update models and features.

Each table has one row per ATM, holding the published values and the small, fixed-size state
needed to process the next micro-batch.
"""

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillcast.columns import AMOUNT, COUNT, DAY, ATM_ID, KEY_COLUMNS, SEQ, WITHDRAWALS
from tillcast.models.baselines import AVERAGE_WINDOW
from tillcast.models.catalog import MOVING_AVERAGE, NAIVE, SES
from tillcast.models.runs import RUN_COLUMNS, merge_runs, smooth_runs
from tillcast.models.smoothing import ALPHA_GRID, with_parameters
from tillcast.operators.daily import keep_last, merge_duplicates
from tillcast.operators.features import LAGS, MEAN_WINDOWS, min_periods
from tillcast.operators.ordering import latest_n_rows
from tillcast.operators.partitions import num_partitions_for_size
from tillcast.operators.standardize import (
    training_history,
    usable_reports,
    zero_fill_measures,
)
from tillcast.session import cached, checkpoint_dataframe
from tillcast.sources.tables import Table
from tillcast.streaming.runner import each_batch

_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


def _aggregate_recent_days(
    reports: DataFrame,
    output: str,
    table_name: str,
    retained_days: int,
    to_daily: Callable[[DataFrame], DataFrame],
    agg_exprs: list[Column],
) -> DataStreamWriter:
    """Maintain each ATM's latest daily rows in ``recent`` and aggregate them with ``agg_exprs``.

    An evicted day can never re-enter the window, so no older state is needed.
    The aggregates may use ``age``: the number of days from a row's date to the day after the ATM's latest date.
    """
    daily_columns = [name for name in reports.columns if name != ATM_ID]

    def aggregate_by_atm(daily_df: DataFrame) -> DataFrame:
        return (
            latest_n_rows(to_daily(daily_df.repartition(ATM_ID)), retained_days)
            .withColumn(
                "age", F.datediff(F.max(DAY).over(Window.partitionBy(ATM_ID)), DAY) + 1
            )
            .groupBy(ATM_ID)
            .agg(*agg_exprs, F.collect_list(F.struct(*daily_columns)).alias("recent"))
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        table = Table(batch_df.sparkSession, f"{output}/{table_name}", key=[ATM_ID])
        daily_df = latest_n_rows(to_daily(batch_df), retained_days).drop("recency")
        table.merge(
            daily_df,
            aggregate_by_atm,
            batch_label,
            unpack=lambda df: df.select(ATM_ID, F.inline("recent")),
        )

    return each_batch(reports, output, table_name, process_batch)


def baseline_models(
    feed: DataFrame, output: str, window: int = AVERAGE_WINDOW
) -> DataStreamWriter:
    """Maintain the naive and moving-average parameters in ``baseline_models``, consistent with batch training."""
    agg_exprs = [
        F.max(DAY).alias("last_dt"),
        F.max_by(AMOUNT, DAY).alias(NAIVE.amount),
        F.max_by(COUNT, DAY).alias(NAIVE.count),
        F.avg(AMOUNT).alias(MOVING_AVERAGE.amount),
        F.avg(COUNT).alias(MOVING_AVERAGE.count),
        F.count("*").alias("n_used"),
    ]
    return _aggregate_recent_days(
        training_history(feed), output, "baseline_models", window, keep_last, agg_exprs
    )


def next_day_features(feed: DataFrame, output: str) -> DataStreamWriter:
    """Maintain lags and trailing means in ``features`` for the day after each ATM's latest date."""
    age, amount = F.col("age"), F.col(AMOUNT)

    def trailing_mean(days: int) -> Column:
        return F.when(
            F.count_if(age <= days) >= min_periods(days),
            F.avg(F.when(age <= days, amount)),
        )

    features = {f"{AMOUNT}_lag{lag}": F.max(F.when(age == lag, amount)) for lag in LAGS}
    features |= {f"{AMOUNT}_ma{days}": trailing_mean(days) for days in MEAN_WINDOWS}
    agg_exprs = [
        F.date_add(F.max(DAY), 1).alias(DAY),
        *(
            F.coalesce(feature, F.lit(0.0)).alias(name)
            for name, feature in features.items()
        ),
    ]
    reports = zero_fill_measures(usable_reports(feed).select(*KEY_COLUMNS, AMOUNT))
    return _aggregate_recent_days(
        reports,
        output,
        "features",
        max(*LAGS, *MEAN_WINDOWS),
        merge_duplicates,
        agg_exprs,
    )


def _add_running_min_seq(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``earliest``, the running minimum of ``seq`` per ATM. The partition must be sorted by ATM."""
    prev_atm_id, prev_min_seq = None, _AFTER_ALL
    for batch in batches:
        seqs = batch[SEQ].fill_null(_AFTER_ALL).to_numpy().copy()
        if batch[ATM_ID][0].as_py() == prev_atm_id:
            seqs[0] = min(seqs[0], prev_min_seq)
        running_min = (
            pd.Series(seqs)
            .groupby(batch[ATM_ID].dictionary_encode().indices.to_numpy())
            .cummin()
            .to_numpy()
        )
        prev_atm_id = batch[ATM_ID][-1].as_py()
        prev_min_seq = running_min[-1]
        yield batch.append_column("earliest", pa.array(running_min))


def mark_late(history: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Add a ``late`` flag, true if the ATM had already reported a later date according to ``history`` or ``models``.

    With rows sorted by date and ``seq``, a report is late if any following row has a lower ``seq``. Smoothing uses
    the same order, so rows are returned sorted and with their partition ID (``slice``), and both share one shuffle.
    A skewed ATM spans several partitions. ``history`` must be cheap to reread; the result no longer depends on it.
    """
    num_partitions = num_partitions_for_size(
        history.sparkSession, n_rows=history.count()
    )
    df = history.withColumn("reported", F.lit(True))
    if models is not None:
        high_water_marks = models.select(
            ATM_ID, F.col("last_train_dt").alias(DAY), F.lit(_BEFORE_ALL).alias(SEQ)
        )
        df = df.unionByName(high_water_marks, allowMissingColumns=True)
    sorted_desc = (
        df.repartitionByRange(num_partitions, ATM_ID, DAY, SEQ)
        .sortWithinPartitions(ATM_ID, F.desc(DAY), F.desc(SEQ))
        .withColumn("slice", F.spark_partition_id())
    )
    with_min_seq = sorted_desc.mapInArrow(
        _add_running_min_seq,
        StructType(list(sorted_desc.schema)).add("earliest", "long"),
    )
    # Checkpoint so that the minimums below are joined back to the same partitions they were computed from.
    partitioned_df = checkpoint_dataframe(
        with_min_seq.withColumn("late", F.col("earliest") < F.col(SEQ))
        .drop("earliest")
        .sortWithinPartitions(ATM_ID, DAY, SEQ)
    )

    later_partitions = (
        Window.partitionBy(ATM_ID)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_min_seqs = checkpoint_dataframe(
        partitioned_df.groupBy(ATM_ID, "slice")
        .agg(F.min(SEQ).alias("earliest"))
        .withColumn("earliest", F.min("earliest").over(later_partitions))
        .dropna(subset=["earliest"])
    )
    is_late = F.coalesce(F.col("late") | (F.col("earliest") < F.col(SEQ)), F.lit(False))
    # Safe to broadcast: at most one row per partition, since only its last ATM can continue into a later one.
    reports = partitioned_df.where("reported").join(
        F.broadcast(later_min_seqs), [ATM_ID, "slice"], "left"
    )
    return reports.select(*history.columns, "slice", is_late.alias("late"))


def _update_ses_state(
    flagged_reports: DataFrame, prev_state: DataFrame | None
) -> DataFrame:
    """Merge a batch's on-time reports into the stored runs and reselect each ATM's smoothing parameters."""
    runs = smooth_runs(flagged_reports.where(~F.col("late")), WITHDRAWALS, ALPHA_GRID)
    partial_late_counts = flagged_reports.where("late").select(
        ATM_ID, F.lit(1).cast("bigint").alias("n_late")
    )
    if prev_state is not None:
        runs = runs.unionByName(
            prev_state.select(ATM_ID, "run.*").withColumn("slice", F.lit(-1))
        )
        partial_late_counts = partial_late_counts.unionByName(
            prev_state.select(ATM_ID, "n_late")
        )
    late_counts = partial_late_counts.groupBy(ATM_ID).agg(
        F.sum("n_late").alias("n_late")
    )
    models = (
        with_parameters(merge_runs(runs))
        .join(late_counts, ATM_ID, "left")
        .fillna(0, subset=["n_late"])
    )
    return models.select(*SES.columns, "n_late", F.struct(*RUN_COLUMNS).alias("run"))


def smoothing_models(feed: DataFrame, output: str) -> DataStreamWriter:
    """Update ``smoothing_models`` online. Reports must arrive in ``seq`` order.

    Smoothing updates cannot be rolled back, so reports older than an ATM's latest date go to ``late_reports``.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        models_table = Table(
            batch_df.sparkSession, f"{output}/smoothing_models", key=[ATM_ID]
        )
        with cached(batch_df) as history:
            atm_ids = history.select(ATM_ID).distinct()
            prev_state = (
                checkpoint_dataframe(
                    models_table.read(matching=checkpoint_dataframe(atm_ids))
                )
                if models_table.exists()
                else None
            )
            flagged_reports = mark_late(history, prev_state)
        # Late detection depends on the model state from before this batch, so the models must be written last.
        Table(batch_df.sparkSession, f"{output}/late_reports").append(
            flagged_reports.where("late").select(*batch_df.columns), batch_label
        )
        models_table.upsert(
            checkpoint_dataframe(_update_ses_state(flagged_reports, prev_state)),
            batch_label,
        )

    return each_batch(training_history(feed), output, "smoothing_models", process_batch)
