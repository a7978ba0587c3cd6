"""Row-count reconciliation and data quality metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import DAY, ATM_ID, KEY_COLUMNS, MEASURES, REGION, SEQ
from tillcast.functions.numbers import non_negative_or_zero, sum_or_zero
from tillcast.operators.partitions import (
    repartition_by_machine,
    group_by_input_partition,
)
from tillcast.operators.standardize import (
    BAD_KEY,
    FLAGGED,
    KEPT,
    existing_columns,
    report_status,
    typed_reports,
)

_STATUSES = (BAD_KEY, FLAGGED, KEPT)


def daily_audit_stats(feed: DataFrame) -> DataFrame:
    """Compute measure totals and counts of dropped rows and negative values in one pass over the feed.

    Returns one row per ATM, day, region and input partition, with its first ``seq``. Resolving each day's region
    here would put a string in the aggregation buffer, forcing a sort aggregate over the whole feed instead of
    a hash aggregate.
    """
    reports = typed_reports(feed)
    measures = existing_columns(reports, MEASURES)
    is_valid = F.col("status") == KEPT
    grouped = group_by_input_partition(
        reports.withColumn("status", report_status(reports)),
        *KEY_COLUMNS,
        *existing_columns(reports, [REGION]),
    )
    return grouped.agg(
        F.min(F.when(is_valid, F.col(SEQ))).alias(SEQ),
        *(
            sum_or_zero(F.when(is_valid, non_negative_or_zero(name))).alias(name)
            for name in measures
        ),
        F.count("*").alias("n_input"),
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in _STATUSES
        ),
        *(
            F.count_if(is_valid & (F.col(name) < 0)).alias(f"n_negative_{name}")
            for name in measures
        ),
    )


def audit_count_aggregates(stats: DataFrame) -> list[Column]:
    """Return aggregate expressions that sum the count columns of ``daily_audit_stats``."""
    return [
        sum_or_zero(name).alias(name) for name in stats.columns if name.startswith("n_")
    ]


def cleaning_audit(feed: DataFrame) -> DataFrame:
    """Return one row of counts covering each cleaning step: filtering, clipping, daily merging and calendar alignment."""
    daily_stats = daily_audit_stats(feed)
    observed_day = F.when(F.col("n_kept") > 0, F.col(DAY))
    atm_stats = (
        repartition_by_machine(daily_stats)
        .groupBy(ATM_ID)
        .agg(
            *audit_count_aggregates(daily_stats),
            F.count_distinct(observed_day).alias("n_merged"),
            (F.datediff(F.max(observed_day), F.min(observed_day)) + 1).alias(
                "n_aligned"
            ),
        )
    )
    return atm_stats.agg(*audit_count_aggregates(atm_stats))


def panel_summary(df: DataFrame) -> DataFrame:
    """Return one row with the row count, date range and number of distinct ATMs."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.min(DAY).alias("first_dt"),
        F.max(DAY).alias("last_dt"),
        F.count_distinct(ATM_ID).alias("n_machines"),
    )


def duplicate_key_count(df: DataFrame) -> DataFrame:
    """Return one row with the number of duplicates, excluding the first row for each ATM and day."""
    return (
        df.groupBy(*KEY_COLUMNS)
        .count()
        .agg(sum_or_zero(F.col("count") - 1).alias("n_duplicate_keys"))
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with a null count, ``n_null_<column>``, for each given column."""
    return df.agg(
        *(F.count_if(F.col(name).isNull()).alias(f"n_null_{name}") for name in columns)
    )
