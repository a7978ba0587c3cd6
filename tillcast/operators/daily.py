"""Aggregate and deduplicate reports to one row per ATM and day.

Reports are pre-aggregated within each input partition to limit skew: even for a high-volume ATM, the
final aggregation task receives at most one row per day and input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, KEY_COLUMNS, MEASURES, REGION, SEQ
from tillcast.functions.cells import quote_identifier
from tillcast.functions.numbers import sum_or_zero
from tillcast.operators.partitions import (
    repartition_by_machine,
    group_by_input_partition,
)
from tillcast.operators.standardize import (
    REQUIRED_TO_CLEAN,
    existing_columns,
    usable_reports,
    zero_fill_measures,
)


def _payload_columns(df: DataFrame) -> dict[str, Column]:
    """Return all columns except the keys and ``seq``. Their names come from a CSV header, so they need quoting."""
    return {
        name: F.col(quote_identifier(name))
        for name in df.columns
        if name not in (*KEY_COLUMNS, SEQ)
    }


def first_non_null(column: Column) -> Column:
    """Return an aggregate expression for the first non-null value in arrival order."""
    return F.min_by(column, F.when(column.isNotNull(), F.col(SEQ)))


def first_per_key(df: DataFrame) -> DataFrame:
    """Return each column's first non-null value per ATM and day. The values may come from different rows."""
    first_values = [
        first_non_null(column).alias(name)
        for name, column in _payload_columns(df).items()
    ]
    return (
        df.groupBy(*KEY_COLUMNS).agg(*first_values)
        if first_values
        else df.select(*KEY_COLUMNS).distinct()
    )


def keep_last(df: DataFrame, *extras: Column) -> DataFrame:
    """Deduplicate to the latest row per ATM and day, preserving nulls and adding any aggregates in ``extras``."""
    last_values = [
        F.max_by(column, SEQ).alias(name)
        for name, column in _payload_columns(df).items()
    ]
    return df.groupBy(DAY, ATM_ID).agg(*last_values, F.max(SEQ).alias(SEQ), *extras)


def merge_duplicates(df: DataFrame, *extras: Column) -> DataFrame:
    """Sum the measures and take the first non-null region per ATM and day. An all-null measure sums to 0.

    Falls back to ``first_per_key`` if there are no measures, region or ``extras`` to aggregate.
    """
    regions = [
        first_non_null(F.col(name)).alias(name)
        for name in existing_columns(df, [REGION])
    ]
    sums = [sum_or_zero(name).alias(name) for name in existing_columns(df, MEASURES)]
    aggregates = [*regions, *sums, *extras]
    if not aggregates:
        return first_per_key(df)
    # Group by ATM first so downstream windows can reuse any sort this aggregation needs.
    daily_df = df.groupBy(*KEY_COLUMNS).agg(*aggregates)
    return daily_df.select(DAY, *daily_df.drop(DAY).columns)


def daily_totals(
    feed: DataFrame, required: Sequence[str] = REQUIRED_TO_CLEAN
) -> DataFrame:
    """Return the region, uncapped totals and ``n_reports`` per ATM and observed day, partitioned by ATM."""
    reports = zero_fill_measures(usable_reports(feed, required))
    aggregates = [
        sum_or_zero(name).alias(name) for name in existing_columns(reports, MEASURES)
    ]
    if REGION in reports.columns:
        region = F.col(REGION)
        aggregates += [
            first_non_null(region).alias(REGION),
            F.min(F.when(region.isNotNull(), F.col(SEQ))).alias(SEQ),
        ]
    subtotals = group_by_input_partition(reports, *KEY_COLUMNS).agg(
        *aggregates, F.count("*").alias("n_reports")
    )
    return merge_duplicates(
        repartition_by_machine(subtotals), sum_or_zero("n_reports").alias("n_reports")
    )


def daily_amounts(feed: DataFrame) -> DataFrame:
    """Return the uncapped withdrawal amount per ATM and observed day."""
    return daily_totals(feed, (DAY, ATM_ID, AMOUNT)).select(*KEY_COLUMNS, AMOUNT)


def observed_days(feed: DataFrame) -> DataFrame:
    """Return the distinct (ATM, day) keys that have a valid report."""
    return usable_reports(feed).select(*KEY_COLUMNS).distinct()
