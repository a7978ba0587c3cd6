"""Incremental aggregates: re-aggregating stored results with new rows gives the result for the combined input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    FORECAST_COLUMNS,
    ATM_ID,
    MEASURES,
    PREDICTIONS,
    REGION,
    SEQ,
)
from tillcast.operators.standardize import (
    existing_columns,
    usable_reports,
    zero_fill_measures,
)

# The seq of the report that supplied the day's region. A late-arriving report with a lower seq takes precedence.
REGION_SEQ = "region_seq"


def report_totals(feed: DataFrame) -> DataFrame:
    """Convert each usable report to a single-report partial aggregate for ``add_totals``."""
    reports = zero_fill_measures(usable_reports(feed))
    region_seq_cols = (
        F.when(F.col(name).isNotNull(), F.col(SEQ)).alias(REGION_SEQ)
        for name in existing_columns(reports, [REGION])
    )
    report_count = F.lit(1).cast("bigint").alias("n_reports")
    return reports.select(
        DAY,
        ATM_ID,
        *existing_columns(reports, (REGION, *MEASURES)),
        report_count,
        *region_seq_cols,
    )


def add_totals(totals: DataFrame, *extras: Column) -> DataFrame:
    """Merge partial aggregates by machine and day, summing the measures and the ``n_*`` counts."""
    aggregations = {
        REGION: F.min_by(REGION, REGION_SEQ),
        REGION_SEQ: F.min(REGION_SEQ),
        **{
            name: F.sum(name)
            for name in totals.columns
            if name in MEASURES or name.startswith("n_")
        },
    }
    columns = (
        aggregations[name].alias(name)
        for name in totals.columns
        if name in aggregations
    )
    return totals.groupBy(DAY, ATM_ID).agg(*columns, *extras)


def newest_versions(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast (highest ``seq``) for each machine and day, summing ``n_versions``."""
    return (
        forecasts.groupBy(DAY, ATM_ID)
        .agg(
            *(F.max_by(name, SEQ).alias(name) for name in PREDICTIONS),
            F.max(SEQ).alias(SEQ),
            F.sum("n_versions").alias("n_versions"),
        )
        .select(*FORECAST_COLUMNS, SEQ, "n_versions")
    )
