"""Build the clean panel from daily totals: one row per ATM and calendar day, with outliers capped.

These transformations expect one row per ATM and day. They share a single shuffle and sort by ATM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import DAY, ATM_ID, MEASURES, REGION
from tillcast.functions.calendar import (
    atm_unbounded_window,
    atm_date_window,
    atm_cumulative_window,
)
from tillcast.operators.daily import daily_amounts, daily_totals
from tillcast.operators.standardize import existing_columns, select_required

CAP_QUANTILE = 0.995


def forward_backward_fill(name: str) -> Column:
    """Forward-fill, then backward-fill, a column's nulls within each ATM's series.

    Only leading nulls remain after the forward fill, and they take the first non-null value of the series.
    This avoids a frame from the current row to the end of the partition, which Spark would rescan for every row.
    """
    forward_filled = F.last(name, ignorenulls=True).over(atm_cumulative_window())
    return F.coalesce(
        forward_filled, F.first(name, ignorenulls=True).over(atm_unbounded_window())
    )


def fill_attributes(
    daily_df: DataFrame, attributes: Sequence[str] = (REGION,)
) -> DataFrame:
    """Forward-fill, then backward-fill, null attributes per ATM."""
    return daily_df.withColumns(
        {
            name: forward_backward_fill(name)
            for name in existing_columns(daily_df, attributes)
        }
    )


def align_daily(
    daily_df: DataFrame, attributes: Sequence[str] = (REGION,)
) -> DataFrame:
    """Insert rows for missing dates between each ATM's first and last day.

    Inserted rows have null values except for ``attributes``, which are filled. Each row is exploded to
    cover the gap that follows it, which avoids joining a calendar table.
    """
    span = F.coalesce(F.datediff(F.lead(DAY).over(atm_date_window()), DAY), F.lit(1))
    exploded = (
        fill_attributes(daily_df, attributes)
        .withColumn("_span", span)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
    )

    def align_column(name: str) -> Column:
        if name == DAY:
            return F.date_add(DAY, "_offset")
        return (
            F.col(name)
            if name in (ATM_ID, *attributes)
            else F.when(F.col("_offset") == 0, F.col(name))
        )

    return exploded.select(
        *(align_column(name).alias(name) for name in daily_df.columns)
    )


def series_quantile(
    daily_df: DataFrame, measures: Sequence[str] = MEASURES, q: float = CAP_QUANTILE
) -> DataFrame:
    """Return the exact, linearly interpolated quantile of each measure per ATM, ignoring nulls."""
    return daily_df.groupBy(ATM_ID).agg(
        *(
            F.percentile(name, q).alias(name)
            for name in existing_columns(daily_df, measures)
        )
    )


def series_cap(name: str, q: float = CAP_QUANTILE) -> Column:
    """Return the per-ATM quantile from ``series_quantile`` as a window expression."""
    return F.percentile(name, q).over(atm_unbounded_window())


def cap_outliers(
    daily_df: DataFrame, measures: Sequence[str] = MEASURES, q: float = CAP_QUANTILE
) -> DataFrame:
    """Cap each measure at the ATM's ``q`` quantile, preserving nulls.

    The quantile covers the whole series, including later days. To avoid look-ahead bias in backtests,
    use ``outliers.trailing_caps`` instead.
    """
    capped_columns = {
        name: F.when(F.col(name).isNotNull(), F.least(name, series_cap(name, q)))
        for name in existing_columns(daily_df, measures)
    }
    return daily_df.withColumns(capped_columns)


def complete_panel(totals: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """Build the clean panel from daily totals. Capping runs first, as inserted dates do not count towards the caps."""
    daily_df = select_required(totals, (DAY, ATM_ID), optional=(REGION, *MEASURES))
    return align_daily(cap_outliers(daily_df, q=q))


def clean_panel(feed: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """Build the clean panel from a raw feed."""
    return complete_panel(daily_totals(feed), q)


def capped_amounts(feed: DataFrame) -> DataFrame:
    """Return capped withdrawal amounts on observed days only, for jobs that do not need gap filling."""
    return cap_outliers(daily_amounts(feed))
