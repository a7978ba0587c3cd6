"""Demand pattern reports. All functions expect one amount per ATM and observed day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, REGION, LOCATION_TYPE
from tillcast.functions.calendar import atm_date_window, atm_date_range_window
from tillcast.functions.numbers import MONEY_DECIMALS, TIE_TOLERANCE
from tillcast.operators.features import (
    CALENDAR_FEATURES,
    calendar_features,
    weekend_flag,
)
from tillcast.operators.panel import align_daily
from tillcast.operators.register import with_attributes


def lag_correlations(amounts: DataFrame, max_lag: int = 14) -> DataFrame:
    """Compute each ATM's autocorrelation at lags of 1 to ``max_lag`` calendar days.

    The correlation is null with fewer than three pairs of observed days, or if either series is constant.
    """
    daily_amounts = align_daily(
        amounts.withColumn(AMOUNT, F.round(AMOUNT, MONEY_DECIMALS))
    )
    lags = F.array(
        *(F.lag(AMOUNT, lag).over(atm_date_window()) for lag in range(1, max_lag + 1))
    )
    pairs = (
        daily_amounts.withColumn("lags", lags)
        .dropna(subset=[AMOUNT])
        .select(ATM_ID, AMOUNT, F.posexplode("lags").alias("place", "earlier"))
    )
    denominator = F.sqrt(F.regr_sxx(AMOUNT, "earlier")) * F.sqrt(
        F.regr_syy(AMOUNT, "earlier")
    )
    correlation = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.regr_sxy(AMOUNT, "earlier") / denominator)
    )
    current_amount = F.when(F.col("earlier").isNotNull(), F.col(AMOUNT))
    both_vary = (F.min(current_amount) < F.max(current_amount)) & (
        F.min("earlier") < F.max("earlier")
    )
    return pairs.groupBy(ATM_ID, (F.col("place") + 1).alias("lag_days")).agg(
        F.count("earlier").alias("n_pairs"),
        F.when((F.count("earlier") >= 3) & both_vary, correlation).alias("correlation"),
    )


def calendar_profile(amounts: DataFrame, register: DataFrame) -> DataFrame:
    """Compute mean demand per location type and calendar feature value, and its ratio to the type's overall mean."""
    location_daily_totals = (
        with_attributes(amounts, register, LOCATION_TYPE)
        .groupBy(LOCATION_TYPE, DAY)
        .agg(F.count("*").alias("n_days"), F.sum(AMOUNT).alias(AMOUNT))
    )
    feature_totals = (
        weekend_flag(calendar_features(location_daily_totals))
        .unpivot(
            [LOCATION_TYPE, "n_days", AMOUNT],
            list(CALENDAR_FEATURES),
            "feature",
            "feature_value",
        )
        .groupBy(LOCATION_TYPE, "feature", "feature_value")
        .agg(F.sum("n_days").alias("n_days"), F.sum(AMOUNT).alias(AMOUNT))
    )
    window = Window.partitionBy(LOCATION_TYPE, "feature")
    mean = F.col(AMOUNT) / F.col("n_days")
    location_mean = F.sum(AMOUNT).over(window) / F.sum("n_days").over(window)
    return feature_totals.withColumns(
        {"mean_kwd": mean, "demand_index": F.try_divide(mean, location_mean)}
    ).drop(AMOUNT)


def peak_weeks(
    amounts: DataFrame, register: DataFrame, top: int = 10, window_days: int = 7
) -> DataFrame:
    """Return each region's ``top`` ATMs by peak rolling withdrawal total over ``window_days`` calendar days."""
    rolling_total = F.round(
        F.sum(AMOUNT).over(atm_date_range_window(1 - window_days, 0)), MONEY_DECIMALS
    )
    peaks = (
        amounts.withColumn("week", rolling_total)
        .groupBy(ATM_ID)
        .agg(
            F.max("week").alias("peak_kwd"),
            F.min_by(DAY, F.struct(-F.col("week"), DAY)).alias("peak_end_dt"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(REGION).orderBy(F.desc("peak_kwd"), ATM_ID)
    )
    return (
        with_attributes(peaks, register, REGION)
        .select(REGION, rank.alias("peak_rank"), ATM_ID, "peak_kwd", "peak_end_dt")
        .filter(F.col("peak_rank") <= top)
    )


def level_shifts(amounts: DataFrame, min_days: int = 14) -> DataFrame:
    """Find the change point that best splits each ATM's series into two segments of at least ``min_days`` values.

    A split's gain is the reduction in squared error from fitting two means instead of one. Ties go to the
    earliest date.
    """
    before_window = atm_date_window().rowsBetween(Window.unboundedPreceding, -1)
    # Sum in reverse date order: subtracting earlier days from the total would lose precision after a huge value.
    desc_window = Window.partitionBy(ATM_ID).orderBy(F.desc(DAY))
    after_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    mean_diff = F.col("mean_before_kwd") - F.col("mean_after_kwd")
    # Reuse the existing descending order, since another sort would buffer another copy of the rows.
    max_gain = F.max("gain").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    split = F.struct(
        F.col(DAY).alias("shift_dt"),
        n_before,
        n_after,
        "mean_before_kwd",
        "mean_after_kwd",
    )
    return (
        amounts.withColumns(
            {
                "n_before": F.count("*").over(before_window),
                "before": F.sum(AMOUNT).over(before_window),
            }
        )
        .withColumns(
            {
                "n_after": F.count("*").over(after_window),
                "after": F.sum(AMOUNT).over(after_window),
            }
        )
        .filter(F.least(n_before, n_after) >= min_days)
        .withColumns(
            {
                "mean_before_kwd": F.col("before") / n_before,
                "mean_after_kwd": F.col("after") / n_after,
            }
        )
        .withColumn(
            "gain", n_before * n_after / (n_before + n_after) * mean_diff * mean_diff
        )
        .withColumn(
            "tied", F.col("gain") >= max_gain * (1 - TIE_TOLERANCE) - TIE_TOLERANCE
        )
        .filter("tied")
        .groupBy(ATM_ID)
        .agg(F.min(split).alias("split"))
        .select(ATM_ID, "split.*")
    )
