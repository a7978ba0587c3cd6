"""Outlier detection and capping. All functions expect one row per ATM and observed day."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, KEY_COLUMNS, MEASURES
from tillcast.functions.calendar import atm_date_range_window
from tillcast.functions.numbers import MONEY_TOLERANCE, sorted_median, sum_or_zero
from tillcast.functions.series import collect_in_date_order
from tillcast.operators.panel import CAP_QUANTILE, series_cap
from tillcast.operators.partitions import repartition_by_machine
from tillcast.operators.standardize import existing_columns


def cap_report(
    days: DataFrame, measures: Sequence[str] = MEASURES, q: float = CAP_QUANTILE
) -> DataFrame:
    """Return the cap used in cleaning, the number of days above it and the total excess per ATM and measure."""
    measure_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("value"),
            series_cap(name, q).alias("cap"),
        )
        for name in existing_columns(days, measures)
    )
    excess = F.when(
        F.col("value") - F.col("cap") > MONEY_TOLERANCE, F.col("value") - F.col("cap")
    )
    return (
        days.select(ATM_ID, F.array(*measure_structs).alias("entries"))
        .select(ATM_ID, F.inline("entries"))
        .groupBy(ATM_ID, "measure")
        .agg(
            F.count("*").alias("n_days"),
            F.max("cap").alias("cap"),
            F.count(excess).alias("n_capped"),
            sum_or_zero(excess).alias("amount_cut"),
        )
    )


def trailing_caps(
    amounts: DataFrame, days: int = 365, min_days: int = 14, q: float = CAP_QUANTILE
) -> DataFrame:
    """Cap each amount at the ``q`` quantile of the previous ``days`` calendar days, avoiding look-ahead bias.

    Spark would re-sort the sliding window for every row, whereas pandas updates it incrementally.
    Arrow batches are limited by row count and each row here holds a whole series, so batch size is
    effectively bounded by partition size.
    """

    def compute_rolling_quantile(
        day_numbers: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = day_numbers - day_numbers[0]
        dense_values = np.full(offsets[-1] + 1, np.nan)
        dense_values[offsets] = values
        caps = (
            pd.Series(dense_values)
            .rolling(days, min_periods=1, closed="left")
            .quantile(q)
            .to_numpy()[offsets]
        )
        return (
            np.arange(len(offsets)) - np.searchsorted(offsets, offsets - days)
        ).astype(np.int32), caps

    @F.pandas_udf("n_prior array<int>, cap array<double>")
    def rolling_quantile_udf(day_numbers: pd.Series, values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_rolling_quantile, day_numbers, values),
            columns=["n_prior", "cap"],
        )

    daily_df = repartition_by_machine(amounts).withColumn("day", F.unix_date(DAY))
    series = daily_df.groupBy(ATM_ID).agg(
        collect_in_date_order("day", AMOUNT).alias("row")
    )
    exploded = (
        series.withColumn("past", rolling_quantile_udf("row.day", f"row.{AMOUNT}"))
        .select(ATM_ID, "row", "past.*")
        .select(ATM_ID, F.inline(F.arrays_zip("row", "n_prior", "cap")))
    )
    amount = F.col("row")[AMOUNT]
    cap = F.when(F.col("n_prior") >= min_days, F.col("cap"))
    capped = F.least(amount, cap).alias("capped_kwd")
    return exploded.select(
        ATM_ID,
        f"row.{DAY}",
        amount.alias(AMOUNT),
        "n_prior",
        cap.alias("cap_kwd"),
        capped,
    )


def anomalies(
    amounts: DataFrame, days: int = 28, min_days: int = 14, threshold: float = 6.0
) -> DataFrame:
    """Return days whose amount is more than ``threshold`` median absolute deviations from the trailing median."""
    amount = F.col(AMOUNT)
    median = F.col("median_kwd")
    rolling_stats = (
        amounts.withColumn(
            "before", F.collect_list(AMOUNT).over(atm_date_range_window(-days, -1))
        )
        .where(F.size("before") >= min_days)
        .withColumn("before", F.sort_array("before"))
        .withColumn("median_kwd", sorted_median(F.col("before")))
        .withColumn(
            "spread",
            F.sort_array(F.transform("before", lambda value: F.abs(value - median))),
        )
        .withColumn("mad_kwd", sorted_median(F.col("spread")))
    )
    is_anomaly = F.abs(amount - median) > threshold * F.col("mad_kwd") + MONEY_TOLERANCE
    direction = F.when(amount > median, "high").otherwise("low")
    # Exploding a null drops the row. With a filter, predicate pushdown would repeat the array sorts many times.
    anomaly_direction = F.explode(F.when(is_anomaly, F.array(direction))).alias(
        "direction"
    )
    return rolling_stats.select(
        *KEY_COLUMNS, AMOUNT, "median_kwd", "mad_kwd", anomaly_direction
    )


def trimmed_limits(amounts: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each ATM's upper limit, mean plus ``num_stddevs`` standard deviations, by iterative sigma clipping.

    Amounts above the limit are trimmed until none exceed it, so the remaining values are always the lowest k.
    Cumulative aggregates give the limit for every k, and one descending pass then covers all iterations.
    """
    prefix_window = (
        Window.partitionBy(ATM_ID)
        .orderBy(AMOUNT)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    mean = F.avg(AMOUNT).over(prefix_window)
    prefix_stats = F.struct(
        F.count("*").over(prefix_window).alias("size"),
        F.col(AMOUNT).alias("top"),
        mean.alias("mean"),
        (mean + num_stddevs * F.stddev_pop(AMOUNT).over(prefix_window)).alias("limit"),
    )
    prefixes = (
        amounts.select(ATM_ID, prefix_stats.alias("prefix"))
        .groupBy(ATM_ID)
        .agg(F.sort_array(F.collect_list("prefix"), asc=False).alias("prefixes"))
    )

    def trim(acc: Column, candidate: Column) -> Column:
        upper_bound = acc["limit"] + MONEY_TOLERANCE
        is_next_prefix = (acc["top"] > upper_bound) & (candidate["top"] <= upper_bound)
        return F.when(
            is_next_prefix, candidate.withField("trims", acc["trims"] + 1)
        ).otherwise(acc)

    initial_stats = F.col("prefixes")[0]
    final_stats = F.aggregate(
        "prefixes", initial_stats.withField("trims", F.lit(0)), trim
    )
    trimmed = prefixes.select(
        ATM_ID, initial_stats["size"].alias("n_days"), final_stats.alias("kept")
    )
    return trimmed.select(
        ATM_ID,
        "n_days",
        F.col("kept.trims").alias("n_rounds"),
        (F.col("n_days") - F.col("kept.size")).alias("n_removed"),
        F.col("kept.mean").alias("mean_kwd"),
        F.col("kept.limit").alias("limit_kwd"),
    )
