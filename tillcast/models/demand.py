"""Demand features shared by the trained ``horizon`` and ``cover`` models.

Both model a day's amount as *recent level* times *seasonal factor*. Levels come from the machine's recent
history. The seasonal factor is the product of the machine's weekday index, shrunk towards that of its location
type, and a fleet-wide day-of-month index that captures paydays. Training uses ratios to the level, so small
and large machines carry equal weight.

Forecasts are not capped. Instead, features with a lookback longer than four weeks use a median over weeks, so
an outlier stops affecting the forecast once it has left the short rolling windows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, LOCATION_TYPE
from tillcast.functions.numbers import MONEY_DECIMALS, sorted_median
from tillcast.operators.partitions import repartition_by_machine
from tillcast.operators.skew import join_lookup
from tillcast.session import checkpoint_dataframe

# Lookback windows of the trailing levels, in observed days. Ratios are relative to the medium-term level.
LEVEL_SPANS = (7, 28, 182)
LEVEL_COLUMNS = [f"level_{span}" for span in LEVEL_SPANS]
SCALE_COLUMN = LEVEL_COLUMNS[1]
LOOKBACK_WEEKS = LEVEL_SPANS[-1] // 7

# Weight of the prior (the location type's weekday index), in weeks of the machine's own history.
_PRIOR_WEEKS = 2
# Default cap on training ratios, equivalent to a full week's demand in a single day.
MAX_RATIO = 7.0
# Fitted parameters are rounded so that results do not depend on floating-point summation order across tasks.
LEARNED_DECIMALS = 6


@dataclass(frozen=True)
class DemandModel:
    """The parameter tables of a fitted model."""

    weekdays: DataFrame
    month_days: DataFrame
    weights: DataFrame


def trailing_mean(
    value: Column | str, window: WindowSpec, n_rows: int, until: int = 0
) -> Column:
    """Return the mean of the non-null values in the ``n_rows`` rows ending at offset ``until`` from the current row."""
    return F.avg(value).over(window.rowsBetween(until - n_rows + 1, until))


def trailing_weekday_values(value: Column | str, weekday_window: WindowSpec) -> Column:
    """Return the sorted non-null values for the same weekday over the last ``LOOKBACK_WEEKS`` weeks."""
    return F.sort_array(
        F.collect_list(value).over(weekday_window.rowsBetween(1 - LOOKBACK_WEEKS, 0))
    )


def with_demand_features(
    daily: DataFrame, period: Column, tasks: int | None = None
) -> DataFrame:
    """Add per-machine demand features, using only data from before each row's ``period``.

    ``daily`` has one row per machine and day; rows with a null amount are used for prediction only.
    ``tasks`` is passed to ``repartition_by_machine``.
    """
    amount = F.col(AMOUNT)
    machine_window, weekday_window = (
        Window.partitionBy(ATM_ID, *extra_keys, "observed").orderBy(DAY)
        for extra_keys in ([], ["dow"])
    )
    means = {
        name: trailing_mean(amount, machine_window, span)
        for name, span in zip(LEVEL_COLUMNS[:2], LEVEL_SPANS)
    }
    weekly_values = {
        "weeks": trailing_weekday_values(LEVEL_COLUMNS[0], weekday_window),
        "shares": trailing_weekday_values(
            F.try_divide(amount, LEVEL_COLUMNS[0]), weekday_window
        ),
    }
    levels = F.struct(
        DAY, *means, sorted_median(F.col("weeks")).alias(LEVEL_COLUMNS[-1])
    )
    pattern = F.struct(
        DAY,
        sorted_median(F.col("shares")).alias("own_index"),
        F.size("shares").alias("weekday_count"),
    )

    def latest_before_period(name: str, *extra_keys: str) -> Column:
        prior_periods = (
            Window.partitionBy(ATM_ID, *extra_keys)
            .orderBy("period")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.max(F.when(F.col("observed"), F.col(name))).over(prior_periods)

    return (
        repartition_by_machine(daily, tasks)
        .withColumns(
            {
                "period": period,
                "dow": F.weekday(DAY),
                "dom": F.day(DAY),
                "observed": amount.isNotNull(),
            }
        )
        .withColumns(means)
        .withColumns(weekly_values)
        .withColumns({"levels": levels, "pattern": pattern})
        .withColumns(
            {
                "levels": latest_before_period("levels"),
                "pattern": latest_before_period("pattern", "dow"),
            }
        )
        .select(
            *daily.columns,
            "dow",
            "dom",
            *(f"levels.{name}" for name in LEVEL_COLUMNS),
            "pattern.own_index",
            "pattern.weekday_count",
        )
    )


def scale_by_level(value: Column) -> Column:
    """Divide a value by the machine's level; return null if the level is missing or not positive."""
    return F.when(F.col(SCALE_COLUMN) > 0, value / F.col(SCALE_COLUMN))


def clip_ratio(ratio: Column, max_ratio: float) -> Column:
    """Cap a ratio at ``max_ratio``, preserving nulls. Intended for training only."""
    return F.when(ratio.isNotNull(), F.least(ratio, F.lit(max_ratio)))


def fit_seasonal_indices(
    training: DataFrame, max_ratio: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the weekday index and mean amount per location type, and the fleet-wide day-of-month index."""
    ratio = clip_ratio(scale_by_level(F.col(AMOUNT)), max_ratio)
    group_stats = checkpoint_dataframe(
        training.groupBy(LOCATION_TYPE, "dow", "dom").agg(
            F.sum(ratio).alias("ratios"),
            F.count(ratio).alias("n"),
            F.avg(AMOUNT).alias(AMOUNT),
        )
    )
    mean_ratio = F.try_divide(F.sum("ratios"), F.sum("n"))
    weekdays = group_stats.groupBy(LOCATION_TYPE, "dow").agg(
        mean_ratio.alias("ratio"), F.avg(AMOUNT).alias(AMOUNT)
    )
    month_days = group_stats.groupBy("dom").agg(mean_ratio.alias("ratio"))
    payday_index = F.round(
        F.try_divide("ratio", group_stats.agg(mean_ratio).scalar()), LEARNED_DECIMALS
    )
    site_index = F.round(
        F.try_divide("ratio", F.avg("ratio").over(Window.partitionBy(LOCATION_TYPE))),
        LEARNED_DECIMALS,
    )
    return (
        weekdays.select(
            LOCATION_TYPE,
            "dow",
            site_index.alias("site_index"),
            F.round(AMOUNT, MONEY_DECIMALS).alias("site_kwd"),
        ),
        month_days.select("dom", payday_index.alias("payday_index")),
    )


def with_seasonal_factor(
    df: DataFrame, weekdays: DataFrame, month_days: DataFrame
) -> DataFrame:
    """Add ``season``, the expected demand on the row's day as a multiple of the machine's level."""
    prior = F.coalesce("site_index", F.lit(1.0))
    count = F.col("weekday_count")
    weekday_index = F.coalesce(
        (count * F.col("own_index") + _PRIOR_WEEKS * prior) / (count + _PRIOR_WEEKS),
        prior,
    )
    # The day-of-month table has at most 31 rows, so it is safe to broadcast.
    joined = join_lookup(df, weekdays, [LOCATION_TYPE, "dow"], [ATM_ID], "left").join(
        F.broadcast(month_days), "dom", "left"
    )
    return joined.withColumn(
        "season", weekday_index * F.coalesce("payday_index", F.lit(1.0))
    )
