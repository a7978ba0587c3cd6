"""Quantile model for the cash load that covers a machine's next-day demand with a given probability.

The load is the expected amount plus a safety margin that scales with the machine's historical volatility.
Fitting and prediction use per-machine windows; their ``tasks`` argument is passed to ``repartition_by_machine``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, LOCATION_TYPE
from tillcast.functions.calendar import atm_date_window
from tillcast.functions.numbers import (
    finite_or_null,
    non_negative_or_zero,
    sorted_median,
)
from tillcast.models.demand import (
    MAX_RATIO,
    LEARNED_DECIMALS,
    LEVEL_COLUMNS,
    SCALE_COLUMN,
    DemandModel,
    clip_ratio,
    fit_seasonal_indices,
    trailing_weekday_values,
    with_demand_features,
    trailing_mean,
    with_seasonal_factor,
)
from tillcast.operators.partitions import repartition_by_machine

# Weight of the fleet-wide volatility prior, in weeks of a machine's own history.
_PRIOR_WEEKS = 2
# Noise floor as a fraction of the level, since demand varies even on days when the expected amount is zero.
_QUIET_DAY_NOISE = 0.1


def next_day_examples(amounts_df: DataFrame) -> DataFrame:
    """Return observed days with demand features as of the previous day. All machines share one location type."""
    return with_demand_features(
        amounts_df.withColumn(LOCATION_TYPE, F.lit("fleet")), F.unix_date(DAY)
    )


def _with_expected_demand(
    examples_df: DataFrame,
    weekdays_df: DataFrame,
    month_days_df: DataFrame,
    tasks: int | None,
) -> DataFrame:
    """Add the ``expected`` amount, the residual scale (``unit``) and the day's scaled residual (``miss``).

    ``weekly_misses`` holds the machine's mean absolute scaled residual for each of the preceding weeks.
    """
    level = (F.col(LEVEL_COLUMNS[0]) + 2 * F.col(SCALE_COLUMN)) / 3
    return (
        repartition_by_machine(
            with_seasonal_factor(examples_df, weekdays_df, month_days_df), tasks
        )
        .withColumns(
            {
                "expected": level * F.col("season"),
                "unit": level * (F.col("season") + _QUIET_DAY_NOISE),
            }
        )
        .withColumn("miss", F.try_divide(F.col(AMOUNT) - F.col("expected"), "unit"))
        .withColumn(
            "weekly_miss", trailing_mean(F.abs("miss"), atm_date_window(), 7, until=-1)
        )
        .withColumn(
            "weekly_misses",
            trailing_weekday_values(
                "weekly_miss", Window.partitionBy(ATM_ID, "dow").orderBy(DAY)
            ),
        )
    )


def _volatility(fleet_volatility: float) -> Column:
    """Return the machine's median weekly error, shrunk towards the fleet volatility when its history is short."""
    n_weeks = F.size("weekly_misses")
    machine_volatility = non_negative_or_zero(sorted_median(F.col("weekly_misses")))
    return (n_weeks * machine_volatility + _PRIOR_WEEKS * fleet_volatility) / (
        n_weeks + _PRIOR_WEEKS
    )


def fit_quantile_model(
    training_df: DataFrame,
    quantile: float,
    max_ratio: float = MAX_RATIO,
    tasks: int | None = None,
) -> DemandModel:
    """Fit the ``margin`` as the given ``quantile`` of the volatility-standardized residuals.

    In fleet-wide averages, amounts and residuals are clipped to ``max_ratio`` times the machine's level.
    """
    seasonal_indices = fit_seasonal_indices(training_df, max_ratio)
    demand_df = _with_expected_demand(training_df, *seasonal_indices, tasks)
    mean_abs_residual = demand_df.agg(
        F.avg(clip_ratio(F.abs("miss"), max_ratio))
    ).first()[0]
    fleet_volatility = round(mean_abs_residual or 0.0, LEARNED_DECIMALS)
    standardized_df = demand_df.select(
        F.try_divide("miss", _volatility(fleet_volatility)).alias("z")
    )
    # Bin to 0.01 so that the quantile comes from a small histogram and does not depend on row order.
    histogram_df = standardized_df.groupBy(
        (F.rint(F.col("z") * 100) / 100).alias("z")
    ).count()
    margin = F.coalesce(F.percentile("z", quantile, F.col("count")), F.lit(0.0))
    return DemandModel(
        *seasonal_indices,
        histogram_df.agg(
            margin.alias("margin"), F.lit(fleet_volatility).alias("volatility")
        )
    )


def predict_quantile(
    examples_df: DataFrame, model: DemandModel, tasks: int | None = None
) -> DataFrame:
    """Add the quantile forecast ``cover_kwd``, using only the machine's earlier days."""
    weights = model.weights.first()
    demand_df = _with_expected_demand(
        examples_df, model.weekdays, model.month_days, tasks
    )
    cash_load = F.col("expected") + weights.margin * _volatility(
        weights.volatility
    ) * F.col("unit")
    return demand_df.withColumn("cover", cash_load).select(
        *examples_df.columns,
        non_negative_or_zero(finite_or_null(F.col("cover"))).alias("cover_kwd")
    )
