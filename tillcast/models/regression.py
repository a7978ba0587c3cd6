"""Least-squares models. Spark aggregates the rows into sufficient statistics, leaving only a small system to solve."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID
from tillcast.operators.features import history_feature_names

INTERCEPT = "intercept"
NEXT_DAY_FEATURES = ("is_weekend", *history_feature_names(AMOUNT))


def fit_ridge(
    df: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression in one pass, minimizing the squared errors plus ``penalty`` times the squared coefficients.

    Returns one row with the unpenalized ``intercept`` and a coefficient per feature.
    All are 0 if ``df`` is empty. Features are not scaled and must not be null.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, covariances = df.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()

    coefficients = np.zeros(len(features))
    intercept = 0.0
    if count:
        scatter = np.zeros((len(columns), len(columns)))
        for (i, j), covariance in zip(pairs, covariances):
            scatter[i, j] = scatter[j, i] = count * covariance
        coefficients = np.linalg.solve(
            scatter[:-1, :-1] + penalty * np.eye(len(features)), scatter[:-1, -1]
        )
        intercept = means[-1] - coefficients @ means[:-1]
    terms = {INTERCEPT: intercept, **dict(zip(features, coefficients))}
    one_row = df.sparkSession.range(1, numPartitions=1)
    return one_row.select(
        *(F.lit(float(value)).alias(name) for name, value in terms.items())
    )


def linear_prediction(model: DataFrame) -> Column:
    """Build the prediction expression for a ``fit_ridge`` model over its feature columns."""
    terms = model.first().asDict()
    intercept = terms.pop(INTERCEPT)
    return sum(
        (F.col(name) * coefficient for name, coefficient in terms.items()),
        F.lit(intercept),
    )


def fit_weekday_trends(amounts: DataFrame, min_per_weekday: int = 2) -> DataFrame:
    """Fit seven weekday levels and one shared daily slope per machine, with levels as of its last day.

    With a separate intercept per weekday, the least-squares slope is the pooled within-weekday
    covariance divided by the pooled variance, so built-in aggregates give the exact solution.
    """
    machine_window = Window.partitionBy(ATM_ID)
    epoch_day = F.unix_date(DAY)
    weekday_stats = amounts.groupBy(ATM_ID, F.weekday(DAY).alias("dow")).agg(
        F.count("*").alias("n_days"),
        F.avg(AMOUNT).alias("mean_amount"),
        F.avg(epoch_day).alias("mean_day"),
        F.max(epoch_day).alias("last_day"),
        F.regr_sxy(AMOUNT, epoch_day).alias("covariation"),
        F.regr_sxx(AMOUNT, epoch_day).alias("variation"),
    )
    slope = F.try_divide(
        F.sum("covariation").over(machine_window),
        F.sum("variation").over(machine_window),
    )
    fitted = weekday_stats.select(
        ATM_ID,
        "dow",
        (
            F.col("mean_amount")
            + slope * (F.max("last_day").over(machine_window) - F.col("mean_day"))
        ).alias("level_kwd"),
        slope.alias("slope_kwd"),
        "n_days",
        F.count_if(F.col("n_days") >= min_per_weekday)
        .over(machine_window)
        .alias("covered"),
    )
    return fitted.filter(F.col("covered") == 7).drop("covered")
