"""A global model, trained on the whole fleet, that forecasts up to two weeks ahead."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, KEY_COLUMNS
from tillcast.functions.numbers import (
    MONEY_DECIMALS,
    finite_or_null,
    non_negative_or_zero,
)
from tillcast.models.demand import (
    MAX_RATIO,
    LEARNED_DECIMALS,
    LEVEL_COLUMNS,
    SCALE_COLUMN,
    DemandModel,
    clip_ratio,
    fit_seasonal_indices,
    with_demand_features,
    scale_by_level,
    with_seasonal_factor,
)
from tillcast.models.regression import fit_ridge, linear_prediction
from tillcast.operators.partitions import repartition_by_machine


def horizon_examples(
    amounts: DataFrame, requests: DataFrame, horizon: int = 14, tasks: int | None = None
) -> DataFrame:
    """Build examples for observed and requested (``wanted``) days, with features as of 1 to ``horizon`` days earlier.

    Forecast origins are ``horizon`` days apart, counting back from the machine's last observed day. Every
    observed day therefore yields one training example, and all lead times are equally represented.
    ``tasks`` is passed to ``repartition_by_machine``.
    """
    combined = amounts.unionByName(
        requests.withColumn("wanted", F.lit(True)), allowMissingColumns=True
    )
    daily = (
        repartition_by_machine(combined, tasks)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(AMOUNT).alias(AMOUNT), F.max("wanted").alias("wanted"))
    )
    last_observed = F.max(F.when(F.col(AMOUNT).isNotNull(), F.col(DAY))).over(
        Window.partitionBy(ATM_ID)
    )
    return with_demand_features(
        daily,
        F.least(F.ceil(F.datediff(DAY, last_observed) / horizon), F.lit(1)),
        tasks,
    )


def _with_horizon_features(df: DataFrame, max_ratio: float = math.inf) -> DataFrame:
    ratios = {
        name: clip_ratio(scale_by_level(F.col(name)), max_ratio)
        for name in LEVEL_COLUMNS
    }
    return df.withColumns(
        {f"by_{name}": ratio * F.col("season") for name, ratio in ratios.items()}
    )


def fit_horizon_model(examples: DataFrame, max_ratio: float = MAX_RATIO) -> DemandModel:
    """Fit the seasonal indices, then the regression weights of the short-, medium- and long-term levels.

    During training, amounts and levels are capped at ``max_ratio`` times the medium-term level. Otherwise a
    single outlier could dominate the least-squares weights for the whole fleet.
    """
    training = examples.dropna(subset=[AMOUNT])
    seasonal_indices = fit_seasonal_indices(training, max_ratio)
    features = _with_horizon_features(
        with_seasonal_factor(
            training.filter(F.col(SCALE_COLUMN) > 0), *seasonal_indices
        ),
        max_ratio,
    )
    target = clip_ratio(scale_by_level(F.col(AMOUNT)), max_ratio)
    weights = fit_ridge(
        features.withColumn("ratio", target),
        [f"by_{name}" for name in LEVEL_COLUMNS],
        "ratio",
    )
    rounded_weights = weights.withColumns(
        {name: F.round(name, LEARNED_DECIMALS) for name in weights.columns}
    )
    return DemandModel(*seasonal_indices, rounded_weights)


def predict_horizon(examples: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``predicted_kwd``. Machines without history fall back to the weekday mean of their location type."""
    features = _with_horizon_features(
        with_seasonal_factor(examples, model.weekdays, model.month_days)
    )
    model_prediction = F.col(SCALE_COLUMN) * linear_prediction(model.weights)
    predicted = F.when(F.col(SCALE_COLUMN).isNull(), F.col("site_kwd")).otherwise(
        model_prediction
    )
    return features.select(
        *examples.columns,
        F.round(non_negative_or_zero(finite_or_null(predicted)), MONEY_DECIMALS).alias(
            "predicted_kwd"
        ),
    )
