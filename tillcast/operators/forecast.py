"""Generate forecasts from model parameter tables.

Requests are deduplicated by ATM and day before the join to model parameters, so duplicates cannot create a
hot key. Parameter tables grow with the number of ATMs, so broadcasting is left to Spark's size threshold.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    FORECAST_COLUMNS,
    ATM_ID,
    KEY_COLUMNS,
    PREDICTED_AMOUNT,
    PREDICTED_COUNT,
)
from tillcast.functions.numbers import (
    TIE_TOLERANCE,
    floor_at_zero,
    non_negative_or_zero,
    round_count,
)
from tillcast.models.catalog import BASELINES, SES, Baseline
from tillcast.operators.ordering import sort_and_expand_counts, sort_panel
from tillcast.operators.standardize import drop_null_keys, typed_rows


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct (ATM, day) keys in raw requests. Different formats of the same date count as duplicates."""
    return drop_null_keys(typed_rows(requests)).select(DAY, ATM_ID).distinct()


def finalize_forecast(forecasts: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Set null and negative forecasts to 0 and round the count half to even. The amount is not rounded."""
    return forecasts.withColumns(
        {
            PREDICTED_AMOUNT: non_negative_or_zero(PREDICTED_AMOUNT),
            PREDICTED_COUNT: round_count(
                non_negative_or_zero(PREDICTED_COUNT), tolerance
            ),
        }
    )


def select_model_levels(params: DataFrame, model: Baseline) -> DataFrame:
    """Select a model's amount and count levels per ATM, aliased to the forecast column names."""
    return params.select(
        ATM_ID,
        F.col(model.amount).alias(PREDICTED_AMOUNT),
        F.col(model.count).alias(PREDICTED_COUNT),
    )


def predict(
    requests: DataFrame, params: DataFrame, model: Baseline, tolerance: float = 0.0
) -> DataFrame:
    """Generate forecasts for raw requests from each ATM's constant level, sorted by ATM and day.

    An ATM without parameters gets a forecast of 0. The last-value model preserves duplicate requests; the
    others deduplicate them. Pass ``TIE_TOLERANCE`` when the levels are computed rather than supplied as input.
    """
    request_counts = drop_null_keys(typed_rows(requests)).groupBy(*KEY_COLUMNS).count()
    forecasts = finalize_forecast(
        request_counts.join(select_model_levels(params, model), ATM_ID, "left"),
        tolerance,
    )
    sorted_forecasts = (
        sort_and_expand_counts(forecasts)
        if model.answers_repeats
        else sort_panel(forecasts)
    )
    return sorted_forecasts.select(*FORECAST_COLUMNS)


def union_models(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same schema, adding each table's name in a leading ``model`` column."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias("model"), "*") for name, df in tables.items()),
    )


def predict_all(requests: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Generate forecasts for raw requests with each of the given models."""
    return union_models(
        {
            name: predict(requests, params, BASELINES[name])
            for name, params in models.items()
        }
    )


def select_final_forecast(forecasts: DataFrame, model: str = SES.name) -> DataFrame:
    """Filter the output of ``predict_all`` to one model and select the four forecast columns."""
    return forecasts.filter(F.col("model") == model).select(*FORECAST_COLUMNS)


def ensemble(requests: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Average the models' non-null forecasts for raw requests, and include the minimum and maximum amounts."""
    levels = union_models(
        {
            name: select_model_levels(params, BASELINES[name])
            for name, params in models.items()
        }
    )
    amount = floor_at_zero(PREDICTED_AMOUNT)
    ensemble_levels = levels.groupBy(ATM_ID).agg(
        F.avg(amount).alias(PREDICTED_AMOUNT),
        F.avg(floor_at_zero(PREDICTED_COUNT)).alias(PREDICTED_COUNT),
        F.min(amount).alias("low_kwd"),
        F.max(amount).alias("high_kwd"),
        F.count(amount).cast("int").alias("n_models"),
    )
    forecasts = finalize_forecast(
        distinct_requests(requests).join(ensemble_levels, ATM_ID, "left"), TIE_TOLERANCE
    )
    return forecasts.select(
        *FORECAST_COLUMNS, "low_kwd", "high_kwd", "n_models"
    ).fillna(0)
