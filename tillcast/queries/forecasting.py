"""Queries that generate forecasts from the deployed models or directly from the feed."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import pooling, seasonal, smoothing
from tillcast.models.catalog import MOVING_AVERAGE, NAIVE, SES, Baseline
from tillcast.models.peers import nearest_peers
from tillcast.operators.daily import daily_amounts
from tillcast.operators.forecast import distinct_requests, ensemble, union_models
from tillcast.operators.panel import align_daily, capped_amounts
from tillcast.operators.standardize import training_history
from tillcast.plans.prediction import run_prediction, train_and_publish, write_forecasts
from tillcast.session import new_workspace
from tillcast.sources.inputs import Inputs


def publish_final_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the SES model and publish its withdrawal forecast for each requested machine-day."""
    inputs = Inputs(spark, data_dir)
    return train_and_publish(
        inputs.feed, inputs.requests, new_workspace(spark, "publication")
    )


def _predict(spark: SparkSession, data_dir: str, model: Baseline) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return write_forecasts(
        inputs.requests,
        inputs.deployed(model),
        model,
        new_workspace(spark, "forecasts"),
    )


def predict_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deployed last-value model's forecast for every request, including duplicates."""
    return _predict(spark, data_dir, NAIVE)


def predict_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deployed moving-average model's forecast for each requested machine-day."""
    return _predict(spark, data_dir, MOVING_AVERAGE)


def predict_ses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deployed SES model's forecast for each requested machine-day."""
    return _predict(spark, data_dir, SES)


def predict_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forecasts for every deployed model and publish the SES forecasts as ``final``."""
    inputs = Inputs(spark, data_dir)
    return union_models(
        run_prediction(
            inputs.requests, inputs.all_deployed(), new_workspace(spark, "prediction")
        )
    )


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and range of the three deployed models' forecasts."""
    inputs = Inputs(spark, data_dir)
    return ensemble(inputs.requests, inputs.all_deployed())


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SES forecasts with 90% prediction intervals from each machine's residuals, for sizing cash loads."""
    inputs = Inputs(spark, data_dir)
    return smoothing.forecast_intervals(
        training_history(inputs.feed), distinct_requests(inputs.requests)
    )


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast machines that have no model using the median level of similar machines instead of 0."""
    inputs = Inputs(spark, data_dir)
    return pooling.cold_start_forecast(
        distinct_requests(inputs.requests), inputs.deployed(SES), inputs.register
    )


def nearest_peer_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels of each machine's three nearest modelled neighbours, as an initial estimate or cross-check."""
    inputs = Inputs(spark, data_dir)
    return nearest_peers(inputs.register, inputs.deployed(SES))


def weekday_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each requested day as the mean of the machine's last four observations on the same weekday."""
    inputs = Inputs(spark, data_dir)
    return seasonal.same_weekday_forecast(
        daily_amounts(inputs.feed), distinct_requests(inputs.requests)
    )


def trend_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each machine's next 14 days using exponential smoothing with trend and weekly seasonality."""
    return seasonal.trend_season_forecast(
        align_daily(capped_amounts(Inputs(spark, data_dir).feed))
    )


def regional_cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's daily and cumulative cash demand for the requested days."""
    inputs = Inputs(spark, data_dir)
    return pooling.regional_forecast(
        distinct_requests(inputs.requests), inputs.deployed(SES), inputs.region_list
    )


def reconcile_region_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region and disaggregate top-down, so that machine levels sum to the regional level."""
    inputs = Inputs(spark, data_dir)
    return pooling.top_down_levels(daily_amounts(inputs.feed), inputs.register)
