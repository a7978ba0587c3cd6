"""Queries for the ML challengers to the three baseline models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.regression import fit_weekday_trends
from tillcast.operators.panel import capped_amounts
from tillcast.plans import learning
from tillcast.session import new_workspace
from tillcast.sources.files import write_table
from tillcast.sources.inputs import Inputs

# Inclusive training cutoff; later days form the holdout set.
TRAIN_UNTIL = date(2025, 5, 31)


def pooled_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one fleet-wide linear next-day model on the feature matrix and evaluate it on the holdout set."""
    return learning.pooled_linear(
        Inputs(spark, data_dir).feed, TRAIN_UNTIL, new_workspace(spark, "linear-model")
    )


def learned_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the requests with a fleet-wide model of levels, weekdays and paydays, alongside the moving average."""
    inputs = Inputs(spark, data_dir)
    path = new_workspace(spark, "horizon-model")
    return learning.horizon_forecast(
        inputs.feed, inputs.register, inputs.requests, inputs.actuals, path
    )


def learned_cash_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the 95th percentile of each machine's next-day cash demand and evaluate it on the holdout set."""
    return learning.forecast_cash_quantile(
        Inputs(spark, data_dir).feed, TRAIN_UNTIL, new_workspace(spark, "cover-model")
    )


def per_machine_calendar_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a trend and seven weekday levels for each machine."""
    coefficients = fit_weekday_trends(capped_amounts(Inputs(spark, data_dir).feed))
    return write_table(coefficients, new_workspace(spark, "weekday-trends"))


def cluster_weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines by weekly demand profile, so that similar machines can share models and refill days."""
    return learning.weekday_clusters(
        Inputs(spark, data_dir).feed, new_workspace(spark, "cluster-centres")
    )


def auto_seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, fit and save a seasonal ARIMA model per machine, then generate the requested forecasts."""
    inputs = Inputs(spark, data_dir)
    return learning.arima_forecast(
        inputs.feed, inputs.requests, new_workspace(spark, "arima-models")
    )
