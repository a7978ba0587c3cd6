"""Queries that score forecasts against actuals and backtest models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import backtest
from tillcast.models.catalog import SES
from tillcast.operators import evaluation
from tillcast.operators.daily import daily_amounts
from tillcast.operators.evaluation import (
    ERROR_PAIRS,
    scored_pairs,
    deduplicate_actuals,
    deduplicate_forecasts,
)
from tillcast.operators.standardize import training_history
from tillcast.plans.scoring import run_cycle, score_forecasts
from tillcast.reports import accuracy
from tillcast.session import new_workspace
from tillcast.sources.files import write_table
from tillcast.sources.inputs import Inputs

BACKTEST_CUTOFFS = (
    date(2024, 12, 31),
    date(2025, 1, 31),
    date(2025, 2, 28),
    date(2025, 3, 31),
    date(2025, 4, 30),
    date(2025, 5, 31),
)


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled amount and count errors for the submitted forecasts, treating missing forecasts as 0."""
    inputs = Inputs(spark, data_dir)
    return score_forecasts(inputs.actuals, {"submitted": inputs.submissions}).drop(
        "model"
    )


def train_predict_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the raw feed to compare the three models' accuracy against actuals."""
    inputs = Inputs(spark, data_dir)
    scores = run_cycle(
        inputs.feed, inputs.requests, inputs.actuals, new_workspace(spark, "cycle")
    )
    return scores.select("model", "n_pairs", *ERROR_PAIRS)


def impute_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare actuals for scoring: deduplicate by machine-day and impute missing values from neighbouring days."""
    return evaluation.impute_actuals(
        deduplicate_actuals(Inputs(spark, data_dir).actuals)
    )


def complete_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the submitted forecasts to every machine with actuals on every forecast day, flagging missing ones."""
    inputs = Inputs(spark, data_dir)
    return evaluation.complete_grid(
        deduplicate_forecasts(inputs.submissions), deduplicate_actuals(inputs.actuals)
    )


def forecast_grid_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the submission for missing forecasts, and for unknown machines whose forecasts would mask them."""
    inputs = Inputs(spark, data_dir)
    return evaluation.count_grid_mismatches(
        deduplicate_forecasts(inputs.submissions), deduplicate_actuals(inputs.actuals)
    )


def forecast_error_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the submitted forecasts' errors per machine, to identify where accuracy is lowest."""
    inputs = Inputs(spark, data_dir)
    return accuracy.error_by_machine(scored_pairs(inputs.actuals, inputs.submissions))


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the submitted forecasts' errors by region and site type, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return accuracy.error_by_segment(
        scored_pairs(inputs.actuals, inputs.submissions), inputs.register
    )


def forecast_error_by_model_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed SES models' error by model age in weeks, to guide retraining frequency."""
    inputs = Inputs(spark, data_dir)
    return accuracy.error_by_model_age(daily_amounts(inputs.feed), inputs.deployed(SES))


def forecast_bias_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines whose deployed level consistently under- or over-forecasts, and prioritize them for retraining."""
    inputs = Inputs(spark, data_dir)
    return accuracy.bias_alerts(daily_amounts(inputs.feed), inputs.deployed(SES))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the three models at six month-end cutoffs and score each on the following two weeks."""
    return backtest.rolling_origin(Inputs(spark, data_dir).feed, BACKTEST_CUTOFFS)


def best_model_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save the best model for each machine, based on its last two weeks of data."""
    return write_table(
        backtest.best_model(Inputs(spark, data_dir).feed),
        new_workspace(spark, "best-models"),
    )


def tune_moving_average_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score five moving-average window sizes per machine by one-step-ahead error and flag the best."""
    return backtest.tune_average_window(training_history(Inputs(spark, data_dir).feed))


def as_reported_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time backtest of last-value forecasts to measure the impact of late-arriving reports."""
    return backtest.point_in_time_backtest(Inputs(spark, data_dir).feed)
