"""Train the three baseline models and run diagnostics for simple exponential smoothing (SES)."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import smoothing
from tillcast.models.baselines import join_model_params
from tillcast.models.catalog import MOVING_AVERAGE, NAIVE, SES, Baseline
from tillcast.operators.standardize import training_history
from tillcast.plans.cleaning import clean
from tillcast.plans.training import run_training, train_models
from tillcast.session import new_workspace
from tillcast.sources.inputs import Inputs


def _train(spark: SparkSession, data_dir: str, model: Baseline) -> DataFrame:
    return train_models(
        Inputs(spark, data_dir).feed, new_workspace(spark, "models"), [model]
    )[model.name]


def train_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the naive model, which uses each ATM's last report on its latest day."""
    return _train(spark, data_dir, NAIVE)


def train_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the moving-average model, which averages each ATM's latest 14 observed days."""
    return _train(spark, data_dir, MOVING_AVERAGE)


def train_ses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the SES model, keeping the best of 19 alphas and its level per ATM and measure."""
    return _train(spark, data_dir, SES)


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline (panel, features and three models) and join the saved parameters."""
    return join_model_params(
        run_training(Inputs(spark, data_dir).feed, new_workspace(spark, "training"))
    )


def train_on_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean panel and train the three models on it, so resent reports and outliers do not bias them."""
    workspace = new_workspace(spark, "clean-training")
    return join_model_params(
        train_models(
            clean(Inputs(spark, data_dir).feed, f"{workspace}/panel"),
            f"{workspace}/models",
        )
    )


def ses_smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's amount, one-step-ahead forecast and updated level, using an alpha of 0.3."""
    return smoothing.smoothed_series(training_history(Inputs(spark, data_dir).feed))


def ses_grid_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and final level for all 19 alphas per ATM and measure, to show sensitivity to alpha."""
    return smoothing.ses_grid_errors(training_history(Inputs(spark, data_dir).feed))


def optimize_ses_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each ATM's alpha for the amount from the grid's resolution of 0.05 to 0.001."""
    return smoothing.refine_alpha(training_history(Inputs(spark, data_dir).feed))
