"""Queries that run each pipeline step in isolation, on the input it receives within a job.

To debug unexpected job output, run its steps one by one to see where the rows or values change.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import (
    AMOUNT,
    DAY,
    DUP_FLAG,
    ATM_ID,
    KEY_COLUMNS,
    MEASURES,
    REGION,
    REPORTED_DT,
    SEQ,
    WITHDRAWALS,
)
from tillcast.models import baselines, smoothing
from tillcast.models.catalog import MOVING_AVERAGE, SES
from tillcast.operators import (
    audit,
    daily,
    evaluation,
    features,
    forecast,
    ordering,
    panel,
    standardize,
)
from tillcast.operators.evaluation import (
    Grid,
    deduplicate_actuals,
    deduplicate_forecasts,
)
from tillcast.session import new_workspace
from tillcast.sources import files, model_store
from tillcast.sources.inputs import Inputs


def _load_typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.typed_reports(Inputs(spark, data_dir).feed)


def _load_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.training_history(Inputs(spark, data_dir).feed)


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_totals(Inputs(spark, data_dir).feed)


def _load_daily_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.align_daily(panel.capped_amounts(Inputs(spark, data_dir).feed))


def alias_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a numeric copy of each long-named measure to the raw feed, under its short name."""
    return standardize.alias_measures(Inputs(spark, data_dir).feed)


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the required columns from the actuals, plus any optional cleaning columns that are present."""
    return standardize.select_required(
        Inputs(spark, data_dir).actuals, (DAY, ATM_ID), (REGION, *MEASURES)
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's business date and reporting timestamp. Invalid values become null."""
    return standardize.parse_dates(
        Inputs(spark, data_dir).feed.select(SEQ, DAY, REPORTED_DT)
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the amount and count in the raw actuals to numbers. Invalid values become null."""
    return standardize.coerce_numeric(Inputs(spark, data_dir).actuals)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with a null ATM ID or date."""
    return standardize.drop_null_keys(_load_typed_reports(spark, data_dir)).select(
        SEQ, *KEY_COLUMNS
    )


def drop_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports flagged as duplicates and return the rest with their raw flag values."""
    return standardize.drop_flagged(Inputs(spark, data_dir).feed).select(SEQ, DUP_FLAG)


def clip_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each report's negative measures to 0, preserving nulls."""
    return standardize.clip_negative(_load_typed_reports(spark, data_dir)).select(
        SEQ, *MEASURES
    )


def zero_fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each report's negative and null measures with 0."""
    return standardize.zero_fill_measures(_load_typed_reports(spark, data_dir)).select(
        SEQ, *MEASURES
    )


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the usable reports per ATM and day, before gap filling and outlier capping."""
    return daily.merge_duplicates(
        standardize.clip_negative(
            standardize.usable_reports(Inputs(spark, data_dir).feed)
        )
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null amount and first non-null count in the actuals for each ATM-day."""
    return daily.first_per_key(
        standardize.keyed_reports(Inputs(spark, data_dir).actuals)
    )


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actuals record for each ATM-day, even if its values are null."""
    return daily.keep_last(standardize.keyed_reports(Inputs(spark, data_dir).actuals))


def fill_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed day's region, filling nulls from a neighbouring day."""
    return panel.fill_attributes(
        _load_daily_totals(spark, data_dir).select(*KEY_COLUMNS, REGION)
    )


def align_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rows for missing dates to the uncapped daily totals."""
    return panel.align_daily(_load_daily_totals(spark, data_dir))


def series_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 0.995 quantile of each ATM's daily totals."""
    return panel.series_quantile(_load_daily_totals(spark, data_dir))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the daily totals at each ATM's 0.995 quantile, without filling date gaps."""
    return panel.cap_outliers(_load_daily_totals(spark, data_dir)).drop("n_reports")


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean panel as a lazy DataFrame, without writing it."""
    return panel.clean_panel(Inputs(spark, data_dir).feed)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day of week, day of month and month to every observed ATM-day."""
    return features.calendar_features(daily.observed_days(Inputs(spark, data_dir).feed))


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the requested ATM-days that fall on the weekend (Friday and Saturday)."""
    return features.weekend_flag(
        forecast.distinct_requests(Inputs(spark, data_dir).requests)
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1-, 7- and 14-day lags of the panel's withdrawal amounts."""
    return features.lag_features(_load_daily_payouts(spark, data_dir))


def rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means of the panel's withdrawal amounts over the preceding 7 and 14 days."""
    return features.rolling_mean_features(_load_daily_payouts(spark, data_dir))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null lag and rolling mean features with 0, preserving nulls in the withdrawal amounts."""
    features_df = features.rolling_mean_features(
        features.lag_features(_load_daily_payouts(spark, data_dir))
    )
    return features.impute_features(features_df, features.history_feature_names(AMOUNT))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix as a lazy DataFrame, without writing it."""
    return features.build_features(panel.clean_panel(Inputs(spark, data_dir).feed))


def fit_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the naive (last-value) model and return its parameters without saving them."""
    return baselines.fit_naive(_load_training_history(spark, data_dir))


def fit_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the moving-average model and return its parameters without saving them."""
    return baselines.fit_moving_average(_load_training_history(spark, data_dir))


def fit_ses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the simple exponential smoothing (SES) model and return its parameters without saving them."""
    return smoothing.fit_ses(_load_training_history(spark, data_dir))


def ses_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ATM's smoothed levels with a fixed alpha of 0.3, skipping the grid search."""
    return smoothing.ses_level(_load_training_history(spark, data_dir))


def train_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three models and return their joined parameters without saving them."""
    return baselines.join_model_params(
        baselines.train_all(_load_training_history(spark, data_dir))
    )


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deployed SES model as CSV, then reload the export to validate it."""
    path = new_workspace(spark, "model-export")
    model_store.save_model(Inputs(spark, data_dir).deployed(SES), path, SES, "csv")
    return model_store.load_model(spark, path, SES)


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the deployed moving-average model."""
    return model_store.load_model(
        spark, Inputs(spark, data_dir).model_path(MOVING_AVERAGE), MOVING_AVERAGE
    )


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ATM-days in the forecast requests."""
    return forecast.distinct_requests(Inputs(spark, data_dir).requests)


def predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate predictions from the three deployed models without writing them."""
    inputs = Inputs(spark, data_dir)
    return forecast.predict_all(inputs.requests, inputs.all_deployed())


def publish_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the predictions from ``predict_all`` that would be published."""
    return forecast.select_final_forecast(predict_all(spark, data_dir))


def finalize_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the submitted forecasts, replace nulls and negatives with 0, and round counts to integers."""
    return forecast.finalize_forecast(
        deduplicate_forecasts(Inputs(spark, data_dir).submissions)
    )


def grid_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the requests and the evaluation grid, which every model's predictions inherit."""
    inputs = Inputs(spark, data_dir)
    return evaluation.count_grid_mismatches(
        forecast.distinct_requests(inputs.requests), deduplicate_actuals(inputs.actuals)
    )


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the submitted forecasts for scoring, aligning them to the grid only if they have too few rows."""
    inputs = Inputs(spark, data_dir)
    forecasts = deduplicate_forecasts(inputs.submissions)
    actuals = deduplicate_actuals(inputs.actuals)
    return evaluation.complete_grid(forecasts, actuals, Grid.IF_SHORT)


def align_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the deduplicated actuals and forecasts one to one, without filling missing values."""
    inputs = Inputs(spark, data_dir)
    return evaluation.align_actuals(
        deduplicate_actuals(inputs.actuals), deduplicate_forecasts(inputs.submissions)
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE over the pairs where both the actual and the forecast are non-null."""
    return evaluation.rmse(align_actuals(spark, data_dir))


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the submitted forecasts on the full grid, counting every missing forecast regardless of row count."""
    inputs = Inputs(spark, data_dir)
    return evaluation.evaluate(inputs.actuals, inputs.submissions, Grid.ALWAYS)


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clean panel's size, date range and number of ATMs."""
    return audit.panel_summary(clean_panel(spark, data_dir))


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that duplicate an ATM-day key, ignoring null keys."""
    return audit.duplicate_key_count(
        standardize.drop_null_keys(_load_typed_reports(spark, data_dir))
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's missing or unparseable values per column."""
    return audit.null_counts(
        _load_typed_reports(spark, data_dir),
        (DAY, ATM_ID, REGION, *MEASURES, REPORTED_DT),
    )


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily totals by ATM and date."""
    return ordering.sort_panel(_load_daily_totals(spark, data_dir))


def last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ATM's totals for its latest seven observed days."""
    return ordering.latest_n_rows(_load_daily_totals(spark, data_dir), 7)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five daily totals."""
    return ordering.preview(_load_daily_totals(spark, data_dir))


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the actuals with an explicit schema."""
    schema = {
        SEQ: "bigint",
        DAY: "date",
        ATM_ID: "string",
        **dict.fromkeys(WITHDRAWALS, "double"),
    }
    return files.read_table(spark, Inputs(spark, data_dir).path("atm_actuals"), schema)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily totals as CSV and read them back."""
    return files.write_table(
        _load_daily_totals(spark, data_dir),
        new_workspace(spark, "totals-export"),
        "csv",
    )
