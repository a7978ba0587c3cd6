"""Queries that build the clean panel and its features from delivered files and the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    DUP_FLAG,
    ATM_ID,
    KEY_COLUMNS,
    MEASURE_ALIASES,
    MEASURES,
    REGION,
    REPORTED_DT,
    SEQ,
    WITHDRAWALS,
)
from tillcast.models.baselines import AVERAGE_WINDOW
from tillcast.models.factors import fill_gaps
from tillcast.operators import audit, outliers
from tillcast.operators.daily import (
    daily_amounts,
    daily_totals,
    keep_last,
    merge_duplicates,
)
from tillcast.operators.features import build_features
from tillcast.operators.ordering import latest_n_rows
from tillcast.operators.panel import capped_amounts, clean_panel
from tillcast.operators.standardize import (
    keyed_reports,
    training_history,
    usable_reports,
)
from tillcast.plans.cleaning import (
    clean,
    clean_and_featurize,
    clean_folder,
    standardize,
)
from tillcast.plans.ingest import ingest, profile_inbox
from tillcast.session import new_workspace
from tillcast.sources.deliveries import check_headers
from tillcast.sources.inputs import Inputs
from tillcast.sources.replay import deliver_files


def validate_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's missing columns and record count before ingestion."""
    return check_headers(Inputs(spark, data_dir).files)


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivered file's columns as parsed for cleaning, with counts and samples; warn about ignored ones."""
    return profile_inbox(
        spark,
        deliver_files(
            Inputs(spark, data_dir).files, new_workspace(spark, "profiled-inbox")
        ),
    )


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered CSV files with varying headers into one typed table, quarantining invalid data."""
    workspace = new_workspace(spark, "ingest")
    return ingest(
        spark,
        deliver_files(Inputs(spark, data_dir).files, f"{workspace}/inbox"),
        workspace,
    )


def standardize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw report columns and assign each report a status; write valid and quarantined reports separately."""
    return standardize(
        Inputs(spark, data_dir).feed, new_workspace(spark, "standardize")
    )


def clean_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean panel: one row per machine and calendar day, duplicates summed, gaps null, outliers capped."""
    return clean(Inputs(spark, data_dir).feed, new_workspace(spark, "panel"))


def clean_panel_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean CSV panel from the delivered CSV files and return it as read back."""
    workspace = new_workspace(spark, "file-panel")
    inbox = deliver_files(Inputs(spark, data_dir).files, f"{workspace}/inbox")
    return clean_folder(spark, inbox, f"{workspace}/panel", allow_empty=True)


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean panel and its calendar, lag and trailing-mean features for ML models."""
    workspace = new_workspace(spark, "features")
    return clean_and_featurize(
        Inputs(spark, data_dir).feed, f"{workspace}/panel", f"{workspace}/features"
    )[1]


def features_without_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build withdrawal-only features with a Saturday and Sunday weekend, leaving missing values null."""
    deposit_columns = [
        alias
        for alias, measure in MEASURE_ALIASES.items()
        if measure not in WITHDRAWALS
    ]
    panel = clean_panel(Inputs(spark, data_dir).feed.drop(REGION, *deposit_columns))
    return build_features(panel, weekend=(5, 6, 9), impute=False)


def first_values_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a feed with no measures, keeping the first report time and flag value per machine-day."""
    report_metadata = Inputs(spark, data_dir).feed.select(
        SEQ, DAY, ATM_ID, REPORTED_DT, DUP_FLAG
    )
    return merge_duplicates(usable_reports(report_metadata))


def latest_report_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report and report count per machine-day, treating later reports as restatements."""
    reports = keyed_reports(Inputs(spark, data_dir).feed).select(
        *KEY_COLUMNS, SEQ, REGION, *MEASURES
    )
    return keep_last(reports, F.count("*").alias("n_reports"))


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's 14 most recent reports in the training history, ranked newest first."""
    latest = latest_n_rows(
        training_history(Inputs(spark, data_dir).feed), AVERAGE_WINDOW
    )
    return latest.select(ATM_ID, "recency", SEQ, DAY, *WITHDRAWALS)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw reports with the clean panel."""
    return audit.cleaning_audit(Inputs(spark, data_dir).feed)


def series_quantile_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outlier cap applied during cleaning and the amount clipped, per machine and measure."""
    return outliers.cap_report(daily_totals(Inputs(spark, data_dir).feed))


def trailing_outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each daily withdrawal amount using only the preceding year, to avoid look-ahead bias in backtests."""
    return outliers.trailing_caps(daily_amounts(Inputs(spark, data_dir).feed))


def iterative_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's outlier threshold by iterative trimming, so extreme outliers cannot mask smaller ones."""
    return outliers.trimmed_limits(daily_amounts(Inputs(spark, data_dir).feed))


def fill_gaps_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the panel's missing withdrawal amounts from each machine's scale and that day's fleet-wide demand."""
    return fill_gaps(capped_amounts(Inputs(spark, data_dir).feed))
