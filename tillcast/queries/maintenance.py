"""Queries that update stored tables incrementally as new data arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import ATM_ID, SEQ
from tillcast.models.catalog import SES
from tillcast.operators.standardize import REPORT_DAY, with_report_day
from tillcast.plans import maintenance
from tillcast.reports.regions import region_periods
from tillcast.session import new_workspace
from tillcast.sources.deliveries import FILE_ID, archived_files
from tillcast.sources.files import read_table, write_table
from tillcast.sources.inputs import Inputs
from tillcast.sources.replay import split_into_loads

# Inclusive report date cutoff for the initial panel; later reports are loaded incrementally.
PANEL_AS_OF = date(2025, 6, 15)


def upsert_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's daily totals, then merge delivered files in batches, adding late data to existing days."""
    inputs = Inputs(spark, data_dir)
    path = new_workspace(spark, "totals")
    maintenance.store_totals(inputs.feed, path)
    for files in split_into_loads(archived_files(inputs.files), FILE_ID):
        maintenance.load_totals(files, path)
    return maintenance.read_totals(spark, path)


def refresh_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a mid-June panel snapshot with later reports and return the changed rows."""
    feed = with_report_day(Inputs(spark, data_dir).feed)
    path = new_workspace(spark, "refreshed-panel")
    is_new = F.coalesce(F.col(REPORT_DAY) > PANEL_AS_OF, F.lit(False))
    maintenance.store_panel(feed.filter(~is_new), path)
    return maintenance.refresh_panel(feed.filter(is_new), path)


def upsert_retrained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain SES models only for machines with newer data and upsert them into a copy of the deployed table."""
    inputs = Inputs(spark, data_dir)
    path = new_workspace(spark, "retrained-models")
    maintenance.store_smoothing(inputs.deployed(SES), path)
    return maintenance.retrain_stale_models(inputs.feed, path)


def advance_ses_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the deployed SES levels with newer reports, keeping the smoothing parameters fixed."""
    inputs = Inputs(spark, data_dir)
    path = new_workspace(spark, "advanced-models")
    maintenance.store_smoothing(inputs.deployed(SES), path)
    return maintenance.update_model_levels(inputs.feed, path).select(
        ATM_ID, SES.amount, SES.count, "n_new", "last_train_dt"
    )


def upsert_submitted_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the submissions in batches, keeping the latest forecast per machine-day."""
    output = new_workspace(spark, "submissions")
    for batch in split_into_loads(Inputs(spark, data_dir).submissions, SEQ):
        maintenance.upsert_submissions(batch, output)
    return read_table(spark, f"{output}/forecasts")


def region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each machine's region history with effective dates, derived from its reports."""
    return write_table(
        region_periods(Inputs(spark, data_dir).feed),
        new_workspace(spark, "region-history"),
    )
