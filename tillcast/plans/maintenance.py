"""Idempotent jobs that update stored tables incrementally."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    ATM_ID,
    KEY_COLUMNS,
    MEASURES,
    PREDICTIONS,
    REGION,
    SEQ,
)
from tillcast.functions.numbers import MONEY_TOLERANCE
from tillcast.models.catalog import SES
from tillcast.models.runs import join_slices, materialize_sorted_history
from tillcast.models.smoothing import update_levels, fit_ses
from tillcast.operators.daily import daily_totals
from tillcast.operators.forecast import finalize_forecast
from tillcast.operators.ordering import repartition_by_machine_range
from tillcast.operators.panel import align_daily, cap_outliers
from tillcast.operators.standardize import (
    drop_null_keys,
    existing_columns,
    rejected_reports,
    require_columns,
    training_history,
    typed_rows,
)
from tillcast.operators.totals import (
    REGION_SEQ,
    add_totals,
    newest_versions,
    report_totals,
)
from tillcast.plans.ingest import source_file_ids, audit_records
from tillcast.session import checkpoint_dataframe
from tillcast.sources.deliveries import FILE_ID, file_records, sound_records
from tillcast.sources.tables import Table


def _daily_table(spark: SparkSession, path: str) -> Table:
    """Return a table keyed by day first, since each load covers a few days for many machines."""
    return Table(spark, path, key=(DAY, ATM_ID))


def _panel_table(spark: SparkSession, path: str) -> Table:
    """Return a table keyed by machine first, since a refresh reads the full history of a subset of machines."""
    return Table(spark, path, key=KEY_COLUMNS)


def _machine_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, key=[ATM_ID])


def _filter_unseen_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with an unprocessed ``seq``. Since ``seq`` mostly increases, few receipts need to be scanned."""
    return checkpoint_dataframe(
        table.unseen(df, SEQ, since=df.agg(F.min(SEQ)).first()[0])
    )


def _compute_totals(feed: DataFrame, delivered: bool) -> DataFrame:
    totals = daily_totals(feed)
    measures = (
        F.col(name) if name in totals.columns else F.lit(0.0).alias(name)
        for name in MEASURES
    )
    n_delivered = F.col("n_reports") if delivered else F.lit(0).cast("bigint")
    return totals.select(
        *KEY_COLUMNS, *measures, "n_reports", n_delivered.alias("n_delivered")
    )


def store_totals(feed: DataFrame, path: str) -> None:
    """Initialize the daily totals table from a feed."""
    _daily_table(feed.sparkSession, path).replace(
        _compute_totals(feed, delivered=False)
    )


def load_totals(files: DataFrame, path: str) -> None:
    """Merge delivered files into the daily totals, writing only affected days. Already loaded files are skipped."""
    table = _daily_table(files.sparkSession, path)
    records = audit_records(file_records(table.unseen(files, FILE_ID)))
    table.merge(
        _compute_totals(sound_records(records), delivered=True),
        add_totals,
        receipts=source_file_ids(records),
    )


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily totals. ``action`` marks each row as ``inserted``, ``updated`` or ``kept`` by incremental loads."""
    n_delivered = F.col("n_delivered")
    action = (
        F.when(n_delivered == 0, "kept")
        .when(n_delivered == F.col("n_reports"), "inserted")
        .otherwise("updated")
    )
    return (
        Table(spark, path)
        .read()
        .select(*KEY_COLUMNS, *MEASURES, "n_reports", action.alias("action"))
    )


def _build_panel_from_totals(totals: DataFrame) -> DataFrame:
    """Build the clean panel, preserving each day's totals before capping and filling in ``uncapped``."""
    uncapped = F.struct(
        *existing_columns(totals, (REGION, REGION_SEQ, *MEASURES, "n_reports"))
    )
    with_uncapped = totals.withColumn(
        "uncapped", F.when(F.col("n_reports") > 0, uncapped)
    )
    return align_daily(cap_outliers(with_uncapped.drop(REGION_SEQ, "n_reports")))


def store_panel(feed: DataFrame, path: str) -> None:
    """Initialize a clean panel that ``refresh_panel`` can update incrementally."""
    _panel_table(feed.sparkSession, path).replace(
        _build_panel_from_totals(
            repartition_by_machine_range(add_totals(report_totals(feed)))
        )
    )


def _panel_action(panel: DataFrame) -> Column:
    """Compare each rebuilt row with its ``old`` struct and return ``inserted``, ``updated`` or null if unchanged."""
    old = F.col("old")
    change_conditions = [
        ~F.col(name).eqNullSafe(old[name]) for name in existing_columns(panel, [REGION])
    ] + [
        F.coalesce(
            F.abs(F.col(name) - old[name]) > MONEY_TOLERANCE,
            ~F.col(name).eqNullSafe(old[name]),
        )
        for name in existing_columns(panel, MEASURES)
    ]
    return F.when(old.isNull(), "inserted").when(
        reduce(or_, change_conditions, F.lit(False)), "updated"
    )


def refresh_panel(incoming_reports: DataFrame, path: str) -> DataFrame:
    """Merge reports received after ``store_panel`` into the panel and return the changed rows.

    A single new report can change a machine's outlier cap or fill its region on other days, so affected
    machines are fully rebuilt from their stored totals, without rereading earlier reports.
    Each report must already have a unique ``seq`` and is merged only once.
    """
    require_columns(arrivals=(incoming_reports, (SEQ, DAY, ATM_ID)))
    table = _panel_table(incoming_reports.sparkSession, path)
    new_reports = _filter_unseen_rows(incoming_reports, table)
    new_totals = add_totals(report_totals(new_reports))
    stored = table.read(
        matching=checkpoint_dataframe(new_totals.select(ATM_ID).distinct())
    )

    stored_totals = stored.select(
        *KEY_COLUMNS,
        "uncapped.*",
        F.struct(*stored.drop(*KEY_COLUMNS).columns).alias("old"),
    )
    combined = new_totals.unionByName(
        stored_totals, allowMissingColumns=True
    ).repartition(ATM_ID)
    rebuilt = _build_panel_from_totals(
        add_totals(combined, F.first("old", ignorenulls=True).alias("old"))
    )
    uncapped_changed = ~F.col("uncapped").eqNullSafe(F.col("old.uncapped"))
    with_action = rebuilt.withColumn("action", _panel_action(rebuilt))
    changes = checkpoint_dataframe(
        with_action.filter(F.col("action").isNotNull() | uncapped_changed).drop("old")
    )

    table.upsert(changes.drop("action"), receipts=new_reports.select(SEQ))
    return changes.drop("uncapped").dropna(subset=["action"])


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean panel maintained by ``store_panel`` and ``refresh_panel``."""
    return Table(spark, path).read().drop("uncapped")


def store_smoothing(params: DataFrame, path: str) -> None:
    """Copy SES parameters to a model table that ``retrain_stale_models`` and ``update_model_levels`` can update."""
    _machine_table(params.sparkSession, path).replace(params.select(*SES.columns))


def retrain_stale_models(feed: DataFrame, path: str) -> DataFrame:
    """Fit models that are missing or older than the latest data; return the model table with an ``action`` column."""
    table = _machine_table(feed.sparkSession, path)
    history = materialize_sorted_history(training_history(feed))
    stored = table.read().select(
        ATM_ID, "last_train_dt", F.lit("updated").alias("action")
    )
    latest_dates = (
        history.groupBy(ATM_ID).agg(F.max(DAY).alias(DAY)).join(stored, ATM_ID, "left")
    )
    stale_or_missing = latest_dates.filter(
        F.col("last_train_dt").isNull() | (F.col(DAY) > F.col("last_train_dt"))
    )
    machines_to_train = checkpoint_dataframe(
        stale_or_missing.select(ATM_ID, "action").fillna("inserted")
    )
    table.upsert(fit_ses(join_slices(history, machines_to_train.select(ATM_ID))))
    return (
        table.read()
        .join(machines_to_train, ATM_ID, "left")
        .fillna("kept", subset=["action"])
    )


def update_model_levels(feed: DataFrame, path: str) -> DataFrame:
    """Update the stored SES levels with newer reports; return every model with its count of new rows."""
    table = _machine_table(feed.sparkSession, path)
    updated_models = checkpoint_dataframe(
        update_levels(training_history(feed), table.read())
    )
    table.upsert(updated_models.filter(F.col("n_new") > 0).drop("n_new"))
    return updated_models


def upsert_submissions(submissions: DataFrame, output: str) -> None:
    """Upsert raw forecasts into ``output/forecasts``, keeping the highest ``seq`` per machine-day.

    Rows without a valid key go to ``output/quarantine``. Each row must already have a unique ``seq`` and is
    loaded only once, so batches may overlap and arrive out of order.
    """
    require_columns(submissions=(submissions, (SEQ, DAY, ATM_ID, *PREDICTIONS)))
    spark = submissions.sparkSession
    Table(spark, f"{output}/quarantine", key=[SEQ]).insert_new(
        rejected_reports(submissions)
    )
    table = _daily_table(spark, f"{output}/forecasts")
    new_submissions = _filter_unseen_rows(
        drop_null_keys(typed_rows(submissions, PREDICTIONS)), table
    )
    versions = finalize_forecast(new_submissions).withColumn(
        "n_versions", F.lit(1).cast("bigint")
    )
    table.merge(
        newest_versions(versions), newest_versions, receipts=new_submissions.select(SEQ)
    )
