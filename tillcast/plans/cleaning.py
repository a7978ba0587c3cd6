"""Jobs that turn raw reports into the clean panel and the feature matrix."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    ATM_ID,
    MEASURE_ALIASES,
    MEASURES,
    REGION,
    REPORTED_DT,
    SEQ,
)
from tillcast.functions.calendar import DEFAULT_WEEKEND
from tillcast.logs import log, log_metrics, log_rows, log_values
from tillcast.operators.audit import (
    daily_audit_stats,
    panel_summary,
    audit_count_aggregates,
)
from tillcast.operators.daily import merge_duplicates
from tillcast.operators.features import build_features
from tillcast.operators.ordering import repartition_by_machine_range, sort_panel
from tillcast.operators.panel import complete_panel
from tillcast.operators.partitions import estimate_num_partitions
from tillcast.operators.standardize import (
    KEPT,
    clip_negative,
    normalize_headers,
    existing_columns,
    rejected_reports,
    report_status,
    typed_reports,
)
from tillcast.plans.ingest import audit_records
from tillcast.session import cached, run_concurrently, checkpoint_dataframe
from tillcast.sources.deliveries import FEED_COLUMNS, FILE_ID, sound_records
from tillcast.sources.files import write_table
from tillcast.sources.inbox import inbox_records
from tillcast.sources.publications import Publication

_METADATA_COLUMNS = (SEQ, FILE_ID, "record_no")


class EmptyPanelError(ValueError):
    """Raised when no reports remain after cleaning."""


def standardize(feed: DataFrame, output: str) -> DataFrame:
    """Split a feed into ``output/reports`` (typed) and ``output/quarantine`` (raw, with a rejection reason).

    Return all reports with typed columns and a ``status``.
    """
    reports = typed_reports(feed)
    with_status = clip_negative(reports).select(
        *existing_columns(reports, (SEQ, DAY, ATM_ID, REGION, *MEASURES, REPORTED_DT)),
        report_status(reports).alias("status"),
    )
    valid = write_table(
        with_status.filter(F.col("status") == KEPT).drop("status"), f"{output}/reports"
    )
    quarantine = write_table(rejected_reports(feed), f"{output}/quarantine")
    rejected = clip_negative(typed_reports(quarantine)).select(
        *valid.columns, F.col("reason").alias("status")
    )
    return valid.withColumn("status", F.lit(KEPT)).unionByName(rejected)


def _log_input(feed: DataFrame) -> None:
    """Log the columns and sample rows. If a measure is missing, warn about unknown columns, which may be misspellings."""
    normalized = normalize_headers(feed).drop(*_METADATA_COLUMNS)
    log_rows("feed, first rows", normalized)
    available = {MEASURE_ALIASES.get(name, name) for name in normalized.columns}
    missing = [name for name in MEASURES if name not in available]
    if missing and (unknown := sorted(available.difference(FEED_COLUMNS))):
        log.warning(
            "feed: found no %s, and ignoring %s", ", ".join(missing), ", ".join(unknown)
        )


def _build_sorted_panel(feed: DataFrame, allow_empty: bool) -> DataFrame:
    """Build the clean panel, range-partitioned by machine and sorted, and log the dropped row counts."""
    daily_stats = daily_audit_stats(feed)
    audit = Observation()
    _log_input(feed)
    panel_cols = existing_columns(daily_stats, (DAY, ATM_ID, REGION, SEQ, *MEASURES))
    # Checkpoint so that sampling for range partitioning does not run the aggregation a second time.
    daily_stats = checkpoint_dataframe(
        daily_stats.observe(audit, *audit_count_aggregates(daily_stats))
        .filter(F.col("n_kept") > 0)
        .select(*panel_cols)
    )
    log_values("cleaning", audit.get)
    if not audit.get["n_kept"] and not allow_empty:
        raise EmptyPanelError(
            f"None of the {audit.get['n_input']} reports survived cleaning"
        )
    return sort_panel(
        complete_panel(
            merge_duplicates(
                repartition_by_machine_range(daily_stats, estimate_num_partitions(feed))
            )
        )
    )


def _publish_panel(
    panel: DataFrame, publication: Publication, run_id: str | None
) -> DataFrame:
    published = publication.replace(panel, run_id).read()
    log_metrics("clean panel", panel_summary(published))
    return published


def clean(
    feed: DataFrame,
    output: str,
    file_format: str = "parquet",
    run_id: str | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Overwrite the clean panel at ``output``, log the dropped row counts, and return the panel as written.

    If ``allow_empty`` is False and no rows remain, raise ``EmptyPanelError`` and leave the existing panel unchanged.
    """
    publication = Publication(feed.sparkSession, output, file_format)
    if publication.is_at(run_id):
        log.info("clean panel: already written by run %s", run_id)
        return publication.read()
    return _publish_panel(_build_sorted_panel(feed, allow_empty), publication, run_id)


def clean_folder(
    spark: SparkSession, inbox: str, output: str, allow_empty: bool = False
) -> DataFrame:
    """Clean a folder of incoming CSV files into a CSV panel, skipping unreadable files and records."""
    feed = sound_records(audit_records(inbox_records(spark, inbox)))
    return clean(feed, output, "csv", allow_empty=allow_empty)


def clean_and_featurize(
    feed: DataFrame,
    panel_output: str,
    features_output: str,
    weekend: Iterable[int] = DEFAULT_WEEKEND,
    impute: bool = True,
    file_format: str = "parquet",
    run_id: str | None = None,
    allow_empty: bool = True,
) -> list[DataFrame]:
    """Write the panel as ``clean`` does, overwrite the feature matrix, and return both as written.

    The features reuse the panel's partitioning, so they need no additional shuffle or sort.
    """
    spark = feed.sparkSession
    publication = Publication(spark, panel_output, file_format)
    panel = (
        repartition_by_machine_range(publication.read())
        if publication.is_at(run_id)
        else _build_sorted_panel(feed, allow_empty)
    )
    with cached(panel):
        features = sort_panel(build_features(panel, weekend, impute))
        write_features = partial(
            write_table, features, features_output, file_format, run_id
        )
        return run_concurrently(
            spark, [partial(_publish_panel, panel, publication, run_id), write_features]
        )
