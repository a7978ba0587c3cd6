"""Incrementally ingest CSV files into a typed table, loading each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.logs import log, log_metrics, log_rows
from tillcast.operators.standardize import typed_reports
from tillcast.reports.columns import column_profiles
from tillcast.session import checkpoint_dataframe
from tillcast.sources.deliveries import (
    FEED_COLUMNS,
    FILE_ID,
    OVERLONG,
    faulty_records,
    sound_records,
)
from tillcast.sources.inbox import inbox_records
from tillcast.sources.tables import Table


def audit_records(records: DataFrame) -> DataFrame:
    """Checkpoint the output of ``file_records`` and log how many files and records are unusable."""
    records = checkpoint_dataframe(records)
    is_file_start = F.coalesce("record_no", F.lit(1)) == 1
    is_unusable_file_start = is_file_start & (F.col("fault") != OVERLONG)
    counts = records.agg(
        F.count_if(is_file_start).alias("n_files"),
        F.count_if(is_unusable_file_start).alias("n_unusable_files"),
        F.count("record_no").alias("n_records"),
        F.count_if(F.col("fault") == OVERLONG).alias("n_overlong"),
    )
    if log_metrics("delivered files", counts)["n_unusable_files"]:
        unusable_files = faulty_records(records.filter(is_unusable_file_start))
        log_rows(
            "first unusable files",
            unusable_files.drop("record_no", "text").orderBy(FILE_ID),
        )
    return records


def source_file_ids(records: DataFrame) -> DataFrame:
    """Return the distinct source file IDs in ``records``."""
    return records.select(FILE_ID).distinct()


def ingest(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Append new inbox files to ``output/reports`` and their malformed records to ``output/quarantine``.

    Already ingested files are not opened. Return all reports loaded so far.
    No cleaning is applied: records with null keys, duplicate flags or negative values are retained.
    """
    reports = Table(spark, f"{output}/reports")
    quarantine = Table(spark, f"{output}/quarantine")
    records = audit_records(
        inbox_records(spark, inbox, lambda files: reports.unseen(files, FILE_ID))
    )
    # The quarantine is written first and tracks its own processed files, so a failure between the writes is safe to retry.
    malformed = quarantine.unseen(faulty_records(records), FILE_ID)
    quarantine.append(malformed, receipts=source_file_ids(malformed))
    typed = typed_reports(sound_records(records)).select(
        FILE_ID, "record_no", *FEED_COLUMNS
    )
    reports.append(typed, receipts=source_file_ids(records))
    return reports.read()


def profile_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Return the ``column_profiles`` of an inbox, logging a warning for each file with columns that would be ignored."""
    profiles = checkpoint_dataframe(
        column_profiles(checkpoint_dataframe(inbox_records(spark, inbox)))
    )
    column_names = F.sort_array(
        F.collect_list(F.struct("column_no", "column_name"))
    ).column_name
    for file_id, ignored_cols in (
        profiles.filter(F.col("read_as").isNull())
        .groupBy(FILE_ID)
        .agg(column_names)
        .toLocalIterator()
    ):
        log.warning("file %d: ignoring the columns %s", file_id, ignored_cols)
    return profiles
