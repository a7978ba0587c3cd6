"""Read bulk CSV exports: files of any size that share one header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillcast.columns import SEQ
from tillcast.functions.cells import quote_identifier
from tillcast.functions.csv_text import has_unclosed_quote, split_fields, unquote
from tillcast.logs import log
from tillcast.operators.standardize import normalize_headers, null_missing_cells
from tillcast.session import checkpoint_dataframe, new_workspace
from tillcast.sources.csv_records import read_records
from tillcast.sources.folders import require_folder
from tillcast.sources.publications import CSV_DIALECT, Publication

_RAW_RECORD = "_raw_record"


class HeaderMismatchError(ValueError):
    """Raised when the files of one export have different headers."""


def _has_extra_fields(record: Column, n_columns: int) -> Column:
    n_commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return (n_commas >= n_columns) & (F.size(split_fields(record)) > n_columns)


def _read_single_line_csv(
    spark: SparkSession, path: str, header: Sequence[str], has_malformed: bool
) -> DataFrame:
    """Read the fields and position of each valid record with Spark's CSV reader. Records must be single-line."""
    # Spark can validate each file's header only if the column names are distinct and non-empty.
    can_validate_header = len({name.lower() for name in header if name}) == len(header)
    names = (
        list(header)
        if can_validate_header
        else [f"_c{index}" for index in range(len(header))]
    )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in names + [_RAW_RECORD] * has_malformed
        ]
    )
    # The reader detects extra fields only when column pruning is disabled.
    reader = spark.read.options(
        columnNameOfCorruptRecord=_RAW_RECORD,
        columnPruning=not has_malformed,
        **CSV_DIALECT,
    )
    # The ID alone does not give file order, because Spark packs file splits into tasks by size, not by name.
    row_id = F.monotonically_increasing_id().alias("row")
    position = F.struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    df = reader.csv(path, schema, enforceSchema=not can_validate_header).select(
        "*", position
    )
    if not has_malformed:
        return df
    # Spark rejects queries that reference only the corrupt record column, so the filter also uses a data column.
    raw_record = F.coalesce(
        _RAW_RECORD, F.left(quote_identifier(names[0]), F.lit(0)), F.lit("")
    )
    return df.filter(~_has_extra_fields(raw_record, len(header))).drop(_RAW_RECORD)


def _get_common_header(records: DataFrame, path: str) -> list[str]:
    names = F.transform(
        split_fields(F.col("text")), lambda name: F.lower(unquote(name))
    )
    headers = [
        row[0]
        for row in records.filter(F.col("record_no") == 0)
        .select(names)
        .distinct()
        .take(2)
    ]
    if len(headers) > 1:
        raise HeaderMismatchError(
            f"The files in {path} have different headers, such as {headers[0]} and {headers[1]}"
        )
    return headers[0]


def _parse_records(records: DataFrame, n_columns: int) -> DataFrame:
    """Parse the output of ``read_records`` into the fields and position of each valid data record."""
    valid_records = records.filter(
        (F.col("record_no") > 0) & ~_has_extra_fields(F.col("text"), n_columns)
    )
    columns = (unquote(F.get("fields", index)) for index in range(n_columns))
    position = F.struct("file.file_path", "record_no")
    return valid_records.withColumn("fields", split_fields(F.col("text"))).select(
        *columns, position
    )


def read_feed(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read an export as strings, normalizing column names and converting missing-value markers like ``NA`` to null.

    Unless the files have a ``seq`` column, one is added that orders rows by file name and position.

    A record with more fields than the header would put values in the wrong columns. Such records are dropped,
    counted in a warning, and written to ``quarantine``, which defaults to a workspace in the shared folder.

    Large files are always split across tasks. A first pass checks for quoted newlines, which make that more expensive.
    """
    path = require_folder(spark, path).path
    header = [
        name or ""
        for name in spark.read.csv(path, **{**CSV_DIALECT, "header": False}).first()
        or ()
    ]
    if not header:
        return spark.range(0).toDF(SEQ)
    records = spark.read.text(path).select(
        F.col("_metadata").alias("file"), F.col("value").alias("text")
    )
    text = F.col("text")
    is_malformed = _has_extra_fields(text, len(header))
    n_unclosed, n_malformed = records.agg(
        F.count_if(has_unclosed_quote(text)), F.count_if(is_malformed)
    ).first()
    if n_unclosed:
        records = checkpoint_dataframe(read_records(spark, [path]))
        header = _get_common_header(records, path)
        is_malformed = _has_extra_fields(text, len(header))
        n_malformed = records.filter(is_malformed).count()
    if n_malformed:
        malformed = records.filter(is_malformed).select(
            F.col("file.file_path").alias("path"), text
        )
        quarantine_path = (
            Publication(spark, quarantine or new_workspace(spark, "overlong"))
            .replace(malformed)
            .path
        )
        log.warning(
            "%s: left out %d records with more fields than the header; see %s",
            path,
            n_malformed,
            quarantine_path,
        )

    df = (
        _parse_records(records, len(header))
        if n_unclosed
        else _read_single_line_csv(spark, path, header, n_malformed > 0)
    )
    # The first of any duplicate columns is kept, so an existing seq takes precedence over the generated position.
    feed = normalize_headers(
        df.toDF(*(name or f"_c{index}" for index, name in enumerate(header)), SEQ)
    )
    if dict(feed.dtypes)[SEQ] == "string":
        feed = feed.withColumn(SEQ, F.col(SEQ).try_cast("bigint"))
    return null_missing_cells(feed)
