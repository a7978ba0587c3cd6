"""Read inputs from CSV, Parquet or an upstream job's table, and write results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SEQ
from tillcast.operators.standardize import (
    coerce_numeric,
    normalize_headers,
    null_missing_cells,
    parse_dates,
    require_columns,
)
from tillcast.sources.exports import read_feed
from tillcast.sources.folders import require_folder
from tillcast.sources.publications import Publication
from tillcast.sources.tables import Table

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
_COMPATIBLE_TYPES = {
    "string": ("string",),
    "boolean": ("string", "boolean"),
    "date": ("string", "date", "timestamp"),
    **dict.fromkeys(("int", "bigint", "double"), ("string", *_NUMERIC_TYPES)),
}


class ColumnTypeError(TypeError):
    """Raised when a table's column types are incompatible with the declared schema."""


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str = "table"
) -> DataFrame:
    """Select the ``schema`` columns by name and cast them. Raises on missing columns or incompatible types."""
    require_columns(**{source: (df, list(schema))})
    selected = normalize_headers(df).select(*schema)
    type_errors = [
        f"{name} is {dtype}, not {schema[name]}"
        for name, dtype in selected.dtypes
        if not dtype.startswith(_COMPATIBLE_TYPES[schema[name]])
    ]
    if type_errors:
        raise ColumnTypeError(
            f"{source} has columns of the wrong type: {'; '.join(type_errors)}"
        )
    date_cols = [
        name
        for name, dtype in selected.dtypes
        if schema[name] == "date" and dtype == "string"
    ]
    numeric_cols = [
        name
        for name, dtype in selected.dtypes
        if schema[name] in _NUMERIC_TYPES and not dtype.endswith("int")
    ]
    typed = coerce_numeric(parse_dates(selected, date_cols, times=()), numeric_cols)
    return typed.select(
        *(F.col(name).try_cast(dtype).alias(name) for name, dtype in schema.items())
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    raw_text: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Read a job's output, Parquet files or a CSV export from ``path``, detecting the format.

    If ``schema`` (column name to type) is given, the result is validated against it and cast. Missing-value markers
    like ``NA`` become null in CSV exports, and also in Parquet files unless ``raw_text`` is false. CSV records with
    more fields than the header are written to ``quarantine``.
    """
    folder = require_folder(spark, path)
    outputs = [] if folder.is_file() else [Publication(spark, path), Table(spark, path)]
    if existing_outputs := [output for output in outputs if output.exists()]:
        df = existing_outputs[0].read()
    elif folder.path.endswith(".parquet") or folder.has_match("{*,*/*,*/*/*}.parquet"):
        df = spark.read.parquet(folder.path)
        if SEQ not in normalize_headers(df).columns:
            df = df.withColumn(
                SEQ, F.struct("_metadata.file_path", "_metadata.row_index")
            )
        df = null_missing_cells(df) if raw_text else df
    else:
        df = read_feed(spark, path, quarantine)
    return conform_to_schema(df, schema, folder.path) if schema else df


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", label: str | None = None
) -> DataFrame:
    """Publish ``df`` at ``path``, replacing any previous result, and return the data read back from storage."""
    return Publication(df.sparkSession, path, file_format).replace(df, label).read()
