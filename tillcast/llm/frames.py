"""Helpers for adding result columns to a document DataFrame while preserving its other columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import unique_column_name

_MAX_DOC_ID = 2**63 - 1


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of ``struct_col`` as columns, replacing existing columns with the same names.

    The struct is expanded by a generator expression. Spark cannot push filters on its fields below the
    generator, so it is evaluated once per row regardless of how the fields are used.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *columns_except(df, field_names), F.inline_outer(F.array(struct_col))
    )


def document_key() -> Column:
    """Return the document join and sort key: ``doc_id`` (nulls last), with the text hash as a tiebreaker."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64("text").alias("variant"),
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join (``document_key``, value) results onto ``docs`` as ``output_col``; unmatched documents get null."""
    key = unique_column_name(docs, f"{output_col}_key")
    return (
        docs.withColumn(key, document_key())
        .join(results.toDF(key, output_col), key, "left")
        .drop(key)
    )
