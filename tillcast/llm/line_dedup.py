"""Remove boilerplate by deduplicating long lines that occur in many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import unique_column_name
from tillcast.llm.expressions import WHITESPACE, let, lines, text_or_empty
from tillcast.llm.frames import document_key, join_document_results, with_struct_fields
from tillcast.operators.skew import join_lookup
from tillcast.session import checkpoint_dataframe


def hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return (``document``, ``doc_id``, ``position``, ``line_hash``) for each line whose key meets ``min_length``.

    The deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. The 128-bit hash
    makes collisions negligible even for 10^13 distinct lines.
    """
    trimmed = F.btrim("line", F.lit(WHITESPACE))
    dedup_key = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return (
        docs.select(document_key().alias("document"), "doc_id", "text")
        .select(
            "document",
            "doc_id",
            F.posexplode(lines(text_or_empty())).alias("position", "line"),
        )
        .filter(F.length(trimmed) >= min_length)
        .select(
            "document",
            "doc_id",
            "position",
            F.unhex(F.md5(dedup_key)).alias("line_hash"),
        )
    )


def find_frequent_lines(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_documents`` distinct ids, and the largest id as ``keeper``."""
    return (
        line_hashes.groupBy("line_hash")
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )


def _with_dropped_positions(
    docs: DataFrame, output_col: str, min_documents: int, min_length: int
) -> DataFrame:
    """Add ``output_col`` with the positions of the lines to drop from each document, or null if there are none."""
    line_hashes = checkpoint_dataframe(hash_lines(docs, min_length))
    dropped_positions = (
        join_lookup(
            line_hashes,
            find_frequent_lines(line_hashes, min_documents),
            ["line_hash"],
            spread_by=["document", "position"],
        )
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.collect_set("position"))
    )
    return join_document_results(
        docs, checkpoint_dataframe(dropped_positions), output_col
    )


def _build_dedup_result(dropped_positions: Column) -> Column:
    def reassemble(all_lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_positions
        )
        deduped_text = F.array_join(
            F.transform(kept_positions, lambda position: all_lines[position]), "\n"
        )
        return F.struct(
            F.when(dropped_positions.isNull(), F.col("text"))
            .otherwise(deduped_text)
            .alias("kept_text"),
            F.size(all_lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped_positions), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    return let(lines(text_or_empty()), reassemble)


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Deduplicate frequent lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents
    is removed from all but the one with the largest id. Other lines keep their content and order.

    A null or empty text counts as one empty line and is returned unchanged. Rows that share an id count as one
    document. Rows with a null id do not count towards the threshold, but still have frequent lines removed.

    Lines are shuffled as hashes and counts are partially aggregated before each shuffle, so a line found in every
    document costs no more than the same number of distinct lines. The full texts are shuffled at most once.
    """
    dropped_col = unique_column_name(docs, "dropped")
    return with_struct_fields(
        _with_dropped_positions(docs, dropped_col, min_documents, min_length),
        _build_dedup_result(F.col(dropped_col)),
    ).drop(dropped_col)


def strip_frequent_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from ``drop_frequent_lines``, keeping the same rows and columns."""
    dropped_col = unique_column_name(docs, "dropped")
    annotated_docs = _with_dropped_positions(
        docs, dropped_col, min_documents, min_length
    )
    return annotated_docs.withColumn(
        "text", _build_dedup_result(F.col(dropped_col)).kept_text
    ).drop(dropped_col)
