"""Near-duplicate detection with SimHash: similar texts have fingerprints within a small Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import unique_column_name
from tillcast.llm.batches import (
    Words,
    slice_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tillcast.llm.components import connected_components
from tillcast.llm.covering import find_hamming_edges
from tillcast.llm.frames import document_key
from tillcast.operators.skew import join_salted
from tillcast.session import checkpoint_dataframe

_SEED = 42
_SLICE_BYTES = 2**19
_MAX_SHINGLES_PER_CHUNK = 2**16 - 1


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hashes of all shingles, flattened in text order, and the shingle count per text."""
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.firsts, n_shingles), np.repeat(widths, n_shingles)
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
            "<u8",
            n_shingles.sum(),
        ),
        n_shingles,
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, n_shingles = _shingle_hashes(Words.of(texts), shingle_words)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for doc_bit_counts, doc_hashes in zip(
        bit_counts, np.split(hashes, lengths_to_offsets(n_shingles)[1:-1])
    ):
        for start in range(0, len(doc_hashes), _MAX_SHINGLES_PER_CHUNK):
            bits = np.unpackbits(
                doc_hashes[start : start + _MAX_SHINGLES_PER_CHUNK].view(np.uint8)
            )
            doc_bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8")


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a signed long.

    ASCII letters are lower-cased, and each shingle of ``shingle_words`` space-joined words is hashed with XXH64.
    A fingerprint bit is set if it is set in more than half of the hashes. A shorter text forms a single shingle.
    Null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            fingerprints[rows] = _fingerprints(
                pc.ascii_lower(texts[rows]), shingle_words
            )
        return pa.array(fingerprints)

    return fingerprint(text)


def _compute_document_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(F.col("text"), shingle_words)
    return checkpoint_dataframe(
        docs.select(
            "doc_id", document_key().alias("document"), fingerprint.alias("fingerprint")
        )
    )


def _with_component_roots(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each connected component. Input fingerprints must be distinct."""
    fingerprints = checkpoint_dataframe(fingerprints)
    roots = connected_components(
        find_hamming_edges(fingerprints, max_distance, max_bucket)
    ).toDF("fingerprint", "root")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 4096,
) -> DataFrame:
    """Group near-duplicates and return (``doc_id``, ``fingerprint``, ``component_id``) for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in
    the connected component. Texts without words have fingerprint 0 and are linked like any other. Rows with a
    null id are linked too, and ``component_id`` is null only if every member's id is null. Rows that share an id
    are linked only by text similarity. Other columns are not returned.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints = _compute_document_fingerprints(docs, shingle_words).drop("document")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    with_roots = checkpoint_dataframe(
        _with_component_roots(distinct_fingerprints, max_distance, max_bucket)
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_salted(
        with_roots, component_ids, ["root"], ["fingerprint"]
    ).select("fingerprint", "component_id")
    return join_salted(fingerprints, components, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 4096,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group of ``near_duplicate_groups``.

    Null ids sort last. Remaining ties, including duplicate rows, are broken by row content.
    """
    distinct_fingerprints = (
        _compute_document_fingerprints(docs, shingle_words)
        .groupBy("fingerprint")
        .agg(F.min("document").alias("document"))
    )
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "turn")
    canonical_keys = (
        _with_component_roots(distinct_fingerprints, max_distance, max_bucket)
        .groupBy("root")
        .agg(F.min("document").alias(key_col))
    )
    return (
        docs.select(
            "*",
            document_key().alias(key_col),
            F.xxhash64(F.to_json(F.struct("*"))).alias(rank_col),
        )
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
