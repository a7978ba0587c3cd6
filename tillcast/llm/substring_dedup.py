"""Deduplicate passages across a corpus using prefix-partitioned suffix trees.

1. Count prefixes and find those with too many suffixes for one task (``frequent_prefixes``).
2. Key each suffix by its shortest infrequent prefix, and partition the prefixes into groups of similar size.
3. Build each group's subtrees in memory and extract the repeats from their deep nodes (``repeated_spans``).
4. Remove the repeated spans from the texts (``remove_repeats``).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import unique_column_name
from tillcast.llm.batches import Words, slice_by_bytes, join_words, lengths_to_offsets
from tillcast.llm.expressions import let, text_or_empty
from tillcast.llm.frames import document_key, join_document_results, with_struct_fields
from tillcast.llm.suffix_tree import maximal_repeats
from tillcast.llm.suffixes import (
    LOCATION_DTYPE,
    MinimizerSuffixes,
    deduplicate_suffixes,
    decompress_blocks,
    build_compression_dictionary,
)
from tillcast.session import checkpoint_dataframe, setting, get_parallelism

GROUP_SIZE = 2**16
_SLICE_BYTES = 2**21
_LONGEST_WINDOW = np.iinfo(LOCATION_DTYPE["length"]).max // 2
# The frequent prefixes are broadcast, at 8 bytes each.
_MAX_FREQUENT = 2**23


def frequent_prefixes(
    docs: DataFrame, window: int, limit: int
) -> tuple[np.ndarray, int]:
    """Return the sorted hashes of the prefixes that need extending, and the total suffix count of the corpus.

    Includes every prefix shared by more than ``limit`` suffixes. All prefix lengths are counted in one pass. Each
    batch prunes counts below its proportional share of ``limit / 2``, so the total undercount is at most
    ``limit / 2``. If the result is too large to broadcast, the limit is doubled, which produces larger groups
    but the same repeats.
    """
    corpus_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                texts = batch["text"][rows]
                suffixes = MinimizerSuffixes(texts, window)
                prefixes, counts = np.unique(
                    np.concatenate([*suffixes.prefixes()]), return_counts=True
                )
                is_candidate = (
                    counts
                    > limit
                    / 2
                    * pc.sum(pc.binary_length(texts), min_count=0).as_py()
                    / corpus_bytes
                )
                yield pa.record_batch(
                    {
                        "prefix": prefixes[is_candidate],
                        "n_suffixes": counts[is_candidate],
                    }
                )
                yield pa.record_batch(
                    {
                        "prefix": pa.nulls(1, pa.int64()),
                        "n_suffixes": [len(suffixes.starts)],
                    }
                )

    partial_counts = docs.select("text").mapInArrow(
        count_prefixes, "prefix long, n_suffixes long"
    )
    totals = partial_counts.groupBy("prefix").agg(
        F.sum("n_suffixes").alias("n_suffixes")
    )
    # Null represents the empty prefix, which matches every suffix.
    is_empty_prefix = F.col("prefix").isNull()
    threshold = limit / 2
    frequent = checkpoint_dataframe(
        totals.filter(is_empty_prefix | (F.col("n_suffixes") > threshold))
    )
    while frequent.count() > _MAX_FREQUENT:
        threshold *= 2
        frequent = frequent.filter(is_empty_prefix | (F.col("n_suffixes") > threshold))
    table = frequent.toArrow()
    return (
        np.sort(table["prefix"].drop_null().to_numpy()),
        pc.max(table["n_suffixes"]).as_py() or 0,
    )


def _locations_to_spans(locations: np.ndarray) -> pa.RecordBatch:
    columns = {
        name: np.ascontiguousarray(locations[name])
        for name in ("id", "variant", "start")
    }
    return pa.record_batch({**columns, "end": locations["start"] + locations["length"]})


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge intervals given separately sorted starts and ends. A start past the previous end begins a new one."""
    merged_starts = F.filter(
        starts,
        lambda start, index: F.coalesce(start > F.get(ends, index - 1), F.lit(True)),
    )
    merged_ends = F.filter(
        ends, lambda end, index: F.coalesce(end < F.get(starts, index + 1), F.lit(True))
    )
    return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


def repeated_spans(
    docs: DataFrame, window: int = 20, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return (``document``, ``spans``), covering every ``window``-word sequence that has an earlier occurrence.

    ``document`` is the ``document_key``. Spans are disjoint (``start``, ``end``) ranges of zero-based word
    offsets, with ``end`` exclusive. ``group_size`` is the number of suffixes per task, at about 1.5 kB each.
    """
    if not 1 <= window <= _LONGEST_WINDOW or group_size < 4:
        raise ValueError(
            f"window must be between 1 and {_LONGEST_WINDOW}, and group_size at least 4."
        )
    prefixes, n_suffixes = frequent_prefixes(docs, window, group_size // 4)
    sc = docs.sparkSession.sparkContext
    broadcast_prefixes = sc.broadcast(prefixes)
    n_groups = max(math.ceil(n_suffixes / group_size), sc.defaultParallelism)
    # These samples only tune shuffle compression and do not affect the results.
    samples = docs.select(F.substring(text_or_empty(), 1, 300).cast("binary")).take(
        2000
    )
    compression_dict = build_compression_dictionary(
        [bytes(sample) for (sample,) in samples]
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                suffixes = MinimizerSuffixes(batch["text"][rows], window)
                yield suffixes.parcels(
                    batch["document"][rows],
                    broadcast_prefixes.value,
                    n_groups,
                    compression_dict,
                )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = np.empty(0, LOCATION_DTYPE)
        segments = np.empty(0, object)
        for batch_locations, batch_segments in (
            decompress_blocks(batch, compression_dict) for batch in batches
        ):
            yield _locations_to_spans(batch_locations[batch_locations["settled"]])
            locations = np.concatenate(
                [locations, batch_locations[~batch_locations["settled"]]]
            )
            segments = np.concatenate(
                [segments, batch_segments[~batch_locations["settled"]]]
            )
            # A very common passage still arrives once per input batch, so deduplicate the buffer as it grows.
            if len(locations) > 2 * group_size:
                earliest, duplicates = deduplicate_suffixes(locations, segments)
                yield _locations_to_spans(locations[duplicates])
                locations = locations[earliest]
                segments = segments[earliest]
        yield _locations_to_spans(maximal_repeats(locations, segments, window))

    raw_spans = (
        docs.select(document_key().alias("document"), "text")
        .mapInArrow(partition_suffixes, "group int, places binary, stretches binary")
        .repartitionById(min(n_groups, get_parallelism(docs.sparkSession)), "group")
        .groupBy("group")
        .applyInArrow(find_repeats, "id long, variant long, start int, end int")
        .groupBy("id", "variant")
        .agg(F.collect_set(F.struct("start", "end")).alias("pieces"))
    )
    merged_spans = let(
        F.sort_array("pieces.start"),
        lambda starts: let(
            F.sort_array("pieces.end"), partial(_merge_intervals, starts)
        ),
    )
    # The shuffled suffix blocks dominate disk usage and are not needed once the spans are checkpointed.
    with setting(
        docs.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        spans = raw_spans.select(
            F.struct("id", "variant").alias("document"), merged_spans.alias("spans")
        )
    return checkpoint_dataframe(spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    offsets = lengths_to_offsets(words.counts)
    base_offsets = np.repeat(
        words.firsts, pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            base_offsets + spans.flatten().field(endpoint).to_numpy(),
            minlength=offsets[-1] + 1,
        )
        for endpoint in ("start", "end")
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    n_kept = np.diff(lengths_to_offsets(keep_mask)[offsets])
    fields = [
        join_words(words.flat.filter(keep_mask), n_kept).cast(pa.string()),
        words.counts,
        words.counts - n_kept,
    ]
    return pa.StructArray.from_arrays(fields, ["kept_text", "n_words", "n_removed"])


def _remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("kept_text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            yield from (
                _remove_spans_batch(texts[rows], batch_spans[rows])
                for rows in slice_by_bytes(texts, _SLICE_BYTES)
            )

    return remove_spans_udf(text, spans)


def remove_repeats(
    docs: DataFrame, window: int = 20, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove repeated passages, adding ``kept_text``, ``n_words`` and ``n_removed``.

    A word is removed if it is part of a ``window``-word sequence that also occurs earlier, either in a document
    with a smaller id or in the same text. Sequences are matched against the original input and may overlap their
    earlier occurrence. The remaining words are joined with single spaces.

    Null text has no words and yields an empty ``kept_text``. Null ids sort last, different texts with the same
    id are ordered deterministically, and duplicate rows are not treated as repeats of each other.
    """
    spans_col = unique_column_name(docs, "spans")
    with_spans = join_document_results(
        docs, repeated_spans(docs, window, group_size), spans_col
    )
    return with_struct_fields(
        with_spans, _remove_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
