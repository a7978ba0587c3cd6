"""Link 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing (Pagh, 2016).

Each bit position gets a non-zero label from GF(2)^(radius + 1), and each non-zero vector ``v`` of that space
defines a mask: the positions whose label has an odd inner product with ``v``. The labels of at most ``radius``
differing bits cannot span the space, so some ``v`` is orthogonal to them all. Under its mask the two
fingerprints are equal, so there are no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.skew import join_lookup
from tillcast.session import checkpoint_dataframe, get_parallelism

_BUCKET_KEYS = ["mask", "masked"]


def build_covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bits outside ``fixed`` are disjoint from at least one mask.

    Each mask includes the bits of ``fixed`` and about half of the remaining bits.
    """
    n_vectors = 2 ** (radius + 1) - 1
    # Unit vectors come first: with more free bits than the radius they span the space, so every mask gains a bit.
    labels = sorted(
        range(1, n_vectors + 1),
        key=lambda label: (label.bit_count() > 1, label.bit_count() % 2 == 0),
    )
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    masks = {
        fixed % 2**64
        | sum(
            1 << bit
            for i, bit in enumerate(free)
            if (labels[i % n_vectors] & vector).bit_count() % 2
        )
        for vector in range(1, n_vectors + 1)
    }
    return sorted(mask - 2**64 if mask >> 63 else mask for mask in masks)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the row pairs in place. ``roots`` maps each row directly to the first row of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_bucket_starts(batch: pa.RecordBatch) -> np.ndarray:
    mask, masked = (batch[name].to_numpy() for name in _BUCKET_KEYS)
    return np.flatnonzero(
        np.r_[True, (mask[1:] != mask[:-1]) | (masked[1:] != masked[:-1])]
    )


def _find_spanning_edges(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Check Hamming distances within complete buckets and return a spanning forest, with at most one edge per row."""
    fingerprints = batch["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    bucket_offsets = np.r_[_find_bucket_starts(batch), len(batch)]
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    roots = np.arange(len(batch))
    left = np.arange(len(batch))
    step = 1
    while len(left := left[left + step < bucket_ends[left]]):
        matches = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= radius]
        _union_sets(roots, matches, matches + step)
        step += 1
    has_parent = roots != np.arange(len(batch))
    return pa.record_batch(
        {
            "fingerprint": fingerprints[has_parent],
            "linked_to": fingerprints[roots[has_parent]],
        }
    )


def _find_bucket_edges(bucketed: DataFrame, radius: int) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            last_bucket_start = _find_bucket_starts(combined)[-1]
            yield _find_spanning_edges(combined.slice(0, last_bucket_start), radius)
            pending = [combined.slice(last_bucket_start)]
        yield from (_find_spanning_edges(bucket, radius) for bucket in pending)

    sorted_df = bucketed.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *reversed(_BUCKET_KEYS)
    )
    return sorted_df.mapInArrow(process_partition, "fingerprint long, linked_to long")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one LSH bucket per mask in ``masks``."""
    masked = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return fingerprints.select(
        F.explode(masks).alias("mask"), "fingerprint"
    ).withColumn("masked", masked)


def _refine_buckets(bucketed: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Re-bucket each (``mask``, ``fingerprint``) row using covering masks over the bits outside its current mask."""
    families = pa.table(
        {
            "mask": masks,
            "family": [build_covering_masks(radius, mask) for mask in masks],
        }
    )
    joined = bucketed.join(
        F.broadcast(bucketed.sparkSession.createDataFrame(families)), "mask"
    )
    return _assign_buckets(joined, F.col("family")).distinct()


def find_hamming_edges(df: DataFrame, radius: int, max_bucket: int = 4096) -> DataFrame:
    """Return (``fingerprint``, ``linked_to``) edges with the same connectivity as all pairs within ``radius`` bits.

    ``df`` must have distinct ``fingerprint`` values. Each bucket emits a spanning forest rather than all its pairs.

    Bucket sizes are counted before any bucket is loaded. Buckets with more than ``max_bucket`` rows are split
    on the bits outside their mask, which preserves every matching pair and halves the free bits each time. The
    mask families depend only on ``radius`` and ``max_bucket``, not on the number of fingerprints.
    """
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "The radius must not be negative, and max_bucket must be at least 2 ** radius."
        )
    # Fingerprints are small but explode to one row per mask, so use more partitions than the input size suggests.
    repartitioned = df.select("fingerprint").repartition(
        get_parallelism(df.sparkSession), "fingerprint"
    )
    bucketed = _assign_buckets(
        repartitioned, F.lit(build_covering_masks(radius)).cast("array<long>")
    )
    edges = df.select("fingerprint", F.col("fingerprint").alias("linked_to")).limit(0)
    while True:
        oversized = checkpoint_dataframe(
            bucketed.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > max_bucket)
        )
        if oversized.isEmpty():
            return edges.union(_find_bucket_edges(bucketed, radius))
        flagged = join_lookup(
            bucketed, oversized, _BUCKET_KEYS, ["fingerprint"], "left"
        )
        edges = edges.union(
            _find_bucket_edges(
                flagged.filter(F.col("count").isNull()).drop("count"), radius
            )
        )
        masks = oversized.select("mask").distinct().toArrow()["mask"].to_pylist()
        bucketed = checkpoint_dataframe(
            _refine_buckets(flagged.filter(F.col("count").isNotNull()), masks, radius)
        )
