"""Upsample or downsample each source to its target share of the corpus."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import unique_column_name
from tillcast.llm.expressions import text_or_empty, word_count
from tillcast.llm.frames import with_struct_fields
from tillcast.operators.skew import join_lookup, sort_into_slices
from tillcast.session import checkpoint_dataframe

# Adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 53


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches rows with a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative.")
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    if min(weights) < 0:
        raise ValueError("Weights must not be negative.")

    def assign_weights(sources: DataFrame) -> DataFrame:
        # Sources can be high-cardinality (e.g. web hosts), so rank per slice; only slice counts go to a single task.
        sorted_sources = sort_into_slices(
            sources.withColumn("unnamed", F.col("source").isNull()),
            ["unnamed", "source"],
        )
        indexed_sources = checkpoint_dataframe(
            sorted_sources.withColumn("row", F.monotonically_increasing_id())
        )
        n_preceding = F.sum("n_sources").over(
            Window.partitionBy(F.lit(0)).orderBy("slice")
        ) - F.col("n_sources")
        offsets = (
            indexed_sources.groupBy("slice")
            .agg(F.count("*").alias("n_sources"), F.min("row").alias("first_row"))
            .select("slice", (n_preceding - F.col("first_row")).alias("shift"))
        )
        weight_index = ((F.col("row") + F.col("shift")) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        return indexed_sources.join(F.broadcast(offsets), "slice").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def allocate_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` by allocating ``share`` of the total size in proportion to ``weight``.

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed until no
    source exceeds its cap. Each iteration runs one aggregation over the sources. If every source is capped,
    the targets sum to less than requested.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_size = F.sum(size) * float(share) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_size, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = next_size_per_weight


def _with_quota(
    docs: DataFrame,
    quota_col: str,
    size: Column,
    weighting: Weighting,
    share: float,
    max_repeats: float,
) -> DataFrame:
    """Add the ``source_size``, ``target`` and ``rate`` of each row's source as the struct column ``quota_col``."""
    if share < 0 or max_repeats < 0:
        raise ValueError("share and max_repeats must not be negative.")
    sources = checkpoint_dataframe(
        docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    )
    targets = allocate_source_targets(weighting(sources), share, max_repeats)
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    # Wrap the source in a struct to make the join null-safe.
    join_key = unique_column_name(docs, f"{quota_col}_key")
    quotas = targets.select(
        F.struct("source"), F.struct("source_size", "target", rate.alias("rate"))
    ).toDF(join_key, quota_col)
    return join_lookup(
        docs.withColumn(join_key, F.struct("source")),
        quotas,
        [join_key],
        ["doc_id", "text"],
        "left",
    ).drop(join_key)


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform_sample = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    ) / float(2**_DRAW_BITS)
    return (F.floor(rate) + (uniform_sample < rate - F.floor(rate)).cast("int")).cast(
        "int"
    )


def _resolve_size(size: Column | None) -> Column:
    return (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` (how often ``mix_sources`` emits the row).

    ``size`` is the row's token count and defaults to its word count; null and negative values count as 0.
    A source's sampling rate is its target divided by its size, or 0 if its size is 0. Each row gets
    ``floor(rate)`` copies, plus one with probability equal to the fractional part. Sampling uses a hash of the
    seed, id and text, so it is deterministic across reruns, task retries and duplicate rows. Null is treated
    as a regular source.
    """
    quota_col = unique_column_name(docs, "quota")
    size = _resolve_size(size)
    docs_with_quota = _with_quota(docs, quota_col, size, weighting, share, max_repeats)
    copies = _sample_copy_count(F.col(quota_col).rate, seed)
    return with_struct_fields(
        docs_with_quota,
        F.struct(size.alias("size"), f"{quota_col}.*", copies.alias("copies")),
    ).drop(quota_col)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus, emitting each row unchanged ``copies`` times, as computed by ``plan_mix``."""
    quota_col = unique_column_name(docs, "quota")
    docs_with_quota = _with_quota(
        docs, quota_col, _resolve_size(size), weighting, share, max_repeats
    )
    return docs_with_quota.withColumn(
        quota_col,
        F.explode(
            F.array_repeat(F.lit(0), _sample_copy_count(F.col(quota_col).rate, seed))
        ),
    ).drop(quota_col)
