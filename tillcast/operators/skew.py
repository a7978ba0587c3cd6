"""Skew-resistant joins and quantiles, for data where one key holds a large share of the rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import unique_column_name
from tillcast.functions.numbers import sum_or_zero
from tillcast.session import checkpoint_dataframe, get_parallelism

# Maximum size of a broadcast lookup, measured as serialized JSON.
BROADCAST_BYTES = 32 * 2**20


def salt(df: DataFrame, spread_by: Sequence[str]) -> Column:
    """Return a salt in ``[0, parallelism)``, hashed from ``spread_by`` so it is deterministic across retries."""
    return F.pmod(F.hash(*spread_by), F.lit(get_parallelism(df.sparkSession)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits within ``BROADCAST_BYTES``. Always False if the session disables broadcast joins."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return (
        df.agg(sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. The size check scans it, so it should be cheap to recompute."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` many-to-one to a lookup with one row per key (``inner``, ``left`` or ``left_semi``).

    The lookup grows with the data, so it is checkpointed and measured first. A small lookup is broadcast;
    a larger one uses a salted join.
    """
    lookup = checkpoint_dataframe(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, spread_by, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup of any size, salting on ``spread_by`` to distribute each key across all partitions.

    Lookup rows are replicated only for the salts present for their key, so replicas never outnumber the rows of ``df``.
    Finding those salts takes a second scan of the join keys, which streaming does not support. For a stream, every
    lookup row is replicated for every salt, so the salt count is limited to about the square root of the partition count.
    """
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, salt(df, spread_by))
    if df.isStreaming:
        n_salts = math.isqrt(get_parallelism(df.sparkSession)) + 1
        salted = salted.withColumn(salt_col, F.col(salt_col) % n_salts)
        replicated = lookup.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        ).hint("merge")
    else:
        replicated = salted.select(*keys, salt_col).distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def join_hot_keys_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner-join a lookup whose rows are too large to replicate for every salt. ``df`` must be cheap to recompute.

    Only keys with more rows than an average partition are salted, with one salt per partition's worth of rows.
    There are therefore fewer hot keys than partitions, which bounds both the broadcast and the replication.
    """
    salt_col = unique_column_name(df, "salt")
    keys = list(keys)
    partition_size = df.count() // get_parallelism(df.sparkSession) + 1
    hot_keys = F.broadcast(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / partition_size).alias(salt_col))
        .filter(F.col(salt_col) > 1)
    )
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(*spread_by), n_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, salt_col]).drop(salt_col)


def sort_into_slices(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort into evenly sized range partitions, adding the partition ID as ``slice``. Large groups span several.

    The partition count is fixed because AQE coalesces by compressed size. Rows from a sender stuck in a loop
    compress to almost nothing, so AQE would merge them back into one partition.
    """
    sorted_df = df.repartitionByRange(
        get_parallelism(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn("slice", F.spark_partition_id())


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    spread_by: Sequence[str],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for groups of any size, with the non-null count as ``n_values``.

    Spark's ``percentile`` holds a whole group in one task. This instead runs a distributed sort, counts the rows
    in each partition, and fetches only the two rows around each quantile position.
    ``spread_by`` names tie-breaker columns, so that equal values are also distributed across partitions.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, *spread_by
    )
    # Row IDs can change if the sort is recomputed, so checkpoint them before use.
    indexed = checkpoint_dataframe(
        sort_into_slices(values, values.columns)
        .drop(*spread_by)
        .withColumn("row", F.monotonically_increasing_id())
    )

    group_window = Window.partitionBy(*keys)
    partition_stats = (
        indexed.groupBy(*keys, "slice")
        .agg(F.min("row").alias("first_row"), F.count("*").alias("size"))
        .withColumn("n_values", F.sum("size").over(group_window))
        .withColumn(
            "first_rank",
            F.sum("size").over(group_window.orderBy("slice")) - F.col("size"),
        )
    )
    positions = {name: (F.col("n_values") - 1) * q for name, q in quantiles.items()}
    ranks = F.array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        )
    )
    offset = F.col("rank") - F.col("first_rank")
    target_rows = (
        partition_stats.withColumn("rank", F.explode(F.array_distinct(ranks)))
        .filter((offset >= 0) & (offset < F.col("size")))
        .select((F.col("first_row") + offset).alias("row"), "rank", "n_values")
    )

    def interpolate(position: Column) -> Column:
        low = F.max(F.when(F.col("rank") == F.floor(position), F.col(value_col)))
        high = F.max(F.when(F.col("rank") == F.ceil(position), F.col(value_col)))
        return low + (high - low) * (position - F.floor(position))

    return (
        indexed.join(target_rows, "row")
        .groupBy(*keys, "n_values")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )
