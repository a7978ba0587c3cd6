"""Sorting and top-k."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import DAY, ATM_ID, KEY_COLUMNS, SEQ
from tillcast.operators.partitions import estimate_num_partitions
from tillcast.operators.standardize import existing_columns

_COPIES_PER_CHUNK = 10_000


def sort_panel(df: DataFrame) -> DataFrame:
    """Sort by ATM and, if the column exists, by day. Intended as the last step before a write."""
    return df.orderBy(*existing_columns(df, KEY_COLUMNS))


def sort_and_expand_counts(counts_df: DataFrame) -> DataFrame:
    """Sort by ATM and day, then replicate each row ``count`` times.

    A sort cannot split identical keys across partitions, so rows are sorted as numbered chunks and then exploded.
    """
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    return (
        counts_df.withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), F.col("count") - 1, chunk_size))
        )
        .orderBy(*KEY_COLUMNS, "bundle")
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    F.lit(1), F.least(F.col("count") - F.col("bundle"), chunk_size)
                )
            ),
        )
        .drop("count", "bundle", "copy")
    )


def repartition_by_machine_range(
    df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ATM. The partition count works as in ``partitions.repartition_by_machine``.

    Per-ATM windows and a final ``sort_panel`` can both reuse this partitioning, so a job with sorted
    output shuffles once instead of twice, and does so before more columns are added.
    """
    num_partitions = num_partitions or estimate_num_partitions(df)
    return (
        df.repartitionByRange(num_partitions, ATM_ID)
        if num_partitions
        else df.repartitionByRange(ATM_ID)
    )


def latest_n_rows(df: DataFrame, n: int, keys: Sequence[str] = (ATM_ID,)) -> DataFrame:
    """Return the latest ``n`` rows of each series, ranked by ``recency`` (1 is the most recent).

    Spark also applies the limit map-side, so a hot key shuffles at most ``n`` rows per task.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in existing_columns(df, (DAY, SEQ)))
    )
    return df.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= n
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by ATM and day."""
    return sort_panel(df).limit(n)
