"""Repartitioning helpers that keep partition size stable as the input grows.

Adaptive query execution (AQE) sizes partitions by compressed shuffle bytes. A machine-day row compresses to a few
bytes but takes hundreds once hashed, sorted and extended with window columns, so those partitions grow to gigabytes.
"""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import ATM_ID, unique_column_name
from tillcast.sources.folders import estimate_input_size

# Target partition size. A byte limit alone is not enough: highly compressed feeds hold more rows per byte.
ROWS_PER_PARTITION = 500_000
INPUT_BYTES_PER_PARTITION = 8 * 2**20


def num_partitions_for_size(
    spark: SparkSession, n_bytes: int = 0, n_rows: int = 0
) -> int:
    """Return the partition count for an input size, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        1,
        math.ceil(n_bytes / (cores * INPUT_BYTES_PER_PARTITION)),
        math.ceil(n_rows / (cores * ROWS_PER_PARTITION)),
    )


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate the partition count from the input files of ``df``. Return None if it has no input files."""
    spark, files = df.sparkSession, df.inputFiles()
    return (
        num_partitions_for_size(spark, *estimate_input_size(spark, files))
        if files
        else None
    )


def _repartition(df: DataFrame, num_partitions: int | None, *keys: str) -> DataFrame:
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_by_machine(
    df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by machine. Downstream windows, aggregations and joins by machine reuse this partitioning.

    Data that is already partitioned this way is not shuffled again. A checkpointed DataFrame does not expose
    its input files, so pass the result of ``estimate_num_partitions`` on its source.
    """
    return _repartition(df, num_partitions or estimate_num_partitions(df), ATM_ID)


def group_by_input_partition(reports: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` within each input partition, for partial aggregates that are merged downstream.

    Like a map-side combine, this reduces a hot key to one row per input partition. However, no task has to hold
    all groups of an input partition, which can number in the millions when most keys have a single report.
    """
    partition_col = unique_column_name(reports, "split")
    with_partition_id = reports.withColumn(partition_col, F.spark_partition_id())
    return _repartition(
        with_partition_id, estimate_num_partitions(reports), *keys, partition_col
    ).groupBy(*keys, partition_col)
