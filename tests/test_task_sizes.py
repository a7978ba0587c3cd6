"""Tests that task count scales with fleet size while task size stays bounded."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.support import day, collect_sorted
from tillcast.operators.partitions import (
    group_by_input_partition,
    estimate_num_partitions,
)

DAYS, MACHINES, GROWTH = 50, 100, 4


def test_hot_key_is_aggregated_per_input_partition(spark):
    skewed_df = spark.range(800, numPartitions=8).withColumns(
        {"atm_id": F.lit("A"), "dt": F.lit(day(1))}
    )
    assert (
        collect_sorted(
            group_by_input_partition(skewed_df, "atm_id", "dt").count(), "count"
        )
        == [(100,)] * 8
    )


@pytest.mark.parametrize("n_files", [1, 40])
def test_partition_estimate_uses_row_count_for_highly_compressed_input(
    spark, tmp_path, n_files
):
    expected_partitions = 3 * spark.sparkContext.defaultParallelism
    table = pa.table(
        {"dup_flag": np.zeros(expected_partitions * 450_000 // n_files, dtype=bool)}
    )
    for i in range(n_files):
        pq.write_table(table, tmp_path / f"part {i}.parquet")
    assert (
        estimate_num_partitions(spark.read.parquet(str(tmp_path)))
        == expected_partitions
    )


def test_partition_estimate_tolerates_corrupt_files(spark, tmp_path):
    pq.write_table(pa.table({"seq": [1]}), tmp_path / "sound.parquet")
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged.parquet").write_text("this file has no footer")
    feed_df = (
        spark.read.schema("seq bigint")
        .option("ignoreCorruptFiles", True)
        .parquet(str(tmp_path))
    )
    assert estimate_num_partitions(feed_df) == spark.sparkContext.defaultParallelism
