"""Tests for commit visibility to external readers and the write cost of table loads. Failures are simulated."""

import pytest
from pyspark.sql import functions as F

from tests.support import create_amounts_df, day, crash_after_commit, collect_sorted
from tillcast.operators.totals import add_totals
from tillcast.sources.files import read_table, write_table
from tillcast.sources.tables import MAX_LOADS, Table
from tillcast.streaming import models

FLEET, DAYS, LOADED = 4000, 5, 50


def test_external_readers_see_last_committed_output(spark, tmp_path):
    path = str(tmp_path / "result")
    for n_rows in (3, 5):
        write_table(spark.range(n_rows), path, "csv")
    with pytest.raises(Exception, match="broken"):
        write_table(
            spark.range(100).filter(F.assert_true(F.col("id") < 99, "broken").isNull()),
            path,
            "csv",
        )
    expected = [(str(i),) for i in range(5)]
    assert collect_sorted(spark.read.csv(path, header=True)) == expected
    assert (
        collect_sorted(
            spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
        )
        == expected
    )


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="no earlier result"):
        write_table(spark.range(1), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


def test_retry_completes_interrupted_directory_swap(spark, tmp_path):
    path = str(tmp_path / "result")
    write_table(spark.range(3), path)
    with crash_after_commit("result", InterruptedError):
        write_table(spark.range(5), path, label="run")
    write_table(spark.range(7), path, label="run")
    assert spark.read.parquet(path).count() == 5


def test_merge_is_idempotent_and_writes_only_changed_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=("dt", "atm_id"))
    table.replace(create_amounts_df(spark, [("A", 1, 1), ("A", 40, 2)]))
    for _ in range(2):
        table.merge(
            create_amounts_df(spark, [("A", 40, 3), ("A", 70, 4)]),
            add_totals,
            label="load",
        )
    assert collect_sorted(read_table(spark, str(tmp_path)), "withdrawn_kwd") == [
        (1,),
        (4,),
        (5,),
    ]
    raw_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted(raw_df, "load_no", "withdrawn_kwd") == [
        (1, 1),
        (1, 2),
        (2, 4),
        (2, 5),
    ]
    with pytest.raises(ValueError, match="replace rows by"):
        Table(spark, str(tmp_path), key=["atm_id"]).upsert(create_amounts_df(spark, []))


def test_small_loads_are_compacted_without_rewriting_large_load(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"]).replace(
        spark.range(100_000).withColumn("value", F.lit(-1))
    )
    for i in range(MAX_LOADS + 2):
        updates_df = spark.range(i, i + 2, numPartitions=1).withColumn(
            "value", F.lit(i)
        )
        table.upsert(updates_df, f"load {i}", receipts=updates_df.select("value"))
    load_dirs = [path.name for path in tmp_path.glob("load_no=*")]
    assert len(load_dirs) <= MAX_LOADS and "load_no=1" in load_dirs

    expected = [(i, min(i, MAX_LOADS + 1)) for i in range(MAX_LOADS + 3)]
    assert collect_sorted(table.read().filter("value >= 0")) == expected
    with crash_after_commit(tmp_path.name, InterruptedError):
        table.compact()
    assert collect_sorted(table.read().filter("value >= 0")) == expected
    assert spark.read.parquet(str(tmp_path)).count() == 100_000
    assert table.is_at(f"load {MAX_LOADS + 1}")
    assert collect_sorted(
        table.unseen(spark.range(MAX_LOADS + 3).toDF("value"), "value")
    ) == [(MAX_LOADS + 2,)]
