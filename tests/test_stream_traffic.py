"""Tests that backfills shuffle each report only a few times, even when batches are too large to broadcast."""

import pytest

from tests.support import assert_same_rows, rows_moved, connect_duckdb
from tillcast.queries import sql
from tillcast.queries.catalog import all_queries
from tillcast.session import setting
from tillcast.sources.inputs import Inputs
from tillcast.sources.replay import replay_rows


@pytest.fixture
def traffic_of(spark, fleet_dir, monkeypatch):
    """Return a function that measures a query's shuffle bytes relative to one shuffle of the feed.

    The function also asserts that the result matches the query's reference SQL.
    """
    monkeypatch.setattr("tillcast.operators.skew.BROADCAST_BYTES", 50_000)
    monkeypatch.setattr("tillcast.sources.tables._SMALL_LOADS_BYTES", 0)

    def measure_shuffle_ratio(query_name: str) -> float:
        with rows_moved(spark) as baseline_metrics:
            Inputs(spark, fleet_dir).feed.repartition("seq").write.format("noop").mode(
                "append"
            ).save()
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1), rows_moved(
            spark
        ) as query_metrics:
            result = all_queries()[query_name](spark, fleet_dir).toArrow()
        assert_same_rows(
            result,
            connect_duckdb(fleet_dir)
            .sql(sql.build_statement(query_name))
            .to_arrow_table(),
        )
        return query_metrics["bytes"] / baseline_metrics["bytes"]

    return measure_shuffle_ratio


def test_replay_does_not_shuffle_input_rows(spark, tmp_path):
    with rows_moved(spark) as metrics:
        *_, inbox = replay_rows(spark.range(3000, numPartitions=2), str(tmp_path), "id")
    assert spark.read.parquet(inbox, recursiveFileLookup=True).count() == 3000
    assert metrics["shuffled"] < 10
