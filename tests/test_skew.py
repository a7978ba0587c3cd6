"""Tests that operators stay exact and keep partitions balanced when data is skewed toward one key or location."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows_moved, collect_sorted
from tillcast.models.peers import nearest_peers
from tillcast.operators.skew import (
    exact_quantiles,
    join_hot_keys_salted,
    join_lookup,
    sort_into_slices,
)
from tillcast.session import setting


def max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def flood(spark):
    key = F.when(F.col("id") < 18_000, -1).otherwise(F.col("id"))
    return spark.range(20_000, numPartitions=8).withColumn("key", key)


def test_sort_distributes_hot_key_across_partitions(flood, tiny_tasks):
    assert max_partition_fraction(sort_into_slices(flood, ["key", "id"])) < 0.2


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_join_balances_partitions_with_either_strategy(
    spark, flood, tiny_tasks, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr("tillcast.operators.skew.BROADCAST_BYTES", limit)
    lookup_df = create_df(
        spark, "key bigint, name string", [(-1, "hot"), (19_999, "cold")]
    )
    joined_df = join_lookup(flood, lookup_df, ["key"], ["id"], "left")
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert max_partition_fraction(joined_df) < 0.35
    assert collect_sorted(joined_df.groupBy("name").count()) == [
        (None, 1999),
        ("cold", 1),
        ("hot", 18_000),
    ]


def test_quantiles_are_exact_across_partitions(spark, tiny_tasks):
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.normal(size=3001),
        "ties": rng.integers(3, size=2000) * 1.0,
        "two": [1.0, 2.0],
        "one": [7.0],
    }
    rows = [
        (name, value, i)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    values_df = create_df(
        spark,
        "name string, value double, place int",
        [*rows, ("one", None, 1), ("none", None, 0)],
    )
    probabilities = {
        "lowest": 0.0,
        "low": 0.05,
        "third": 1 / 3,
        "median": 0.5,
        "highest": 1.0,
    }
    result = {
        row[0]: row[1:]
        for row in collect_sorted(
            exact_quantiles(values_df, ["name"], "value", probabilities, ["place"])
        )
    }
    assert result == {
        name: pytest.approx(
            (len(group), *np.quantile(group, list(probabilities.values())))
        )
        for name, group in groups.items()
    }


def haversine_metres(origin, destination) -> int:
    (lat1, lon1), (lat2, lon2) = map(np.radians, (origin, destination))
    haversine = math.sin((lat1 - lat2) / 2) ** 2
    haversine += math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine))) + 0.5)


@pytest.mark.parametrize("modelled_share", [0.7, 0.008])
def test_nearest_peers_match_brute_force(spark, modelled_share):
    rng = random.Random(5)

    def sample_points(lat, lon, max_offset, count):
        return [
            (
                lat + rng.uniform(-max_offset, max_offset),
                lon + rng.uniform(-max_offset, max_offset),
            )
            for _ in range(count)
        ]

    points = [
        *sample_points(29, 48, 0, 60),
        *sample_points(29, 48, 2e-6, 60),
        *sample_points(29, 48, 0.05, 80),
        *sample_points(0, 90, 89, 40),
        *[
            (lat, math.copysign(179.9999, lon))
            for lat, lon in sample_points(-17, 0, 1e-3, 20)
        ],
        *[(89.9999, lon * 100) for _, lon in sample_points(0, 0, 1.8, 20)],
    ]
    rng.shuffle(points)
    locations = {f"m{i}": point for i, point in enumerate(points)}
    peers = rng.sample(sorted(locations), round(modelled_share * len(locations)))
    registry_df = create_df(
        spark,
        "atm_id string, latitude double, longitude double",
        [(atm_id, *point) for atm_id, point in locations.items()],
    )
    params_df = create_df(
        spark, "atm_id string, ses_level_kwd double", [(peer, 1.0) for peer in peers]
    )

    expected = []
    for atm_id in sorted(locations):
        nearest = sorted(
            (haversine_metres(locations[atm_id], locations[peer]), peer)
            for peer in peers
            if peer != atm_id
        )[:3]
        expected += [
            (atm_id, rank, peer, distance, 1.0)
            for rank, (distance, peer) in enumerate(nearest, start=1)
        ]
    assert collect_sorted(nearest_peers(registry_df, params_df)) == expected


def test_salted_join_balances_partitions_for_large_lookup(spark, flood, tiny_tasks):
    joined_df = join_hot_keys_salted(
        flood, spark.range(-1, 19_000).toDF("key"), ["key"], ["id"]
    )
    assert max_partition_fraction(joined_df) < 0.5
    assert collect_sorted(joined_df, "id") == [(i,) for i in range(19_000)]


def test_nearest_peers_does_not_replicate_grid_cells_per_location(spark):
    rng = random.Random(1)
    atm_ids = [f"m{i}" for i in range(1000)]
    locations = [(atm_id, 29 + rng.random(), 48 + rng.random()) for atm_id in atm_ids]
    registry_df = create_df(
        spark, "atm_id string, latitude double, longitude double", locations
    )
    params_df = create_df(
        spark,
        "atm_id string, ses_level_kwd double",
        [(atm_id, 1.0) for atm_id in atm_ids],
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", 200),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        rows_moved(spark) as metrics,
    ):
        assert nearest_peers(registry_df, params_df).count() == 3 * len(atm_ids)
    assert metrics["bytes"] < 8000 * len(atm_ids)
