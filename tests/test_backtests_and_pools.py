"""Tests for backtests and pooled ATM forecasts against hand-computed results."""

from math import sqrt

from tests.support import create_amounts_df, day, create_df, collect_sorted
from tillcast.models import backtest, pooling
from tillcast.operators.standardize import training_history

REGISTRY_SCHEMA = "atm_id string, region string, location_type string"
LEVELS_SCHEMA = "atm_id string, ses_level_kwd double"
REQUESTS_SCHEMA = "atm_id string, dt date"


def test_backtest_uses_late_report_only_from_its_arrival_date(spark):
    reports = [
        (0, "A", day(1), "10", None),
        (1, "A", day(2), "20", day(4)),
        (2, "A", day(3), "30", day(9)),
    ]
    schema = (
        "seq bigint, atm_id string, dt date, withdrawn_kwd string, reported_dt date"
    )
    backtest_df = backtest.point_in_time_backtest(
        create_df(spark, schema, [*reports, (3, "A", day(4), "-1", day(4))])
    )
    assert collect_sorted(backtest_df.drop("atm_id")) == [
        (day(1), 10, 0, 0, None),
        (day(2), 20, 10, 10, day(1)),
        (day(3), 30, 20, 10, day(1)),
        (day(4), 0, 30, 20, day(2)),
    ]


def test_cold_start_falls_back_to_most_specific_pool(spark):
    sites = [
        ("A", "N", "mall"),
        ("B", "N", "mall"),
        ("C", "N", None),
        ("x", "N", "mall"),
        ("y", "N"),
        ("z",),
    ]
    levels_df = create_df(
        spark, LEVELS_SCHEMA, [("A", 10), ("B", -4), ("C", 30), ("D", 50), ("x", None)]
    )
    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [(atm_id, day(1)) for atm_id in "Bxyz"]
    )
    registry_df = create_df(spark, REGISTRY_SCHEMA, sites)
    assert collect_sorted(
        pooling.cold_start_forecast(requests_df, levels_df, registry_df).drop("dt")
    ) == [
        ("B", 0, "own", 1),
        ("x", 5, "segment", 2),
        ("y", 10, "region", 3),
        ("z", 20, "fleet", 4),
    ]
    assert collect_sorted(
        pooling.cold_start_forecast(requests_df, levels_df.limit(0), registry_df)
    )[0][2:] == (0, "none", 0)


def test_regional_forecast_uses_most_frequent_region_and_counts_each_atm_once(spark):
    lookup_df = create_df(
        spark,
        REGISTRY_SCHEMA,
        [("A", "S"), ("A", "N"), ("B", "E"), ("B", "N"), ("B", "N"), ("C", None)],
    )
    requests_df = create_df(
        spark,
        REQUESTS_SCHEMA,
        [("A", day(1)), ("B", day(1)), ("A", day(3)), ("C", day(1))],
    )
    assert collect_sorted(
        pooling.regional_forecast(
            requests_df,
            create_df(spark, LEVELS_SCHEMA, [("A", 10), ("C", None)]),
            lookup_df,
        )
    ) == [
        ("N", day(1), 2, 1, 10, 10),
        ("N", day(3), 1, 0, 10, 20),
        ("unknown", day(1), 1, 0, 0, 0),
    ]


def test_top_down_allocates_region_level_by_recent_share(spark):
    amounts_df = create_amounts_df(
        spark,
        [("gone", 1, 40), ("A", 2, 10), ("B", 2, 30), ("idle", 1, 0), ("still", 2, 0)],
    )
    registry_df = create_df(
        spark, REGISTRY_SCHEMA, [(atm_id, "N") for atm_id in ("A", "B", "gone")]
    )
    assert collect_sorted(
        pooling.top_down_levels(amounts_df, registry_df, share_days=1)
    ) == [
        *[("A", "N", 40, 0.25, 10), ("B", "N", 40, 0.75, 30), ("gone", "N", 40, 0, 0)],
        *[("idle", "unknown", 0, 0.5, 0), ("still", "unknown", 0, 0.5, 0)],
    ]
