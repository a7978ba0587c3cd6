"""Tests for demand and data quality reports against hand-calculated values. Invalid records are synthetic."""

from math import sqrt

from tests.support import (
    approx_rows,
    create_amounts_df,
    day,
    create_df,
    make_daily_reports,
    collect_sorted,
)
from tillcast.operators.standardize import typed_reports
from tillcast.reports import demand, quality

REGISTRY_SCHEMA = "atm_id string, region string, location_type string, installed_date date, decommissioned_date date"
LEVELS_SCHEMA = "atm_id string, ses_level_kwd double, last_train_dt date"
FORECAST_ACTUALS_SCHEMA = (
    "atm_id string, withdrawn_kwd double, predicted_withdrawn_kwd double,"
    " withdraw_count double, predicted_withdraw_count bigint"
)
FEED_SCHEMA = "seq bigint, atm_id string, dt date, withdrawn_kwd string, dup_flag string, region string, reported_dt string"


def test_lag_correlations_require_three_pairs_and_sufficient_variance(spark):
    amounts_df = create_amounts_df(
        spark,
        [
            *make_daily_reports("A", [1, 3, 1, 3, 1]),
            ("A", 9, 7),
            *make_daily_reports("B", [5, 5.0001, 5, 9]),
        ],
    )
    assert collect_sorted(
        demand.lag_correlations(amounts_df, max_lag=3)
    ) == approx_rows(
        *[("A", 1, 4, -1.0), ("A", 2, 3, 1.0), ("A", 3, 2, None)],
        *[("B", 1, 3, None), ("B", 2, 2, None), ("B", 3, 1, None)],
    )


def test_calendar_profile_normalizes_by_location_type_mean(spark):
    amounts_df = create_amounts_df(
        spark, [("A", 1, 10), ("A", 5, 40), ("A", 8, 10), ("B", 6, 0)]
    )
    profile_df = demand.calendar_profile(
        amounts_df, create_df(spark, REGISTRY_SCHEMA, [("A", None, "mall")])
    )
    assert collect_sorted(
        profile_df.filter("feature IN ('is_weekend', 'month')")
    ) == approx_rows(
        *[
            ("mall", "is_weekend", 0, 2, 10.0, 0.5),
            ("mall", "is_weekend", 1, 1, 40.0, 2.0),
        ],
        ("mall", "month", 1, 3, 20.0, 1.0),
        *[
            ("unknown", "is_weekend", 1, 1, 0.0, None),
            ("unknown", "month", 1, 1, 0.0, None),
        ],
    )


def test_peak_weeks_break_ties_by_earliest_date_and_lowest_id(spark):
    amounts_df = create_amounts_df(
        spark,
        [("a", 1, 4), ("a", 7, 5), ("B", 1, 9), ("B", 8, 9), ("C", 1, 8), ("D", 1, 1)],
    )
    peaks_df = demand.peak_weeks(
        amounts_df, create_df(spark, REGISTRY_SCHEMA, [("D", "North")]), top=2
    )
    assert collect_sorted(peaks_df) == [
        ("North", 1, "D", 1, day(1)),
        ("unknown", 1, "B", 9, day(1)),
        ("unknown", 2, "a", 9, day(7)),
    ]


def test_level_shifts_break_ties_by_earliest_date_and_are_numerically_stable(spark):
    amounts_by_atm = {
        "flat": [5] * 30,
        "huge": [1e20] + [101.123] * 39,
        "short": [1] * 27,
        "step": [1] * 17 + [3] * 15,
    }
    amounts_df = create_amounts_df(
        spark,
        [
            row
            for atm_id, values in amounts_by_atm.items()
            for row in make_daily_reports(atm_id, values)
        ],
    )
    assert collect_sorted(demand.level_shifts(amounts_df)) == approx_rows(
        ("flat", day(15), 14, 16, 5.0, 5.0),
        ("huge", day(15), 14, 26, 1e20 / 14, 101.123),
        ("step", day(18), 17, 15, 1.0, 3.0),
    )


def test_summarize_inputs_reports_quality_metrics(spark):
    valid_key_rows = [
        (1, "A", day(1), "x"),
        (2, "A", day(1), "1", "1"),
        (3, "B", day(4), "2"),
    ]
    feed_df = create_df(spark, FEED_SCHEMA, [*valid_key_rows, (4, "NA"), (5, "C")])
    summary_df = quality.summarize_inputs(
        {"feed": (typed_reports(feed_df), ["withdrawn_kwd"])}
    )
    assert collect_sorted(summary_df) == [
        ("feed", 5, 2, 1, day(1), day(4), 2, 1, 1, None)
    ]


def test_flagged_duplicate_does_not_fill_gap_but_counts_toward_volume(spark):
    feed_df = create_df(
        spark,
        FEED_SCHEMA,
        [
            (1, "A", day(1)),
            (2, "A", day(3), "1", "y"),
            (3, "A", day(5)),
            (4, "B", day(9)),
        ],
    )
    assert collect_sorted(quality.reporting_gaps(feed_df)) == [("A", day(2), day(4), 3)]
    assert collect_sorted(quality.heavy_reporters(feed_df, min_share=0.75)) == [
        ("A", 3, 4)
    ]


def test_delays_by_region_and_month(spark):
    reported_dates = [
        "2024-01-01",
        "2024-01-03 10:00:00",
        "2024-01-04",
        "2024-01-12",
        "soon",
    ]
    feed_df = create_df(
        spark,
        FEED_SCHEMA,
        [
            (0, "A", day(32)),
            *(
                (0, "A", day(2), "1", "0", "North", reported_dt)
                for reported_dt in reported_dates
            ),
        ],
    )
    assert collect_sorted(quality.delay_profile(feed_df)) == approx_rows(
        ("North", day(1), 5, 1, 1, 2, 1.5, 2 + 0.97 * 8, 10),
        ("unknown", day(32), 1, 1, 0, 0, None, None, None),
    )


def test_audit_compares_flags_with_actual_duplicates(spark):
    amounts_and_flags = zip(["5", "5.0", "5", "5", "-1", "-2", None, "x"], "10010000")
    feed_df = create_df(
        spark,
        FEED_SCHEMA,
        [(seq, "A", day(1), *fields) for seq, fields in enumerate(amounts_and_flags)],
    )
    assert collect_sorted(quality.audit_flags(feed_df)) == [("A", 8, 1, 3, 1, 10, 5)]
