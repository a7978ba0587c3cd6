"""Tests for outlier capping, anomaly detection and gap imputation against hand-calculated values."""

from tests.support import (
    approx_rows,
    create_amounts_df,
    day,
    make_daily_reports,
    collect_sorted,
)
from tillcast.models.factors import fill_gaps
from tillcast.operators import outliers


def test_cap_report_summarizes_capping_per_atm(spark):
    amounts_df = create_amounts_df(
        spark,
        [
            *make_daily_reports("A", [0, 100, 300]),
            *make_daily_reports("B", [7]),
            *make_daily_reports("C", [1, 9, 9]),
        ],
    )
    report_df = outliers.cap_report(amounts_df).drop("measure")
    assert collect_sorted(report_df) == approx_rows(
        ("A", 3, 298.0, 1, 2.0), ("B", 1, 7.0, 0, 0.0), ("C", 3, 9.0, 0, 0.0)
    )


def test_trailing_caps_use_calendar_window_of_uncapped_values(spark):
    amounts_df = create_amounts_df(
        spark, [*make_daily_reports("A", [10, 20, 90, 80]), ("A", 6, 99), ("A", 9, 500)]
    )
    caps_df = outliers.trailing_caps(amounts_df, days=3, min_days=2, q=0.5)
    assert [
        row[1:]
        for row in collect_sorted(caps_df, "dt", "n_prior", "cap_kwd", "capped_kwd")
    ] == [
        *[(0, None, 10), (1, None, 20), (2, 15, 15)],
        *[(3, 20, 20), (2, 85, 85), (1, None, 500)],
    ]


def test_anomalies_flags_values_beyond_six_deviations(spark):
    last_amounts = {"edge": 115, "high": 116, "low": 90}
    rows = [
        row
        for atm_id, last_amount in last_amounts.items()
        for row in make_daily_reports(atm_id, [100, 102, 104, 110, last_amount])
    ]
    anomalies_df = outliers.anomalies(
        create_amounts_df(spark, [*rows, *make_daily_reports("young", [1, 1, 1, 900])]),
        min_days=4,
    )
    assert collect_sorted(anomalies_df) == [
        ("high", day(5), 116, 103, 2, "high"),
        ("low", day(5), 90, 103, 2, "low"),
    ]


def test_iterative_trimming_removes_masked_outliers(spark):
    amounts_df = create_amounts_df(
        spark,
        [
            *make_daily_reports("A", [9, 11] * 10 + [100, 10_000]),
            *make_daily_reports("B", [7]),
        ],
    )
    assert collect_sorted(outliers.trimmed_limits(amounts_df)) == approx_rows(
        ("A", 22, 2, 2, 10.0, 13.0), ("B", 1, 0, 0, 7.0, 7.0)
    )


def test_fill_gaps_imputes_atm_factor_times_day_factor(spark):
    observed = [("A", 1, 10), ("A", 2, 40), ("A", 4, 10), ("B", 1, 30), ("B", 4, 30)]
    # The ATM factors are 20 and 30, so the factor for day 2 is 40 / 20. Day 3 has no observations.
    assert collect_sorted(fill_gaps(create_amounts_df(spark, observed), sweeps=1)) == [
        ("A", day(3), 20, None, None),
        ("B", day(2), 30, 2, 60),
        ("B", day(3), 30, None, None),
    ]
