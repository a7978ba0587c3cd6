"""Tests for data cleaning and feature engineering on small, hand-computed cases."""

from datetime import date

import pytest

from tests.support import (
    create_amounts_df,
    collect_by_day,
    day,
    create_df,
    make_daily_reports,
    collect_sorted,
)
from tillcast.operators import audit, daily, features, ordering, panel, standardize


def test_normalize_headers_lowercases_trims_and_keeps_first_duplicate(spark):
    raw_df = create_df(spark, "a string, b string, c string", [("x", "y", "z")]).toDF(
        "\ufeff DT ", "Atm.Id", "dt"
    )
    normalized_df = standardize.normalize_headers(raw_df)
    assert (normalized_df.columns, collect_sorted(normalized_df)) == (
        ["dt", "atm.id"],
        [("x", "y")],
    )


def test_measure_alias_overrides_canonical_column_even_when_null(spark):
    raw_df = create_df(
        spark,
        "total_withdrawn_amount_kwd string, withdrawn_kwd string",
        [("5", "1"), ("junk", "2")],
    )
    assert collect_sorted(standardize.alias_measures(raw_df)) == [
        ("5", 5.0),
        ("junk", None),
    ]


def test_require_columns_reports_all_missing_columns_per_input(spark):
    date_only_df = create_df(spark, "DT string", [("2024-01-01",)])
    with pytest.raises(
        standardize.MissingColumnsError, match="total_withdraw_txn_count"
    ) as exc_info:
        standardize.require_columns(
            feed=(date_only_df, standardize.REQUIRED_TO_TRAIN),
            asked=(date_only_df, ("dt", "atm_id")),
        )
    assert exc_info.value.missing == {
        "feed": ["atm_id", "withdrawn_kwd", "withdraw_count"],
        "asked": ["atm_id"],
    }


def test_parse_dates_supports_custom_format(spark):
    raw_df = create_df(
        spark,
        "dt string",
        [("05/01/2024",), ("2024-01-05",), ("31/02/2024",), ("01/01/9999",)],
    )
    assert collect_sorted(standardize.parse_dates(raw_df, day_format="dd/MM/yyyy")) == [
        (None,)
    ] * 3 + [(date(2024, 1, 5),)]


def test_merge_duplicates_sums_measures_and_keeps_first_non_null_region(spark):
    rows = [
        ("A", day(1), 3, "R2", None),
        ("A", day(1), 1, None, 10.0),
        ("A", day(1), 2, "R1", 5.0),
    ]
    reports_df = create_df(
        spark,
        "atm_id string, dt date, seq bigint, region string, withdrawn_kwd double",
        rows,
    )
    assert collect_sorted(
        daily.merge_duplicates(reports_df), "region", "withdrawn_kwd"
    ) == [("R1", 15.0)]
    assert collect_sorted(daily.keep_last(reports_df), "region", "withdrawn_kwd") == [
        ("R2", None)
    ]


def test_merge_duplicates_without_measures_keeps_first_non_null_values(spark):
    rows = [("A", day(1), 1, None, "a"), ("A", day(1), 2, "b", "c")]
    reports_df = create_df(
        spark, "atm_id string, dt date, seq bigint, `x.1` string, y string", rows
    )
    assert collect_sorted(daily.merge_duplicates(reports_df)) == [
        ("A", day(1), "b", "a")
    ]


def test_key_only_feed_produces_date_spine_and_calendar_features(spark):
    feed_df = create_df(
        spark,
        "DT string, ATM_ID string",
        [("2024-01-01", "A"), ("2024-01-03", "A"), ("2024-01-03", "A")],
    )
    assert collect_sorted(panel.clean_panel(feed_df)) == [
        (day(day_number), "A") for day_number in (1, 2, 3)
    ]
    assert features.build_features(panel.clean_panel(feed_df)).columns == [
        "dt",
        "atm_id",
        *features.CALENDAR_FEATURES,
    ]
    assert collect_sorted(
        audit.cleaning_audit(feed_df), "n_kept", "n_merged", "n_aligned"
    ) == [(3, 2, 3)]


def test_regions_fill_forward_and_then_backward(spark):
    rows = [
        ("A", day(day_number), region)
        for day_number, region in enumerate([None, "R1", None, "R2", None])
    ]
    filled_df = panel.fill_attributes(
        create_df(
            spark, "atm_id string, dt date, region string", [*rows, ("B", day(1), None)]
        )
    )
    assert collect_by_day(filled_df, "region") == ["R1", "R1", "R1", "R2", "R2", None]


def test_outliers_are_capped_at_interpolated_quantile(spark):
    capped_df = panel.cap_outliers(
        create_amounts_df(spark, make_daily_reports("A", [10, 20, 30, 1000, None]))
    )
    assert collect_by_day(capped_df, "withdrawn_kwd") == [
        10,
        20,
        30,
        pytest.approx(985.45),
        None,
    ]


@pytest.mark.parametrize(
    ("weekend", "flags"),
    [
        ((4, 5), [1, 1, 0]),
        ((5, 6, 9), [0, 1, 1]),
        ((7, -1), [1, 1, 0]),
        ((), [1, 1, 0]),
    ],
)
def test_weekend_flags_for_friday_through_sunday(spark, weekend, flags):
    features_df = features.build_features(
        create_amounts_df(spark, [("A", day_number, 1) for day_number in (5, 6, 7)]),
        weekend,
    )
    assert collect_sorted(features_df, "dow", "is_weekend") == list(
        zip([4, 5, 6], flags)
    )


def test_features_do_not_leak_from_current_day_or_other_atms(spark):
    amounts_df = create_amounts_df(
        spark, make_daily_reports("A", range(1, 9)) + make_daily_reports("B", [100])
    )
    features_df = features.build_features(amounts_df, impute=False)
    assert collect_by_day(features_df, "withdrawn_kwd_lag1") == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        None,
    ]
    assert collect_by_day(features_df, "withdrawn_kwd_ma7") == [None] * 4 + [
        2.5,
        3,
        3.5,
        4,
        None,
    ]


def test_imputation_does_not_modify_measures(spark):
    features_df = features.build_features(
        create_amounts_df(spark, make_daily_reports("A", [1, None, 3]))
    )
    assert collect_sorted(features_df, "withdrawn_kwd", "withdrawn_kwd_lag1") == [
        (None, 1),
        (1, 0),
        (3, 0),
    ]


def test_outlier_outside_window_does_not_affect_rolling_mean(spark):
    means_df = features.rolling_mean_features(
        create_amounts_df(spark, make_daily_reports("A", [1e30] + [1.0] * 8))
    )
    assert collect_by_day(means_df, "withdrawn_kwd_ma7")[-1] == 1.0


def test_text_sorts_by_code_point(spark):
    atm_ids = ["😀", "a", "\uffee", "B", " "]
    amounts_df = create_amounts_df(
        spark, [(atm_id, day_number, 1) for day_number in (2, 1) for atm_id in atm_ids]
    )
    expected = [
        (atm_id, day(day_number), 1)
        for atm_id in sorted(atm_ids)
        for day_number in (1, 2)
    ]
    assert list(map(tuple, ordering.sort_panel(amounts_df).collect())) == expected
    assert list(map(tuple, ordering.preview(amounts_df).collect())) == expected[:5]
