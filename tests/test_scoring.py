"""Tests for generating forecasts from parameter tables and evaluating them."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    create_amounts_df,
    collect_by_day,
    day,
    create_df,
    collect_sorted,
)
from tillcast.models.catalog import MOVING_AVERAGE, NAIVE, SES
from tillcast.operators import evaluation, forecast
from tillcast.operators.evaluation import Grid


def create_raw_df(spark, prefix, reports):
    schema = f"seq bigint, atm_id string, dt string, {prefix}withdrawn_kwd string, {prefix}withdraw_count string"
    rows = [
        (seq, atm_id, str(day(n)), str(value), str(value))
        for seq, (atm_id, n, value) in enumerate(reports)
    ]
    return create_df(spark, schema, rows)


def get_rounded_counts(spark, counts, tolerance=0.0):
    rows = [(i, 1.0, count) for i, count in enumerate(counts)]
    forecasts_df = create_df(
        spark,
        "place int, predicted_withdrawn_kwd double, predicted_withdraw_count double",
        rows,
    )
    return [
        row[-1]
        for row in collect_sorted(forecast.finalize_forecast(forecasts_df, tolerance))
    ]


def test_counts_round_half_to_even(spark):
    assert get_rounded_counts(spark, [32.5, 35.5, -1, None, 32.5 + 1e-10, 1e300]) == [
        32,
        36,
        0,
        0,
        33,
        2**63 - 1024,
    ]
    assert get_rounded_counts(
        spark, [32.5 + 1e-10, 35.5 - 1e-10, 32.5 + 1e-8], tolerance=1e-9
    ) == [32, 36, 33]


@pytest.mark.parametrize(
    ("model", "copies"), [(NAIVE, 25_003), (MOVING_AVERAGE, 1), (SES, 1)]
)
def test_predict_handles_duplicate_requests_for_unknown_atm(spark, model, copies):
    requests_df = spark.range(25_003).select(
        F.lit("2024-01-01").alias("dt"), F.lit("new").alias("atm_id")
    )
    params_df = create_df(
        spark,
        f"atm_id string, {model.amount} double, {model.count} double",
        [("NEW", 5.0, 5.0)],
    )
    assert (
        collect_sorted(forecast.predict(requests_df, params_df, model))
        == [(day(1), "new", 0, 0)] * copies
    )


def test_actuals_are_imputed_from_same_atm_only(spark):
    reports = [
        ("A", 1, None),
        ("A", 2, 5),
        ("A", 3, 7),
        ("A", 3, None),
        ("A", 9, -1),
        ("A", 10, None),
        ("B", 1, None),
    ]
    imputed_df = evaluation.impute_actuals(
        evaluation.deduplicate_actuals(create_raw_df(spark, "", reports))
    )
    assert collect_by_day(imputed_df, "withdrawn_kwd") == [5, 5, 5, 0, 0, 0]


def test_evaluate_computes_pooled_rmse(spark):
    actuals_df = create_raw_df(spark, "", [("A", 1, 10), ("A", 2, None), ("A", 3, 30)])
    forecasts_df = create_raw_df(
        spark, "predicted_", [("A", 1, 12), ("A", 2, 10), ("A", 3, -5)]
    )
    assert collect_sorted(evaluation.evaluate(actuals_df, forecasts_df)) == [
        (3, math.sqrt(904 / 3), math.sqrt(904 / 3), 0, 0)
    ]


def test_rmse_is_null_without_overlapping_dates(spark):
    scores_df = evaluation.evaluate(
        create_raw_df(spark, "", [("A", 1, 10)]),
        create_raw_df(spark, "predicted_", [("A", 2, 10)]),
    )
    assert collect_sorted(scores_df) == [(0, None, None, 0, 0)]


@pytest.mark.parametrize(
    ("grid", "machines", "n_pairs"),
    [(Grid.IF_SHORT, [("A",), ("Z",)], 1), (Grid.ALWAYS, [("A",), ("B",)], 2)],
)
def test_unknown_atm_masks_missing_forecast_unless_grid_mode_is_always(
    spark, grid, machines, n_pairs
):
    actuals_df = create_raw_df(spark, "", [("A", 1, 1), ("B", 1, 1)])
    forecasts_df = create_raw_df(spark, "predicted_", [("A", 1, 1), ("Z", 1, 1)])
    deduplicated_dfs = evaluation.deduplicate_forecasts(
        forecasts_df
    ), evaluation.deduplicate_actuals(actuals_df)
    assert collect_sorted(
        evaluation.count_grid_mismatches(*deduplicated_dfs),
        "shortfall",
        "n_missing",
        "n_unknown",
    ) == [(0, 1, 1)]
    assert (
        collect_sorted(evaluation.complete_grid(*deduplicated_dfs, grid), "atm_id")
        == machines
    )
    assert (
        evaluation.evaluate(actuals_df, forecasts_df, grid).first().n_pairs == n_pairs
    )


def test_align_actuals_fails_on_duplicate_join_key(spark):
    forecasts_df = create_amounts_df(
        spark, [("A", 1, 1), ("A", 1, 2)]
    ).withColumnRenamed("withdrawn_kwd", "guess")
    with pytest.raises(PySparkException, match="not one to one for A on 2024-01-01"):
        evaluation.align_actuals(
            create_amounts_df(spark, [("A", 1, 1)]), forecasts_df
        ).count()
