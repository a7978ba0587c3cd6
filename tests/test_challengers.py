"""Tests for challenger models against brute-force references or holdout data."""

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_amounts_df,
    collect_by_day,
    day,
    create_df,
    make_daily_reports,
    connect_duckdb,
    collect_sorted,
)
from tillcast.models import arima, clusters, cover, horizon, seasonal
from tillcast.operators.panel import align_daily
from tillcast.plans.learning import horizon_forecast
from tillcast.queries import learning, sql

WEEKLY_SEASONALITY = np.array([1.0, 0.9, 1.0, 1.4, 0.4, 0.5, 1.2])


def run_reference_sql(data_dir: str, query_name: str):
    return connect_duckdb(data_dir).sql(sql.build_statement(query_name)).df()


def fit_holt_winters(values, alpha, gamma):
    level, trend, sse = np.nanmean(values[:7]), 0.0, 0.0
    season = np.nan_to_num(values[:7] - level)
    for step in range(7, len(values)):
        error = np.nan_to_num(values[step] - (level + trend + season[step % 7]))
        level, trend, sse = (
            level + trend + alpha * error,
            trend + 0.001 * error,
            sse + error**2,
        )
        season[step % 7] += gamma * error
    forecast = [
        max(0, level + days_ahead * trend + season[(len(values) - 1 + days_ahead) % 7])
        for days_ahead in range(1, 15)
    ]
    return round(sse, 6), alpha, gamma, forecast


def grid_search_holt_winters(atm_id, values, last_day) -> list[tuple]:
    if len(values) < 28:
        return []
    _, alpha, gamma, forecast = min(
        fit_holt_winters(values, *params)
        for params in product([0.05, 0.1, 0.2, 0.4], repeat=2)
    )
    return [
        (
            atm_id,
            last_day + timedelta(1 + step),
            alpha,
            gamma,
            pytest.approx(forecast[step]),
        )
        for step in range(14)
    ]


def test_holt_winters_matches_per_series_reference(spark):
    rng = np.random.default_rng(1)
    series_by_atm = {
        f"n{n}": np.resize(WEEKLY_SEASONALITY, n)
        * np.linspace(300, 5, n)
        * rng.uniform(0.8, 1.2, n)
        for n in (28, 45, 150)
    }
    series_by_atm["n45"][[2, 3, 20, 21, 22]] = np.nan
    series_by_atm |= {"flat": np.full(30, 4.0), "short": np.ones(27)}
    reports = [
        report
        for atm_id, values in series_by_atm.items()
        for report in make_daily_reports(atm_id, values)
        if not np.isnan(report[2])
    ]
    expected = [
        row
        for atm_id in sorted(series_by_atm)
        for row in grid_search_holt_winters(
            atm_id, series_by_atm[atm_id], day(len(series_by_atm[atm_id]))
        )
    ]
    assert (
        collect_sorted(
            seasonal.trend_season_forecast(
                align_daily(create_amounts_df(spark, reports))
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def horizon_answers(spark, fleet_dir):
    return (
        learning.learned_horizon_forecast(spark, fleet_dir)
        .toPandas()
        .dropna(subset="actual_kwd")
    )


def compute_relative_mae(predictions_pdf, column: str) -> float:
    return (predictions_pdf[column] - predictions_pdf.actual_kwd).abs().sum() / (
        predictions_pdf.baseline_kwd - predictions_pdf.actual_kwd
    ).abs().sum()


def test_horizon_model_outperforms_moving_average(horizon_answers):
    assert len(horizon_answers) > 1000
    assert compute_relative_mae(horizon_answers, "predicted_kwd") < 0.8


def test_arima_outperforms_moving_average(spark, fleet_dir, horizon_answers):
    predictions_pdf = horizon_answers.merge(
        learning.auto_seasonal_arima_forecast(spark, fleet_dir).toPandas(),
        validate="1:1",
    )
    assert len(predictions_pdf) == len(horizon_answers)
    assert compute_relative_mae(predictions_pdf, "predicted_withdrawn_kwd") < 0.85


def test_arima_recovers_parameters_of_simulated_series(spark):
    rng = np.random.default_rng(2)
    shocks = rng.normal(0, 10, 1500)
    seasonal_diffs = np.zeros(1500)
    values = np.resize(WEEKLY_SEASONALITY * 2000, 1500)
    for step in range(7, 1500):
        seasonal_diffs[step] = (
            0.5 * seasonal_diffs[step - 1] + shocks[step] - 0.7 * shocks[step - 7]
        )
        values[step] = values[step - 7] + seasonal_diffs[step]
    random_walk = 5000 + rng.normal(0, 10, 400).cumsum()
    reports = make_daily_reports("weekly", values) + make_daily_reports(
        "walk", random_walk
    )
    models = {
        row.atm_id: row
        for row in arima.fit_arima(create_amounts_df(spark, reports)).collect()
    }
    assert (models["weekly"].lag, models["walk"].lag) == (7, 1)
    np.testing.assert_allclose(
        models["weekly"].coefficients, [0.5, 0, 0, 0.7], atol=0.1
    )
    assert models["weekly"].sigma_kwd == pytest.approx(10, rel=0.1)


def test_arima_extrapolates_exact_seasonality_and_falls_back_for_short_history(spark):
    reports = (
        make_daily_reports("pure", np.resize(WEEKLY_SEASONALITY * 100, 70))
        + make_daily_reports("short", [2, 4])
        + make_daily_reports("idle", [0] * 40)
    )
    requests = [(day(day_number), "pure") for day_number in (4, 71, 75, 7004)]
    requests += [(day(71), atm_id) for atm_id in ("short", "idle", "new")]
    models_df = arima.fit_arima(create_amounts_df(spark, reports))
    predictions_df = arima.predict_arima(
        create_df(spark, "dt date, atm_id string", requests), models_df
    )
    predicted = [
        row[-1]
        for row in collect_sorted(
            predictions_df, "atm_id", "dt", "predicted_withdrawn_kwd"
        )
    ]
    assert predicted == pytest.approx([0, 0, 140, 100, 40, 140, 3])


def test_arima_min_history_depends_on_order_and_mean_model_can_be_selected(spark):
    noise = 100 + np.random.default_rng(0).normal(0, 10, 200)
    reports = (
        make_daily_reports("young", np.resize(WEEKLY_SEASONALITY * 100, 12))
        + make_daily_reports("noise", noise)
        + make_daily_reports("single", [5])
    )
    models_df = arima.fit_arima(create_amounts_df(spark, reports))
    assert [row.model for row in models_df.orderBy("atm_id").collect()] == [
        "mean",
        "mean",
        "ARIMA(0,0,0)(0,1,0)[7]",
    ]
    predictions_df = arima.predict_arima(
        create_df(spark, "dt date, atm_id string", [(day(18), "young")]), models_df
    )
    assert predictions_df.first().predicted_withdrawn_kwd == pytest.approx(140)


def test_forecasts_are_not_capped_for_atm_active_on_one_weekday(spark):
    weekly_patterns = zip("ABCDEFG", 700 * np.eye(7))
    amounts_df = create_amounts_df(
        spark,
        [
            row
            for atm_id, pattern in weekly_patterns
            for row in make_daily_reports(atm_id, np.resize(pattern, 280))
        ],
    )
    examples_df = horizon.horizon_examples(
        amounts_df, create_df(spark, "dt date, atm_id string", [(day(281), "A")])
    )
    examples_df = examples_df.withColumn("location_type", F.lit("office"))
    forecast_df = horizon.predict_horizon(
        examples_df.where("wanted"), horizon.fit_horizon_model(examples_df)
    )
    assert forecast_df.first().predicted_kwd == pytest.approx(700, rel=0.1)

    examples_df = cover.next_day_examples(amounts_df)
    covers_df = cover.predict_quantile(
        examples_df, cover.fit_quantile_model(examples_df, 0.95)
    )
    assert covers_df.where(F.col("dt") == day(274)).first().cover_kwd == pytest.approx(
        700, rel=0.1
    )


def test_old_outlier_does_not_affect_cash_cover(spark):
    values = 101 + np.random.default_rng(1).normal(0, 5, 200)
    reports = make_daily_reports("usual", values) + make_daily_reports(
        "freak", np.where(np.arange(200) == 50, 1e20, values)
    )
    examples_df = cover.next_day_examples(create_amounts_df(spark, reports))
    covers_df = cover.predict_quantile(
        examples_df, cover.fit_quantile_model(examples_df, 0.95)
    ).where(F.col("dt") > day(186))
    with_outlier, without_outlier = np.reshape(
        collect_by_day(covers_df, "cover_kwd"), (2, -1)
    )
    np.testing.assert_allclose(with_outlier, without_outlier, rtol=0.05)


def test_cash_cover_is_calibrated_and_outperforms_baseline_quantile(spark, fleet_dir):
    covers_pdf = learning.learned_cash_quantile(spark, fleet_dir).toPandas()

    def compute_pinball_loss(predicted) -> float:
        return np.maximum(
            0.95 * (covers_pdf.actual_kwd - predicted),
            0.05 * (predicted - covers_pdf.actual_kwd),
        ).sum()

    assert 0.93 < (covers_pdf.cover_kwd >= covers_pdf.actual_kwd).mean() < 0.97
    assert compute_pinball_loss(covers_pdf.cover_kwd) < 0.9 * compute_pinball_loss(
        covers_pdf.baseline_kwd
    )


def test_cash_cover_has_no_target_leakage(spark):
    values = list(
        np.resize(WEEKLY_SEASONALITY * 100, 90)
        * np.random.default_rng(3).uniform(0.7, 1.3, 90)
    )
    control_df, spiked_df = (
        cover.next_day_examples(
            create_amounts_df(spark, make_daily_reports("A", [*values, last_amount]))
        )
        for last_amount in (1, 1e6)
    )
    model = cover.fit_quantile_model(control_df.where(F.col("dt") <= day(80)), 0.95)
    covers = [
        collect_sorted(cover.predict_quantile(examples_df, model), "dt", "cover_kwd")
        for examples_df in (control_df, spiked_df)
    ]
    assert covers[0] == covers[1]


def test_clustering_converges_with_low_inertia(spark, fleet_dir):
    assignments_pdf = (
        learning.cluster_weekday_profiles(spark, fleet_dir)
        .toPandas()
        .set_index("atm_id")
        .sort_index()
    )
    capped_pdf = run_reference_sql(fleet_dir, "capped")
    by_weekday = capped_pdf.groupby(["atm_id", capped_pdf.dt.dt.weekday]).withdrawn_kwd
    means = by_weekday.mean().unstack()[
        by_weekday.size().unstack(fill_value=0).min(axis=1) >= 4
    ]
    profiles = assignments_pdf[list(clusters.SHARE_COLUMNS)]
    np.testing.assert_allclose(profiles, means.div(means.sum(axis=1), axis=0).dropna())

    centroids = profiles.groupby(assignments_pdf.cluster_id).mean()
    distances = np.square(profiles.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assert list(centroids.index[distances.argmin(axis=1)]) == list(
        assignments_pdf.cluster_id
    )
    assert (
        distances.min(axis=1).sum()
        < 0.3 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )


def test_clustering_ignores_row_order_and_groups_identical_profiles(spark):
    rows = [
        (
            f"m{index}",
            *np.roll(WEEKLY_SEASONALITY / WEEKLY_SEASONALITY.sum(), index % 3),
        )
        for index in range(12)
    ]
    schema = ", ".join(
        ["atm_id string", *(f"{name} double" for name in clusters.SHARE_COLUMNS)]
    )
    for permutation in (rows, random.Random(1).sample(rows, len(rows))):
        profiles_df = create_df(spark, schema, permutation)
        centroids = clusters.fit_centroids(profiles_df)
        assignments = dict(
            collect_sorted(
                clusters.assign_clusters(profiles_df, centroids), "atm_id", "cluster_id"
            )
        )
        assert [assignments[f"m{index}"] for index in range(12)] == [1, 2, 0] * 4
