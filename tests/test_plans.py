"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.support import create_amounts_df, rows_moved, make_daily_reports
from tillcast.logs import log_table
from tillcast.models import arima
from tillcast.operators.audit import daily_audit_stats
from tillcast.queries.catalog import all_queries
from tillcast.session import setting, get_checkpoint_dir
from tillcast.sources.inputs import Inputs


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Yield a function that returns the physical plan of a DataFrame or named query, with auto-broadcast disabled."""

    def explain(query) -> str:
        df = (
            all_queries()[query](spark, sample_dir) if isinstance(query, str) else query
        )
        df.explain()
        return capsys.readouterr().out

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+)", plan)[::-1]


def test_feature_job_scans_feed_once_and_shuffles_twice(spark, sample_dir, plan_of):
    feed_df = Inputs(spark, sample_dir).feed
    with rows_moved(spark) as metrics:
        features_df = all_queries()["build_feature_matrix"](spark, sample_dir)
    # The panel is read back once to log its summary.
    assert (
        metrics["read"] - features_df.count() < 2 * feed_df.count()
        and metrics["shuffled"] < 2.1 * feed_df.count()
    )
    assert not re.search("Sort|Python|Arrow", plan_of(daily_audit_stats(feed_df)))


@pytest.mark.parametrize(
    "name",
    [
        "optimize_ses_alpha",
        "forecast_intervals",
        "rolling_origin_backtest",
        "best_model_per_machine",
        "upsert_retrained_models",
    ],
)
def test_multi_pass_jobs_scan_feed_only_to_sample_and_sort(spark, sample_dir, name):
    with rows_moved(spark) as metrics:
        all_queries()[name](spark, sample_dir).collect()
    assert metrics["read"] < 2.5 * Inputs(spark, sample_dir).feed.count()


@pytest.mark.parametrize("n_rows", [0, 3, 1000])
def test_log_table_scans_input_once(spark, tmp_path, caplog, n_rows):
    spark.range(n_rows, 0, -1).toDF("atm_id").write.parquet(
        path := str(tmp_path / "table")
    )
    df = spark.read.parquet(path)
    with caplog.at_level("INFO", "tillcast"), rows_moved(spark) as metrics:
        log_table("machines", df)
    assert caplog.messages[-1].splitlines() == [
        f"machines: {n_rows} rows",
        "atm_id",
        *"12345"[:n_rows],
    ]
    assert metrics["read"] == n_rows


def test_scan_prunes_columns_and_parses_date_once(plan_of):
    plan = plan_of("reporting_gaps")
    assert "ReadSchema: struct<dt:string,atm_id:string,dup_flag:string>" in plan
    assert len(re.findall(r"try_cast\(dt#\d+ as date\)", plan)) == 1


def test_level_shifts_sort_once_in_each_direction(plan_of):
    assert plan_of("demand_level_shift").count("- Sort [") == 2


def test_arima_fills_gaps_by_weekday_in_single_sort(spark, plan_of):
    amounts = [1.0, None, 3.0, 4.0, 5.0, 6.0, 7.0, None, None, 10.0, None]
    panel_df = create_amounts_df(spark, make_daily_reports("A", amounts))
    assert plan_of(arima.fit_arima(panel_df)).count("- Sort [") == 1
    assert arima._prepare_series(panel_df).select("days.value").first()[0] == [
        1,
        1,
        3,
        4,
        5,
        6,
        7,
        1,
        7,
        10,
        4,
    ]


def test_ses_range_partitions_reports_and_hash_partitions_only_runs(plan_of):
    plan = plan_of("fit_ses")
    assert find_shuffles(plan) == ["rangepartitioning", "hashpartitioning"]
    assert "collect_list" not in plan


@pytest.mark.parametrize(
    ("name", "step"),
    [("latest_observations", "WindowGroupLimit"), ("fit_naive", "partial_max")],
)
def test_reports_are_reduced_before_shuffle_by_atm(plan_of, name, step):
    assert step in plan_of(name).split("- Exchange")[-1]


@pytest.mark.parametrize(
    ("name", "broadcasts"),
    [
        ("complete_forecast_grid", 0),
        ("predict_all", 0),
        ("rolling_origin_backtest", 0),
        ("as_reported_backtest", 0),
        ("weekday_seasonal_forecast", 0),
        ("regional_cash_forecast", 0),
        ("forecast_error_by_segment", 1),
    ],
)
def test_plan_avoids_cross_joins_and_broadcasts_only_dates(plan_of, name, broadcasts):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop", plan)
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["dt"] * broadcasts


def test_checkpoint_dir_uses_session_config(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, key, default: {"spark.checkpoint.dir": "hdfs://x/y/"}[key],
    )
    assert get_checkpoint_dir(spark) == "hdfs://x/y"


def test_checkpoint_dir_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
