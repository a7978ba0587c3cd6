"""Backtest and tune models on historical data without leaking the evaluation period into training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, KEY_COLUMNS, REPORTED_DT, SEQ
from tillcast.functions.calendar import atm_date_window, atm_cumulative_window
from tillcast.functions.numbers import (
    MONEY_TOLERANCE,
    mean_absolute_error,
    non_negative_or_zero,
    root_mean_square,
    zero_below,
)
from tillcast.models.baselines import AVERAGE_WINDOW
from tillcast.models.catalog import BASELINES, MOVING_AVERAGE, NAIVE, SES
from tillcast.models.runs import (
    merge_runs,
    join_slices,
    smooth_runs,
    materialize_sorted_history,
)
from tillcast.models.smoothing import ALPHA_GRID, with_best_fit
from tillcast.operators.daily import keep_last, merge_duplicates
from tillcast.operators.ordering import latest_n_rows
from tillcast.operators.partitions import (
    repartition_by_machine,
    group_by_input_partition,
)
from tillcast.operators.standardize import (
    KEPT,
    REPORT_DAY,
    keyed_reports,
    report_status,
    with_report_day,
)
from tillcast.session import checkpoint_dataframe

HORIZON_DAYS = 14
CANDIDATE_WINDOWS = (3, 7, 14, 28, 56)

# Tie-break order for models with equal scores, highest priority first.
_MODEL_PRIORITY = (SES.name, MOVING_AVERAGE.name, NAIVE.name)


def _history_and_amounts(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training history and the daily actuals for evaluation from a single scan of the feed."""
    reports_df = keyed_reports(feed_df, (DAY, ATM_ID, AMOUNT))
    is_valid = (report_status(reports_df) == KEPT).alias("counts")
    history_df = materialize_sorted_history(
        reports_df.select(
            *KEY_COLUMNS, SEQ, non_negative_or_zero(AMOUNT).alias(AMOUNT), is_valid
        )
    )
    return history_df, merge_duplicates(
        history_df.filter("counts").select(*KEY_COLUMNS, AMOUNT)
    )


def levels_by_fold(history_df: DataFrame, n_folds: int) -> DataFrame:
    """Return the forecast amount per machine and expanding-window fold, in one column named after each model.

    ``history_df`` must come from ``materialize_sorted_history``, and a row's ``fold`` is the first fold that
    trains on it. Each segment is aggregated once, and only the aggregates are replicated to later folds.
    """
    keys = (ATM_ID, "fold")
    training_df = history_df.select(*keys, "slice", DAY, SEQ, AMOUNT)
    remaining_folds = F.explode(F.sequence("fold", F.lit(n_folds - 1)))

    runs_df = smooth_runs(training_df, [AMOUNT], ALPHA_GRID, keys).withColumn(
        "fold", remaining_folds
    )
    ses_df = with_best_fit(merge_runs(runs_df, keys)).select(
        *keys, non_negative_or_zero("fit.level").alias(SES.name)
    )

    latest_df = latest_n_rows(keep_last(training_df), AVERAGE_WINDOW, keys).withColumn(
        "fold", remaining_folds
    )
    naive_and_ma_df = (
        latest_n_rows(latest_df, AVERAGE_WINDOW, keys)
        .groupBy(*keys)
        .agg(
            F.max_by(AMOUNT, DAY).alias(NAIVE.name),
            F.avg(AMOUNT).alias(MOVING_AVERAGE.name),
        )
    )
    return naive_and_ma_df.join(ses_df, list(keys))


def rolling_origin(
    feed_df: DataFrame, cutoffs: Sequence[date], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Retrain at every cutoff and evaluate on the next ``horizon`` days. Return one row per cutoff and model."""
    cutoffs = sorted(set(cutoffs))
    history_df, actuals_df = _history_and_amounts(feed_df)
    fold = sum((F.col(DAY) > cutoff).cast("int") for cutoff in cutoffs)
    levels_df = levels_by_fold(
        history_df.filter(F.col(DAY) <= cutoffs[-1]).withColumn("fold", fold),
        len(cutoffs),
    )

    exploded_cutoffs = F.posexplode(F.lit(cutoffs)).alias("fold", "cutoff")
    test_df = actuals_df.filter(F.col(DAY) > cutoffs[0]).select("*", exploded_cutoffs)
    scored_df = test_df.filter(F.datediff(DAY, "cutoff").between(1, horizon)).join(
        levels_df, [ATM_ID, "fold"], "left"
    )
    # Add a null-amount row per cutoff so that cutoffs with nothing to evaluate still appear in the result.
    padded_df = scored_df.unionByName(
        feed_df.sparkSession.range(1).select(exploded_cutoffs), allowMissingColumns=True
    )
    error = F.col(AMOUNT) - non_negative_or_zero("level")
    return (
        padded_df.unpivot(["cutoff", AMOUNT], list(BASELINES), "model", "level")
        .groupBy("cutoff", "model")
        .agg(
            F.count(AMOUNT).alias("n_pairs"),
            root_mean_square(error).alias("rmse_kwd"),
            mean_absolute_error(error).alias("mae_kwd"),
        )
    )


def best_model(feed_df: DataFrame, holdout_days: int = HORIZON_DAYS) -> DataFrame:
    """Select each machine's model by RMSE over its last ``holdout_days`` days, and refit it on the full history."""
    history_df, actuals_df = _history_and_amounts(feed_df)
    holdout_start = F.date_sub(
        F.max(DAY).over(Window.partitionBy(ATM_ID)), holdout_days - 1
    )
    latest_df = latest_n_rows(actuals_df, holdout_days).withColumn(
        "start", holdout_start
    )
    holdout_df = checkpoint_dataframe(latest_df.filter(F.col(DAY) >= F.col("start")))

    history_df = join_slices(history_df, holdout_df.select(ATM_ID, "start").distinct())
    folds_df = levels_by_fold(
        history_df.withColumn("fold", (F.col(DAY) >= F.col("start")).cast("int")), 2
    )
    levels_df = folds_df.groupBy(ATM_ID).agg(
        *(
            F.max(F.when(F.col("fold") == fold, F.col(name))).alias(f"{stage}_{name}")
            for fold, stage in enumerate(("trial", "final"))
            for name in BASELINES
        )
    )

    def compute_rmse(name: str) -> Column:
        return zero_below(
            root_mean_square(F.col(AMOUNT) - F.col(f"trial_{name}")), MONEY_TOLERANCE
        )

    rmse_columns = [f"rmse_{name}" for name in BASELINES]
    scores_df = (
        holdout_df.join(levels_df, ATM_ID)
        .groupBy(ATM_ID)
        .agg(
            F.count("*").alias("n_holdout"),
            *(compute_rmse(name).alias(f"rmse_{name}") for name in BASELINES),
            *(F.max(f"final_{name}").alias(name) for name in BASELINES),
        )
    )

    def build_model_struct(name: str) -> Column:
        return F.struct(F.lit(name).alias("best_model"), F.col(name).alias("level_kwd"))

    best_candidates = (
        F.when(
            F.col(f"rmse_{name}") <= F.least(*rmse_columns) + MONEY_TOLERANCE,
            build_model_struct(name),
        )
        for name in _MODEL_PRIORITY
    )
    selected_df = scores_df.withColumn(
        "winner", F.coalesce(*best_candidates, build_model_struct(_MODEL_PRIORITY[0]))
    )
    return selected_df.select(ATM_ID, "n_holdout", *rmse_columns, "winner.*")


def tune_average_window(
    history_df: DataFrame, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Score each moving-average window size by one-step RMSE, and flag the best size for each machine."""
    errors = {
        f"error_{n}": F.col(AMOUNT)
        - F.avg(AMOUNT).over(atm_date_window().rowsBetween(-n, -1))
        for n in windows
    }
    window_scores = (
        F.struct(
            F.lit(n).alias("window_size"),
            F.count(f"error_{n}").alias("n_errors"),
            zero_below(root_mean_square(F.col(f"error_{n}")), MONEY_TOLERANCE).alias(
                "rmse_kwd"
            ),
        )
        for n in windows
    )
    atm_window = Window.partitionBy(ATM_ID)
    return (
        keep_last(history_df)
        .withColumns(errors)
        .groupBy(ATM_ID)
        .agg(F.array(*window_scores).alias("scores"))
        .select(ATM_ID, F.inline("scores"))
        .filter(F.col("n_errors") > 0)
        .withColumn(
            "tied",
            F.col("rmse_kwd") <= F.min("rmse_kwd").over(atm_window) + MONEY_TOLERANCE,
        )
        .withColumn(
            "is_best",
            F.row_number().over(atm_window.orderBy(F.desc("tied"), "window_size")) == 1,
        )
        .drop("tied")
    )


def point_in_time_backtest(feed_df: DataFrame) -> DataFrame:
    """Return daily actuals with two last-value forecasts: one from all reports, one from those received by then.

    Each report yields two events: one on its business date and one on the date it becomes available, which is
    the later of the next day and its report day. A running maximum over them per machine replaces an as-of join.
    """
    reports_df = keyed_reports(
        with_report_day(feed_df), (DAY, ATM_ID, AMOUNT, REPORTED_DT)
    )
    available_date = F.greatest(F.date_add(DAY, 1), REPORT_DAY)
    arrivals_df = group_by_input_partition(
        reports_df.withColumn("known_from", available_date), *KEY_COLUMNS, "known_from"
    ).agg(
        F.max(F.struct(DAY, SEQ, non_negative_or_zero(AMOUNT).alias(AMOUNT))).alias(
            "report"
        ),
        F.sum(
            F.when(report_status(reports_df) == KEPT, non_negative_or_zero(AMOUNT))
        ).alias("counted"),
    )
    event_dates = F.posexplode(F.array(DAY, "known_from")).alias("event", DAY)
    events_df = repartition_by_machine(arrivals_df).select(
        ATM_ID, "report", "counted", event_dates
    )
    is_business_event = F.col("event") == 0
    daily_df = events_df.groupBy(*KEY_COLUMNS).agg(
        F.sum(F.when(is_business_event, F.col("counted"))).alias("actual_kwd"),
        F.max(F.when(is_business_event, F.col("report"))).alias("happened"),
        F.max(F.when(~is_business_event, F.col("report"))).alias("known"),
    )
    hindsight = F.max("happened").over(
        atm_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    as_reported = F.max("known").over(atm_cumulative_window())
    return daily_df.select(
        *KEY_COLUMNS,
        "actual_kwd",
        non_negative_or_zero(hindsight[AMOUNT]).alias("hindsight_kwd"),
        non_negative_or_zero(as_reported[AMOUNT]).alias("as_reported_kwd"),
        as_reported[DAY].alias("source_dt"),
    ).dropna(subset=["actual_kwd"])
