"""Forecasts with weekly seasonality, which the constant baselines cannot capture."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, PREDICTED_AMOUNT
from tillcast.functions.numbers import TIE_TOLERANCE, non_negative_or_zero
from tillcast.functions.series import collect_in_date_order

WEEK = 7
WEIGHT_CHOICES = (0.05, 0.1, 0.2, 0.4)
TREND_WEIGHT = 0.001


def same_weekday_forecast(
    amounts: DataFrame, requests: DataFrame, weeks: int = 4
) -> DataFrame:
    """Forecast distinct requests with the mean of the previous ``weeks`` observations on the same weekday.

    Requests and observations are unioned into one sorted timeline and the rolling statistics are
    forward-filled onto the requests, which avoids a range join.
    """
    timeline = (
        amounts.withColumn("wanted", F.lit(False))
        .unionByName(
            requests.withColumn("wanted", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("dow", F.weekday(DAY))
        .repartition(ATM_ID, "dow")
    )
    rolling_window = (
        Window.partitionBy(ATM_ID, "dow", "wanted")
        .orderBy(DAY)
        .rowsBetween(1 - weeks, 0)
    )
    rolling_stats = F.struct(
        F.avg(AMOUNT).over(rolling_window).alias("mean"),
        AMOUNT,
        F.count("*").over(rolling_window).alias("n"),
    )
    fill_window = (
        Window.partitionBy(ATM_ID, "dow")
        .orderBy(DAY, F.desc("wanted"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("recent", F.when(~F.col("wanted"), rolling_stats))
        .withColumn("recent", F.last("recent", ignorenulls=True).over(fill_window))
        .where("wanted")
        .select(
            DAY,
            ATM_ID,
            non_negative_or_zero("recent.mean").alias(PREDICTED_AMOUNT),
            non_negative_or_zero(f"recent.{AMOUNT}").alias("last_same_weekday_kwd"),
            F.coalesce("recent.n", F.lit(0)).cast("int").alias("n_used"),
        )
    )


def _holt_winters(
    series: pd.Series, weights: Sequence[float], horizon: int
) -> pd.DataFrame:
    """Run a vectorized grid search over (alpha, gamma) pairs and forecast each series with its best pair."""
    alpha, gamma = np.array(list(product(sorted(weights), repeat=2))).T
    # Sort by descending length so that the series still active on any day form a prefix of the arrays.
    longest_first = series.iloc[np.argsort(-series.map(len).to_numpy())]
    lengths = longest_first.map(len).to_numpy()
    values = np.concatenate(longest_first.to_list())
    starts = np.cumsum(lengths) - lengths

    first_week = values[starts + np.arange(WEEK)[:, None], None] + np.zeros_like(alpha)
    level = np.nanmean(first_week, axis=0)
    season = np.nan_to_num(first_week - level)
    trend = np.zeros_like(level)
    sse = np.zeros_like(level)
    for day in range(WEEK, lengths[0]):
        active = slice(np.count_nonzero(lengths > day))
        value = values[starts[active] + day, None]
        error = np.where(
            np.isnan(value),
            0.0,
            value - (level[active] + trend[active] + season[day % WEEK, active]),
        )
        sse[active] += error * error
        level[active] += trend[active] + alpha * error
        trend[active] += TREND_WEIGHT * error
        season[day % WEEK, active] += gamma * error

    min_sse = sse.min(axis=1, keepdims=True)
    best_idx = (sse <= min_sse + TIE_TOLERANCE * (1 + min_sse)).argmax(axis=1)
    series_idx = np.arange(len(lengths))
    steps_ahead = np.arange(1, horizon + 1)[:, None]
    forecasts = (
        level[series_idx, best_idx]
        + steps_ahead * trend[series_idx, best_idx]
        + season[(lengths - 1 + steps_ahead) % WEEK, series_idx, best_idx]
    )
    fits = pd.DataFrame(
        {"alpha": alpha[best_idx], "gamma": gamma[best_idx], "path": list(forecasts.T)},
        longest_first.index,
    )
    return fits.loc[series.index]


def trend_season_forecast(
    panel: DataFrame,
    horizon: int = 14,
    min_days: int = 28,
    weights: Sequence[float] = WEIGHT_CHOICES,
) -> DataFrame:
    """Forecast ``horizon`` days past each machine's last day with additive Holt-Winters smoothing.

    The smoothing parameters for level (``alpha``) and weekly seasonality (``gamma``) are chosen per machine to
    minimize the squared one-step error. Missing values are treated as having zero forecast error.
    """

    @F.pandas_udf("alpha double, gamma double, path array<double>")
    def fit(series: pd.Series) -> pd.DataFrame:
        with np.errstate(all="ignore"):
            return _holt_winters(series, weights, horizon)

    machine_series = panel.groupBy(ATM_ID).agg(
        collect_in_date_order(AMOUNT)[AMOUNT].alias("series"),
        F.max(DAY).alias("last_dt"),
    )
    return (
        machine_series.where(F.size("series") >= max(min_days, WEEK))
        .select(ATM_ID, "last_dt", fit("series").alias("fit"))
        .select(
            ATM_ID,
            "last_dt",
            "fit.alpha",
            "fit.gamma",
            F.posexplode("fit.path").alias("step", "value"),
        )
        .select(
            ATM_ID,
            F.date_add("last_dt", F.col("step") + 1).alias(DAY),
            "alpha",
            "gamma",
            non_negative_or_zero("value").alias(PREDICTED_AMOUNT),
        )
    )
