"""Jobs that fit the challenger models, save them, and predict from the saved models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, KEY_COLUMNS, LOCATION_TYPE
from tillcast.functions.numbers import (
    finite_or_null,
    mean_absolute_error,
    non_negative_or_zero,
    root_mean_square,
)
from tillcast.logs import log_metrics
from tillcast.models import cover, horizon
from tillcast.models.arima import fit_arima, predict_arima
from tillcast.models.baselines import AVERAGE_WINDOW
from tillcast.models.clusters import assign_clusters, fit_centroids, weekday_profiles
from tillcast.models.demand import DemandModel
from tillcast.models.regression import NEXT_DAY_FEATURES, fit_ridge, linear_prediction
from tillcast.operators.daily import daily_amounts
from tillcast.operators.evaluation import deduplicate_actuals
from tillcast.operators.features import build_features
from tillcast.operators.forecast import distinct_requests
from tillcast.operators.ordering import latest_n_rows
from tillcast.operators.panel import (
    align_daily,
    cap_outliers,
    capped_amounts,
    series_quantile,
)
from tillcast.operators.partitions import (
    repartition_by_machine,
    estimate_num_partitions,
)
from tillcast.operators.register import with_attributes
from tillcast.session import checkpoint_dataframe
from tillcast.sources.files import write_table


def _save_model(model: DemandModel, folder: str) -> DemandModel:
    return DemandModel(
        **{
            name: write_table(df, f"{folder}/{name}")
            for name, df in vars(model).items()
        }
    )


def pooled_linear(feed: DataFrame, train_until: date, model_path: str) -> DataFrame:
    """Fit a next-day ridge regression pooled across all machines, and predict the days after ``train_until``."""
    features = build_features(align_daily(capped_amounts(feed))).dropna(subset=[AMOUNT])
    examples = checkpoint_dataframe(
        features.select(*KEY_COLUMNS, AMOUNT, *NEXT_DAY_FEATURES)
    )
    model = write_table(
        fit_ridge(
            examples.filter(F.col(DAY) <= train_until), NEXT_DAY_FEATURES, AMOUNT
        ),
        model_path,
    )
    held_out = examples.filter(F.col(DAY) > train_until).select(
        *KEY_COLUMNS,
        F.col(AMOUNT).alias("actual_kwd"),
        non_negative_or_zero(finite_or_null(linear_prediction(model))).alias(
            "predicted_kwd"
        ),
    )
    rmse = root_mean_square(F.col("actual_kwd") - F.col("predicted_kwd"))
    log_metrics(
        "linear model, held out",
        held_out.agg(F.count("*").alias("n_days"), rmse.alias("rmse_kwd")),
    )
    return held_out


def horizon_forecast(
    feed: DataFrame,
    register: DataFrame,
    requests: DataFrame,
    actuals: DataFrame,
    model_path: str,
) -> DataFrame:
    """Fit the horizon model and forecast raw requests, adding a moving-average baseline and actuals (for evaluation only)."""
    amounts = checkpoint_dataframe(daily_amounts(feed))
    num_partitions = estimate_num_partitions(feed)
    base_examples = horizon.horizon_examples(
        cap_outliers(repartition_by_machine(amounts, num_partitions)),
        distinct_requests(requests),
        tasks=num_partitions,
    )
    examples = checkpoint_dataframe(
        with_attributes(base_examples, register, LOCATION_TYPE)
    )
    model = _save_model(horizon.fit_horizon_model(examples), model_path)

    baseline = (
        latest_n_rows(amounts, AVERAGE_WINDOW)
        .groupBy(ATM_ID)
        .agg(F.avg(AMOUNT).alias("baseline_kwd"))
    )
    valid_actuals = (
        deduplicate_actuals(actuals)
        .filter(F.col(AMOUNT) >= 0)
        .select(*KEY_COLUMNS, F.col(AMOUNT).alias("actual_kwd"))
    )
    forecasts = checkpoint_dataframe(
        horizon.predict_horizon(examples.filter("wanted"), model)
        .join(baseline, ATM_ID, "left")
        .join(valid_actuals, list(KEY_COLUMNS), "left")
        .select(
            DAY,
            ATM_ID,
            "predicted_kwd",
            non_negative_or_zero("baseline_kwd").alias("baseline_kwd"),
            "actual_kwd",
        )
    )
    metric_to_col = {
        "model_mae_kwd": "predicted_kwd",
        "baseline_mae_kwd": "baseline_kwd",
    }
    metrics = (
        mean_absolute_error(F.col("actual_kwd") - F.col(prediction_col)).alias(name)
        for name, prediction_col in metric_to_col.items()
    )
    log_metrics(
        "horizon model",
        forecasts.agg(F.count("actual_kwd").alias("n_scored"), *metrics),
    )
    return forecasts


def forecast_cash_quantile(
    feed: DataFrame, train_until: date, model_path: str, q: float = 0.95
) -> DataFrame:
    """Fit a model for the ``q`` quantile of next-day cash demand, and evaluate it on the days after ``train_until``.

    The baseline, ``baseline_kwd``, is the empirical ``q`` quantile of each machine's training days.
    """
    examples = checkpoint_dataframe(cover.next_day_examples(capped_amounts(feed)))
    training = examples.filter(F.col(DAY) <= train_until)
    num_partitions = estimate_num_partitions(feed)
    model = _save_model(
        cover.fit_quantile_model(training, q, tasks=num_partitions), model_path
    )
    baseline = series_quantile(
        repartition_by_machine(training, num_partitions), [AMOUNT], q
    ).withColumnRenamed(AMOUNT, "baseline_kwd")
    held_out = checkpoint_dataframe(
        cover.predict_quantile(examples, model, num_partitions)
        .filter(F.col(DAY) > train_until)
        .join(baseline, ATM_ID)
        .select(
            *KEY_COLUMNS, F.col(AMOUNT).alias("actual_kwd"), "baseline_kwd", "cover_kwd"
        )
    )

    def pinball_loss(prediction_col: str) -> Column:
        residual = F.col("actual_kwd") - F.col(prediction_col)
        return F.sum(F.greatest(q * residual, (q - 1) * residual))

    coverage = F.avg((F.col("cover_kwd") >= F.col("actual_kwd")).cast("int")).alias(
        "coverage"
    )
    losses = pinball_loss("cover_kwd").alias("model_loss"), pinball_loss(
        "baseline_kwd"
    ).alias("baseline_loss")
    log_metrics("cash cover, held out", held_out.agg(coverage, *losses))
    return held_out


def weekday_clusters(
    feed: DataFrame, centroids_path: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster the machines' weekday profiles, save the centroids, and assign each machine to the nearest one."""
    profiles = checkpoint_dataframe(weekday_profiles(capped_amounts(feed)))
    return assign_clusters(
        profiles, write_table(fit_centroids(profiles, n_clusters), centroids_path)
    )


def arima_forecast(feed: DataFrame, requests: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a seasonal ARIMA model per machine, and generate forecasts for the raw requests."""
    models = write_table(fit_arima(align_daily(capped_amounts(feed))), model_path)
    return predict_arima(distinct_requests(requests), models)
