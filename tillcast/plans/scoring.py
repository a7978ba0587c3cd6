"""Forecast scoring jobs and the end-to-end pipeline from raw feed to scores."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import FORECAST_COLUMNS
from tillcast.functions.numbers import TIE_TOLERANCE
from tillcast.logs import log, log_metrics
from tillcast.models.catalog import BASELINES
from tillcast.operators.evaluation import (
    ACTUAL_COLUMNS,
    Grid,
    count_grid_mismatches,
    join_for_scoring,
    score,
    deduplicate_actuals,
    deduplicate_forecasts,
)
from tillcast.operators.forecast import union_models
from tillcast.operators.standardize import REQUIRED_TO_TRAIN, require_columns
from tillcast.plans.prediction import FORECAST_SCHEMA, REQUEST_COLUMNS, run_prediction
from tillcast.plans.training import train_models
from tillcast.session import run_concurrently, checkpoint_dataframe
from tillcast.sources.files import read_table
from tillcast.sources.model_store import load_models
from tillcast.sources.publications import Publication


def score_forecasts(
    actuals: DataFrame, forecasts: Mapping[str, DataFrame], grid: Grid = Grid.IF_SHORT
) -> DataFrame:
    """Score named sets of raw forecasts against the same raw actuals; return one row per set, named in ``model``.

    Logs input row counts and each set's grid shortfall. Fails unless actuals and forecasts join one-to-one.
    """
    require_columns(
        actuals=(actuals, ACTUAL_COLUMNS),
        **{
            f"{name} forecasts": (df, FORECAST_COLUMNS)
            for name, df in forecasts.items()
        },
    )
    log.info("actuals: %d rows loaded", actuals.count())
    deduped_actuals = checkpoint_dataframe(deduplicate_actuals(actuals))

    def score_model(name: str) -> DataFrame:
        deduped_forecasts = checkpoint_dataframe(deduplicate_forecasts(forecasts[name]))
        n_loaded = forecasts[name].agg(F.count("*")).scalar().alias("n_loaded")
        metrics = log_metrics(
            f"{name} forecasts",
            count_grid_mismatches(deduped_forecasts, deduped_actuals).select(
                n_loaded, "*"
            ),
        )
        return score(
            join_for_scoring(
                deduped_actuals,
                deduped_forecasts,
                Grid(grid).given_shortfall(metrics["shortfall"]),
            )
        )

    scores = dict(
        zip(
            forecasts,
            run_concurrently(
                actuals.sparkSession, (partial(score_model, name) for name in forecasts)
            ),
        )
    )
    one_to_one_check = F.assert_true(
        F.col("n_duplicate_keys") == 0, "Actuals and forecasts do not pair one to one"
    )
    return checkpoint_dataframe(union_models(scores).filter(one_to_one_check.isNull()))


def run_cycle(
    feed: DataFrame,
    requests: DataFrame,
    actuals: DataFrame,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Train, predict and score, writing ``models``, ``forecasts`` and ``scores`` under ``output``.

    Each stage reads the previous stage's output. Restarting an interrupted run with the same ``run_id``
    resumes after the last completed output.
    """
    require_columns(
        feed=(feed, REQUIRED_TO_TRAIN),
        requests=(requests, REQUEST_COLUMNS),
        actuals=(actuals, ACTUAL_COLUMNS),
    )
    spark = feed.sparkSession
    scores = Publication(spark, f"{output}/scores")
    if not scores.is_at(run_id):
        train_models(feed, f"{output}/models", run_id=run_id)
        models = load_models(spark, f"{output}/models")
        run_prediction(
            requests,
            models,
            f"{output}/forecasts",
            tolerance=TIE_TOLERANCE,
            run_id=run_id,
        )
        forecasts = {
            name: read_table(spark, f"{output}/forecasts/{name}", FORECAST_SCHEMA)
            for name in BASELINES
        }
        scores.replace(score_forecasts(actuals, forecasts), run_id)
    return scores.read()
