"""Jobs that train the baseline models and save their parameter tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tillcast.functions.calendar import DEFAULT_WEEKEND
from tillcast.logs import log_table
from tillcast.models.baselines import FITTERS, recent_reports
from tillcast.models.catalog import BASELINES, MOVING_AVERAGE, NAIVE, Baseline
from tillcast.operators.standardize import (
    REQUIRED_TO_TRAIN,
    require_columns,
    training_history,
)
from tillcast.plans.cleaning import clean_and_featurize
from tillcast.session import run_concurrently, checkpoint_dataframe
from tillcast.sources.model_store import save_model
from tillcast.sources.publications import Publication


def train_models(
    feed: DataFrame,
    folder: str,
    models: Iterable[Baseline] = BASELINES.values(),
    file_format: str = "parquet",
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Train on a raw feed or a clean panel and overwrite ``folder/<model name>``; return the saved tables.

    Models already saved under this ``run_id`` are not retrained.
    """
    spark = feed.sparkSession
    tables = {
        model.name: Publication(spark, f"{folder}/{model.name}") for model in models
    }
    pending_models = [name for name, table in tables.items() if not table.is_at(run_id)]
    history = (
        checkpoint_dataframe(training_history(feed))
        if len(pending_models) > 1
        else training_history(feed)
    )
    histories = dict.fromkeys(tables, history)
    if NAIVE.name in pending_models and MOVING_AVERAGE.name in pending_models:
        histories |= dict.fromkeys(
            (NAIVE.name, MOVING_AVERAGE.name),
            checkpoint_dataframe(recent_reports(history)),
        )

    def train_and_save(name: str) -> DataFrame:
        params = save_model(
            FITTERS[name](histories[name]),
            tables[name].path,
            BASELINES[name],
            file_format,
            run_id,
        )
        log_table(f"{name} model", params)
        return params

    return dict(
        zip(
            tables,
            run_concurrently(spark, (partial(train_and_save, name) for name in tables)),
        )
    )


def run_training(
    feed: DataFrame,
    output: str,
    weekend: Iterable[int] = DEFAULT_WEEKEND,
    on_clean_panel: bool = False,
    file_format: str = "parquet",
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Write ``panel``, ``features`` and the three ``models`` under ``output``; return the models.

    Models are trained on the raw feed unless ``on_clean_panel`` is set. Resuming an interrupted run with
    the same ``run_id`` writes only the missing outputs.
    """
    require_columns(feed=(feed, REQUIRED_TO_TRAIN))
    options = {"file_format": file_format, "run_id": run_id}
    write_panel = partial(
        clean_and_featurize,
        feed,
        f"{output}/panel",
        f"{output}/features",
        weekend,
        **options,
    )
    write_models = partial(train_models, folder=f"{output}/models", **options)
    if on_clean_panel:
        return write_models(write_panel()[0])
    return run_concurrently(
        feed.sparkSession, [partial(write_models, feed), write_panel]
    )[0]
