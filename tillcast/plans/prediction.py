"""Jobs that generate the requested forecasts and publish them as CSV."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import DAY, ATM_ID, PREDICTED_AMOUNT, PREDICTED_COUNT
from tillcast.functions.numbers import TIE_TOLERANCE
from tillcast.logs import log_table
from tillcast.models.catalog import BASELINES, SES, Baseline
from tillcast.operators.forecast import predict
from tillcast.operators.ordering import sort_and_expand_counts
from tillcast.operators.standardize import REQUIRED_TO_TRAIN, require_columns
from tillcast.plans.training import train_models
from tillcast.session import run_concurrently
from tillcast.sources.files import read_table, write_table

REQUEST_COLUMNS = (DAY, ATM_ID)
FORECAST_SCHEMA = {
    DAY: "date",
    ATM_ID: "string",
    PREDICTED_AMOUNT: "double",
    PREDICTED_COUNT: "bigint",
}
FINAL = "final"


def write_forecasts(
    requests: DataFrame,
    params: DataFrame,
    model: Baseline,
    output: str,
    tolerance: float = 0.0,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the CSV at ``output`` with one model's forecasts for raw requests; return the rows as read back."""
    require_columns(requests=(requests, REQUEST_COLUMNS))
    forecasts = write_table(
        predict(requests, params, model, tolerance), output, "csv", run_id
    )
    log_table(f"{model.name} forecasts", forecasts)
    return forecasts


def publish(
    spark: SparkSession, forecasts_path: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Publish the forecasts at ``forecasts_path`` to ``output``, keeping only the four forecast columns."""
    row_counts = (
        read_table(spark, forecasts_path, FORECAST_SCHEMA)
        .groupBy(*FORECAST_SCHEMA)
        .count()
    )
    return write_table(sort_and_expand_counts(row_counts), output, "csv", run_id)


def run_prediction(
    requests: DataFrame,
    models: Mapping[str, DataFrame],
    output: str,
    tolerance: float = 0.0,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Write ``output/<model name>`` for every model and publish the SES forecasts, if any, as ``output/final``.

    Resuming an interrupted run with the same ``run_id`` writes only the missing outputs.
    """
    spark = requests.sparkSession
    write_tasks = (
        partial(
            write_forecasts,
            requests,
            params,
            BASELINES[name],
            f"{output}/{name}",
            tolerance,
            run_id,
        )
        for name, params in models.items()
    )
    forecasts = dict(zip(models, run_concurrently(spark, write_tasks)))
    if SES.name in forecasts:
        forecasts[FINAL] = publish(
            spark, f"{output}/{SES.name}", f"{output}/{FINAL}", run_id
        )
    return forecasts


def train_and_publish(
    feed: DataFrame, requests: DataFrame, output: str, run_id: str | None = None
) -> DataFrame:
    """Train and save only the SES model, then publish its forecasts as ``output/final``."""
    require_columns(
        feed=(feed, REQUIRED_TO_TRAIN), requests=(requests, REQUEST_COLUMNS)
    )
    params = train_models(feed, f"{output}/models", [SES], run_id=run_id)[SES.name]
    return write_forecasts(
        requests, params, SES, f"{output}/{FINAL}", TIE_TOLERANCE, run_id
    )
