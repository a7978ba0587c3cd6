"""Save and load the baseline models' parameter tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.catalog import BASELINES, Baseline
from tillcast.operators.ordering import sort_panel
from tillcast.sources.files import conform_to_schema, read_table, write_table


def validate_model_schema(params: DataFrame, model: Baseline) -> DataFrame:
    """Validate and cast a parameter table to its model's schema, renaming the legacy ``window`` to ``window_size``."""
    return conform_to_schema(
        params.withColumnRenamed("window", "window_size"),
        model.schema,
        f"{model.name} model",
    )


def save_model(
    params: DataFrame,
    path: str,
    model: Baseline,
    file_format: str = "parquet",
    label: str | None = None,
) -> DataFrame:
    """Overwrite a parameter table, sorted by ATM, and return the data read back from storage."""
    return write_table(
        sort_panel(params.select(*model.columns)), path, file_format, label
    )


def load_model(spark: SparkSession, path: str, model: Baseline) -> DataFrame:
    """Load and validate a parameter table, either written by ``save_model`` or stored as plain CSV or Parquet."""
    return validate_model_schema(read_table(spark, path, raw_text=False), model)


def load_models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the three parameter tables that a training run wrote to ``folder``."""
    return {
        name: load_model(spark, f"{folder}/{name}", model)
        for name, model in BASELINES.items()
    }
