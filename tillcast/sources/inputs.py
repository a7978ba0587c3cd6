"""Accessors for the input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.catalog import BASELINES, MOVING_AVERAGE, NAIVE, SES, Baseline
from tillcast.sources.model_store import validate_model_schema

_DEPLOYED_MODEL_TABLES = {
    NAIVE.name: "stored_naive_params",
    MOVING_AVERAGE.name: "stored_ma_params",
    SES.name: "stored_ses_params",
}


@dataclass(frozen=True)
class Inputs:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a folder of part files."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def feed(self) -> DataFrame:
        """ATM reports as raw strings, in ``seq`` order."""
        return self._read("atm_feed")

    @property
    def files(self) -> DataFrame:
        """The archive of delivered CSV files, with each file's full contents in ``content``."""
        return self._read("feed_files")

    @property
    def requests(self) -> DataFrame:
        """The (ATM, date) pairs to forecast, as raw strings."""
        return self._read("forecast_requests")

    @property
    def actuals(self) -> DataFrame:
        """Actual withdrawals counted by the cash centre, as raw strings."""
        return self._read("atm_actuals")

    @property
    def submissions(self) -> DataFrame:
        """Forecasts submitted by planners, as raw strings."""
        return self._read("submitted_forecasts")

    @property
    def register(self) -> DataFrame:
        """One row per registered ATM: site, region, location and service dates."""
        return self._read("atm_metadata")

    @property
    def region_list(self) -> DataFrame:
        """A manually maintained ATM-to-region lookup table, with duplicate and conflicting entries."""
        return self._read("atm_region_lookup")

    @property
    def loads(self) -> DataFrame:
        """The cash carrier's refill log, in ``seq`` order. A later row supersedes an earlier one for the same day."""
        return self._read("cash_loads")

    @property
    def cassettes(self) -> DataFrame:
        """One row per ATM: its cash capacity and whether it recycles deposits."""
        return self._read("atm_cassettes")

    @property
    def calendar(self) -> DataFrame:
        """Holidays and paydays per region, with duplicates where its offices list a date more than once."""
        return self._read("region_calendar")

    def model_path(self, model: Baseline) -> str:
        """Return the path of a deployed model's parameter table."""
        return self.path(_DEPLOYED_MODEL_TABLES[model.name])

    def deployed(self, model: Baseline) -> DataFrame:
        """Load a deployed model's parameters and validate them against its schema."""
        return validate_model_schema(
            self._read(_DEPLOYED_MODEL_TABLES[model.name]), model
        )

    def all_deployed(self) -> dict[str, DataFrame]:
        """Load the parameters of all three deployed models, keyed by model name."""
        return {name: self.deployed(model) for name, model in BASELINES.items()}
