"""Cash management queries: stockouts, net cash forecasts and refill schedules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.cash import forecast_net_cash, schedule_refills, separate_stockouts
from tillcast.session import new_workspace
from tillcast.sources.inputs import Inputs

SCHEDULE_START = date(2025, 7, 1)


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a machine ran out of cash, and write the remaining days as training history."""
    inputs = Inputs(spark, data_dir)
    return separate_stockouts(
        inputs.feed,
        inputs.loads,
        inputs.cassettes,
        new_workspace(spark, "stocked-history"),
    )


def net_cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cash requirement for each requested machine-day, net of recycled deposits."""
    inputs = Inputs(spark, data_dir)
    workspace = new_workspace(spark, "net-cash")
    return forecast_net_cash(
        inputs.feed,
        inputs.requests,
        inputs.cassettes,
        f"{workspace}/model",
        f"{workspace}/needs",
    )


def refill_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a two-week schedule of refill dates and amounts, minimizing visits first and idle cash second."""
    inputs = Inputs(spark, data_dir)
    output = new_workspace(spark, "refills")
    return schedule_refills(
        inputs.feed,
        inputs.loads,
        inputs.cassettes,
        inputs.register,
        SCHEDULE_START,
        output,
    )
