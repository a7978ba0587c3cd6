"""Reports on feed quality, demand patterns and regions."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import AMOUNT, DAY, ATM_ID, PREDICTIONS, REGION, WITHDRAWALS
from tillcast.models.catalog import SES
from tillcast.operators.daily import daily_amounts, daily_totals
from tillcast.operators.outliers import anomalies
from tillcast.operators.panel import cap_outliers, capped_amounts, fill_attributes
from tillcast.operators.standardize import typed_reports, typed_rows
from tillcast.reports import demand, events, quality, regions
from tillcast.session import new_workspace
from tillcast.sources.files import write_table
from tillcast.sources.inputs import Inputs


def input_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, date range, machines, duplicate keys and missing values of the four raw inputs."""
    inputs = Inputs(spark, data_dir)
    return quality.summarize_inputs(
        {
            "atm_feed": (typed_reports(inputs.feed), WITHDRAWALS),
            "forecast_requests": (typed_rows(inputs.requests), ()),
            "atm_actuals": (typed_rows(inputs.actuals, WITHDRAWALS), WITHDRAWALS),
            "submitted_forecasts": (
                typed_rows(inputs.submissions, PREDICTIONS),
                PREDICTIONS,
            ),
        }
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's runs of consecutive days with no valid reports."""
    return quality.reporting_gaps(Inputs(spark, data_dir).feed)


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more days with the same positive withdrawal amount, indicating a stuck meter or resend loop."""
    return quality.stuck_meters(Inputs(spark, data_dir).feed)


def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile reporting delays by region and month, to determine when daily totals are reliable."""
    return quality.delay_profile(Inputs(spark, data_dir).feed)


def duplicate_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare senders' duplicate flags with actual duplicates, including the amounts double-counted or dropped."""
    return quality.audit_flags(Inputs(spark, data_dir).feed)


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines that are unregistered, not reporting, missing a model, out of service or listed in two regions."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_register(
        inputs.feed, inputs.register, inputs.region_list, inputs.deployed(SES)
    )


def fleet_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of machines in service and the share that reported, per region and day."""
    inputs = Inputs(spark, data_dir)
    return quality.reporting_coverage(inputs.feed, inputs.register)


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs in the feed, such as shared IDs or resend loops, whose models may be unreliable."""
    return quality.heavy_reporters(Inputs(spark, data_dir).feed)


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each machine's withdrawal amount at lags of 1 to 14 days, to assess lag features."""
    return demand.lag_correlations(daily_amounts(Inputs(spark, data_dir).feed))


def calendar_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekday, weekend, payday and month effects on withdrawal amounts by site type."""
    inputs = Inputs(spark, data_dir)
    return demand.calendar_profile(capped_amounts(inputs.feed), inputs.register)


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand around each region's holidays and paydays with non-event days on the same weekday."""
    inputs = Inputs(spark, data_dir)
    totals = daily_totals(inputs.feed, (DAY, ATM_ID, REGION, AMOUNT)).select(
        DAY, ATM_ID, REGION, AMOUNT
    )
    return events.event_effects(fill_attributes(cap_outliers(totals)), inputs.calendar)


def top_machines_by_peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten machines by peak seven-day withdrawal amount, for sizing cash loads."""
    inputs = Inputs(spark, data_dir)
    return demand.peak_weeks(daily_amounts(inputs.feed), inputs.register)


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose withdrawal amount deviates sharply from the machine's trailing four-week baseline."""
    return anomalies(daily_amounts(Inputs(spark, data_dir).feed))


def demand_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each machine's largest demand level shift, before which its history is unrepresentative."""
    return demand.level_shifts(capped_amounts(Inputs(spark, data_dir).feed))


def monthly_cash_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly withdrawals and deposits by region and fleet-wide, with a year-over-year comparison."""
    return regions.monthly_cash_flow(
        fill_attributes(cap_outliers(daily_totals(Inputs(spark, data_dir).feed)))
    )


def approx_pooled_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily withdrawal amount quantiles by region and fleet-wide, as caps for machines with little history."""
    inputs = Inputs(spark, data_dir)
    return regions.pooled_quantiles(daily_amounts(inputs.feed), inputs.register)


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per region and month, then estimate the distinct count of reporting machines."""
    sketches = regions.activity_sketches(Inputs(spark, data_dir).feed)
    return regions.active_machines(
        write_table(sketches, new_workspace(spark, "activity"))
    )
