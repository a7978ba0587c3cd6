"""Regional reports on ATM location history, cash flow and active ATM counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, KEY_COLUMNS, REGION, SEQ, UNKNOWN
from tillcast.functions.calendar import (
    atm_date_window,
    atm_cumulative_window,
    month_start,
)
from tillcast.operators.daily import merge_duplicates
from tillcast.operators.register import with_attributes
from tillcast.operators.standardize import usable_reports

POOLED_QUANTILES = {"p50_kwd": 0.5, "p95_kwd": 0.95, "p995_kwd": 0.995}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

_CASH_FLOW_COLUMNS = (AMOUNT, "deposited_kwd")


def _grain() -> Column:
    return F.when(F.grouping(REGION) == 1, "fleet").otherwise("region").alias("grain")


def region_periods(feed: DataFrame) -> DataFrame:
    """Build each ATM's region history as SCD Type 2 periods. The current period has a null ``valid_to``."""
    region_reports = (
        usable_reports(feed, (DAY, ATM_ID, REGION))
        .dropna(subset=[REGION])
        .select(*KEY_COLUMNS, SEQ, REGION)
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy(ATM_ID).orderBy("valid_from")
    )
    return (
        merge_duplicates(region_reports)
        .withColumn(
            "moved", ~F.col(REGION).eqNullSafe(F.lag(REGION).over(atm_date_window()))
        )
        .withColumn("period", F.count_if("moved").over(atm_cumulative_window()))
        .groupBy(ATM_ID, "period", REGION)
        .agg(F.min(DAY).alias("valid_from"), F.count("*").alias("n_days"))
        .select(
            ATM_ID,
            "valid_from",
            F.date_sub(next_start, 1).alias("valid_to"),
            REGION,
            "n_days",
        )
    )


def monthly_cash_flow(panel: DataFrame) -> DataFrame:
    """Sum monthly withdrawals and deposits per region and fleet-wide, with prior-year withdrawals for comparison."""
    sum_exprs = [F.sum(name).alias(name) for name in _CASH_FLOW_COLUMNS]
    observed = panel.dropna(subset=[AMOUNT]).fillna(UNKNOWN, subset=[REGION])
    atm_totals = observed.groupBy(ATM_ID, REGION, month_start()).agg(*sum_exprs)
    monthly_totals = atm_totals.groupingSets(
        [[REGION, "month_start"], ["month_start"]], REGION, "month_start"
    ).agg(_grain(), F.count_distinct(ATM_ID).alias("n_machines"), *sum_exprs)
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("grain", REGION).orderBy(month_index).rangeBetween(-12, -12)
    )
    prior_year_amount = (
        F.max(AMOUNT).over(prior_year_window).alias(f"prior_year_{AMOUNT}")
    )
    return monthly_totals.select(
        "grain",
        REGION,
        "month_start",
        "n_machines",
        *_CASH_FLOW_COLUMNS,
        prior_year_amount,
    )


def pooled_quantiles(
    amounts: DataFrame,
    register: DataFrame,
    quantiles: Mapping[str, float] = POOLED_QUANTILES,
) -> DataFrame:
    """Estimate quantiles of daily withdrawal amounts per region and fleet-wide, using mergeable sketches."""
    estimates = F.percentile_approx(
        AMOUNT, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        with_attributes(amounts, register, REGION)
        .rollup(REGION)
        .agg(_grain(), F.count("*").alias("n_days"), estimates.alias("estimates"))
        .select(
            "grain",
            REGION,
            "n_days",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def activity_sketches(feed: DataFrame) -> DataFrame:
    """Count reports and build a HyperLogLog sketch of the reporting ATMs per region and month."""
    return (
        usable_reports(feed, (DAY, ATM_ID, REGION))
        .fillna(UNKNOWN, subset=[REGION])
        .groupBy(REGION, month_start())
        .agg(
            F.count("*").alias("n_reports"),
            F.hll_sketch_agg(ATM_ID, _SKETCH_BITS).alias("machines"),
        )
    )


def active_machines(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of reporting ATMs from ``activity_sketches`` alone."""
    cumulative_window = (
        Window.partitionBy(REGION)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        REGION,
        "month_start",
        "n_reports",
        F.hll_sketch_estimate("machines").alias("machines_in_month"),
        F.hll_sketch_estimate(
            F.hll_union_agg("machines").over(cumulative_window)
        ).alias("machines_to_date"),
    )
