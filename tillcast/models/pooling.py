"""Pooled cold-start forecasts and hierarchical (bottom-up and top-down) forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import (
    AMOUNT,
    DAY,
    ATM_ID,
    PREDICTED_AMOUNT,
    REGION,
    LOCATION_TYPE,
)
from tillcast.functions.numbers import non_negative_or_zero, sum_or_zero
from tillcast.models.catalog import SES
from tillcast.models.smoothing import fit_amount
from tillcast.operators.ordering import latest_n_rows
from tillcast.operators.register import majority_region, with_attributes
from tillcast.operators.skew import exact_quantiles, join_lookup
from tillcast.session import checkpoint_dataframe

# Fallback pools for machines without a model, in priority order, with their grouping keys.
_POOL_KEYS = {"segment": (REGION, LOCATION_TYPE), "region": (REGION,), "fleet": ()}


def _explode_pools() -> Column:
    """Explode a machine into one row per pool it belongs to, skipping pools with a null key."""
    entries = (
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(basis).alias("basis"),
            F.array(F.lit(basis), *keys).alias("pool"),
        )
        for rank, (basis, keys) in enumerate(_POOL_KEYS.items())
    )
    return F.inline(
        F.filter(
            F.array(*entries),
            lambda entry: F.forall(entry.pool, lambda value: value.isNotNull()),
        )
    )


def cold_start_forecast(
    requests: DataFrame, params: DataFrame, register: DataFrame
) -> DataFrame:
    """Forecast distinct requests with the machine's own level, falling back to the median of its most specific pool.

    ``basis`` names the source: ``own``, ``segment`` (same region and location type), ``region``, ``fleet`` or ``none``.
    """
    sites = register.select(ATM_ID, REGION, LOCATION_TYPE)
    donors = params.dropna(subset=[SES.amount]).select(
        ATM_ID, non_negative_or_zero(SES.amount).alias("level")
    )
    members = donors.join(sites, ATM_ID, "left").select(
        ATM_ID, "level", _explode_pools()
    )
    medians = exact_quantiles(
        members, ["pool"], "level", {"median": 0.5}, spread_by=[ATM_ID]
    )

    cold_start_machines = (
        requests.select(ATM_ID)
        .distinct()
        .join(donors, ATM_ID, "left_anti")
        .join(sites, ATM_ID, "left")
    )
    fallback_levels = (
        join_lookup(
            cold_start_machines.select(ATM_ID, _explode_pools()),
            medians,
            ["pool"],
            [ATM_ID],
        )
        .groupBy(ATM_ID)
        .agg(
            *(
                F.min_by(name, "rank").alias(name)
                for name in ("median", "basis", "n_values")
            )
        )
    )
    own_levels = donors.select(
        ATM_ID,
        F.col("level").alias("median"),
        F.lit("own").alias("basis"),
        F.lit(1).alias("n_values"),
    )
    return requests.join(
        fallback_levels.unionByName(own_levels), ATM_ID, "left"
    ).select(
        DAY,
        ATM_ID,
        non_negative_or_zero("median").alias(PREDICTED_AMOUNT),
        F.coalesce("basis", F.lit("none")).alias("basis"),
        F.coalesce("n_values", F.lit(0)).alias("n_donors"),
    )


def regional_forecast(
    requests: DataFrame, params: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Aggregate the smoothing forecasts for distinct requests into daily and cumulative cash demand per region."""
    levels = params.select(ATM_ID, SES.amount, F.lit(True).alias("modelled"))
    daily = (
        with_attributes(
            requests.join(levels, ATM_ID, "left"), majority_region(lookup), REGION
        )
        .groupBy(REGION, DAY)
        .agg(
            F.count("*").alias("n_machines"),
            F.count_if(F.col("modelled").isNull()).alias("n_unmodelled"),
            F.sum(non_negative_or_zero(SES.amount)).alias("predicted_kwd"),
        )
    )
    return daily.withColumn(
        "cumulative_kwd",
        F.sum("predicted_kwd").over(Window.partitionBy(REGION).orderBy(DAY)),
    )


def top_down_levels(
    amounts: DataFrame, register: DataFrame, share_days: int = 14
) -> DataFrame:
    """Smooth each region's daily total and allocate the level by machine share over its last ``share_days`` days."""
    machine_daily = checkpoint_dataframe(with_attributes(amounts, register, REGION))
    region_daily = checkpoint_dataframe(
        machine_daily.groupBy(REGION, DAY).agg(F.sum(AMOUNT).alias(AMOUNT))
    )
    # A machine's latest N rows include all of its rows within the region's latest N days.
    latest = latest_n_rows(machine_daily, share_days)
    region_stats = (
        latest_n_rows(region_daily, share_days, [REGION])
        .groupBy(REGION)
        .agg(F.min(DAY).alias("since"), F.sum(AMOUNT).alias("region_total"))
        .join(
            machine_daily.groupBy(REGION).agg(
                F.count_distinct(ATM_ID).alias("n_machines")
            ),
            REGION,
        )
        .join(
            fit_amount(region_daily, REGION).select(
                REGION, F.col("level").alias("region_level_kwd")
            ),
            REGION,
        )
    )
    machine_total = sum_or_zero(F.when(F.col(DAY) >= F.col("since"), F.col(AMOUNT)))
    share = F.coalesce(
        F.try_divide(machine_total, F.max("region_total")), 1 / F.max("n_machines")
    )
    return (
        join_lookup(latest, region_stats, [REGION], [ATM_ID])
        .groupBy(ATM_ID, REGION, "region_level_kwd")
        .agg(share.alias("share"))
        .withColumn("level_kwd", F.col("share") * F.col("region_level_kwd"))
    )
