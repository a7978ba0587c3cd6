"""Impute missing days as the product of a per-machine scale factor and a fleet-wide daily demand factor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, KEY_COLUMNS
from tillcast.operators.panel import align_daily
from tillcast.session import cached, checkpoint_dataframe, setting


def _estimate_factor(observed_total: Column, other_factor_sum: Column) -> Column:
    return F.coalesce(F.try_divide(observed_total, other_factor_sum), F.lit(0.0))


def fill_gaps(amounts: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return one row per missing day with both factors and their product.

    Machine and day factors are fitted alternately, each to match its observed total. The day factor is null if no
    machine reported on that day. Observations stay partitioned by machine throughout. Only the day factors are
    shuffled and broadcast, and their size is bounded by the number of calendar days.
    """
    machine_window = Window.partitionBy(ATM_ID)
    machine_factor = _estimate_factor(
        F.sum(AMOUNT).over(machine_window), F.sum("day_factor").over(machine_window)
    )
    day_factor = _estimate_factor(F.sum(AMOUNT), F.sum("machine_factor")).alias(
        "day_factor"
    )

    with (
        # Let AQE adapt the number of cached partitions to the data size, since every iteration scans them all.
        setting(
            amounts.sparkSession,
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
            "true",
        ),
        cached(
            amounts.select(*KEY_COLUMNS, AMOUNT)
            .repartition(ATM_ID)
            .sortWithinPartitions(*KEY_COLUMNS)
        ) as observations,
    ):
        with_day_factors = observations.withColumn("day_factor", F.lit(1.0))
        for _ in range(sweeps):
            with_machine_factors = with_day_factors.select(
                *KEY_COLUMNS, AMOUNT, machine_factor.alias("machine_factor")
            )
            day_factors = F.broadcast(
                checkpoint_dataframe(with_machine_factors.groupBy(DAY).agg(day_factor))
            )
            with_day_factors = observations.join(day_factors, DAY)
        gaps = (
            align_daily(with_machine_factors, ["machine_factor"])
            .filter(F.col(AMOUNT).isNull())
            .join(day_factors, DAY, "left")
        )
        estimate = (F.col("machine_factor") * F.col("day_factor")).alias(
            "estimated_kwd"
        )
        return checkpoint_dataframe(
            gaps.select(*KEY_COLUMNS, "machine_factor", "day_factor", estimate)
        )
