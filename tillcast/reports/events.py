"""Measure the effect of holidays and salary days on demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, REGION
from tillcast.operators.partitions import repartition_by_machine
from tillcast.operators.skew import join_lookup

_EVENT_KEY = (REGION, "kind", "name")


def event_effects(
    atm_days: DataFrame,
    calendar: DataFrame,
    max_offset: int = 3,
    baseline_weeks: int = 4,
) -> DataFrame:
    """Compare mean demand with a baseline per region, event and offset of up to ``max_offset`` days.

    ``atm_days`` holds each ATM's observed days with their region. A regular day has no event in its region within
    ``max_offset`` days. A day's baseline is the ATM's mean over regular days on the same weekday, up to
    ``baseline_weeks`` weeks before and after; days without a baseline are excluded. Calendar entries are
    deduplicated, and incomplete ones are dropped.
    """
    offsets = F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset))).alias(
        "offset_days"
    )
    events = (
        calendar.select(*_EVENT_KEY, "event_dt")
        .dropna()
        .distinct()
        .select("*", offsets)
    )
    event_days = events.withColumn(DAY, F.date_add("event_dt", "offset_days"))
    event_flags = event_days.select(
        REGION, DAY, F.lit(True).alias("special")
    ).distinct()

    regular_amount = F.when(F.col("special").isNull(), F.col(AMOUNT))
    weekday_window = Window.partitionBy(ATM_ID, F.weekday(DAY)).orderBy(
        F.unix_date(DAY)
    )
    # The frame can include the current row: only days near an event need a baseline, and their amounts are masked.
    baseline = F.avg(regular_amount).over(
        weekday_window.rangeBetween(-7 * baseline_weeks, 7 * baseline_weeks)
    )
    flagged = join_lookup(
        atm_days.select(ATM_ID, DAY, REGION, AMOUNT),
        event_flags,
        [REGION, DAY],
        [ATM_ID],
        "left",
    )
    # Aggregate per region and day before joining to the events, so no region becomes a hot key in that join.
    region_daily_totals = (
        repartition_by_machine(flagged)
        .withColumn("baseline", baseline)
        .dropna(subset=["special", "baseline"])
        .groupBy(REGION, DAY)
        .agg(
            F.count("*").alias("n_days"),
            F.sum(AMOUNT).alias(AMOUNT),
            F.sum("baseline").alias("baseline"),
        )
    )
    return (
        region_daily_totals.join(event_days, [REGION, DAY])
        .groupBy(*_EVENT_KEY, "offset_days")
        .agg(
            F.count("*").alias("n_events"),
            F.sum("n_days").alias("n_days"),
            (F.sum(AMOUNT) / F.sum("n_days")).alias("mean_kwd"),
            (F.sum("baseline") / F.sum("n_days")).alias("baseline_kwd"),
        )
        .withColumn("demand_index", F.try_divide("mean_kwd", "baseline_kwd"))
    )
