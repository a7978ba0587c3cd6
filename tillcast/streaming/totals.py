"""Streaming aggregations: totals per ATM and day, per region and sliding window, and per reporting session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.columns import AMOUNT, DAY, ATM_ID, KEY_COLUMNS, REGION, SEQ, UNKNOWN
from tillcast.operators.skew import join_lookup
from tillcast.operators.standardize import usable_reports, zero_fill_measures
from tillcast.operators.totals import add_totals, report_totals
from tillcast.session import checkpoint_dataframe
from tillcast.sources.tables import Table
from tillcast.streaming.runner import each_batch

# Maximum gap, in days, between consecutive report dates in the same session (spell).
SPELL_REACH = 3


def daily_totals(feed: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each ATM's daily totals in ``totals``."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        Table(batch_df.sparkSession, f"{output}/totals", key=(DAY, ATM_ID)).merge(
            add_totals(batch_df), add_totals, batch_label
        )

    return each_batch(report_totals(feed), output, "totals", process_batch)


def region_sliding_totals(
    feed: DataFrame, atm_registry: DataFrame, output: str, window_days: int = 7
) -> DataStreamWriter:
    """Maintain each region's withdrawal totals over sliding windows of ``window_days`` days in ``periods``.

    The number of region-date keys is small regardless of input volume, so this uses Spark's stateful aggregation.
    """
    reports = zero_fill_measures(usable_reports(feed).select(*KEY_COLUMNS, SEQ, AMOUNT))
    enriched_reports = join_lookup(
        reports, atm_registry.select(ATM_ID, REGION), [ATM_ID], [SEQ], "left"
    ).fillna(UNKNOWN, subset=[REGION])
    window_totals = (
        enriched_reports.groupBy(
            REGION,
            F.window(F.col(DAY).cast("timestamp_ntz"), f"{window_days} days", "1 day"),
        )
        .agg(F.count("*").alias("n_reports"), F.sum(AMOUNT).alias(AMOUNT))
        .select(
            REGION,
            F.to_date("window.start").alias("first_dt"),
            F.date_sub(F.to_date("window.end"), 1).alias("last_dt"),
            "n_reports",
            AMOUNT,
        )
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Materialize even when the table skips a replayed batch, because evaluating it updates the state store.
        updates = checkpoint_dataframe(batch_df)
        Table(
            batch_df.sparkSession, f"{output}/periods", key=("first_dt", REGION)
        ).upsert(updates, batch_label)

    return each_batch(window_totals, output, "periods", process_batch).outputMode(
        "update"
    )


def unite_spells(spells: DataFrame) -> DataFrame:
    """Merge each ATM's reporting sessions that overlap or are at most ``SPELL_REACH`` days apart."""
    by_start = Window.partitionBy(ATM_ID).orderBy("first_dt")
    prev_max_end = F.max("last_dt").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.datediff("first_dt", prev_max_end) > SPELL_REACH, F.lit(True)
    )
    return (
        spells.withColumn("opens", is_new_session)
        .withColumn("spell", F.count_if("opens").over(by_start))
        .groupBy(ATM_ID, "spell")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("n_reports").alias("n_reports"),
            F.sum(AMOUNT).alias(AMOUNT),
        )
        .drop("spell")
    )


def reporting_spells(feed: DataFrame, output: str) -> DataStreamWriter:
    """Sessionize each ATM's reports into the ``spells`` table. A late report can merge two sessions."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        daily_intervals = add_totals(batch_df).withColumns(
            {"first_dt": F.col(DAY), "last_dt": F.col(DAY)}
        )
        Table(batch_df.sparkSession, f"{output}/spells", key=[ATM_ID]).merge(
            unite_spells(daily_intervals), unite_spells, batch_label
        )

    return each_batch(
        report_totals(feed).select(*KEY_COLUMNS, AMOUNT, "n_reports"),
        output,
        "spells",
        process_batch,
    )
