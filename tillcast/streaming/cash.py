"""Streaming job that tracks the cash balance of each ATM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.columns import AMOUNT, DEPOSITS, ATM_ID, KEY_COLUMNS, SEQ
from tillcast.functions.numbers import floor_at_zero
from tillcast.models.catalog import SES
from tillcast.operators.cash import (
    BALANCE,
    LOAD_DAY,
    LOADED,
    aggregate_ledger,
    cash_positions,
    ledger_entries,
)
from tillcast.operators.skew import broadcast_if_small
from tillcast.session import checkpoint_dataframe
from tillcast.sources.tables import Table
from tillcast.streaming.runner import each_batch


def track_cash(
    feed: DataFrame,
    loads: DataFrame,
    cassettes: DataFrame,
    params: DataFrame,
    output_dir: str,
) -> DataStreamWriter:
    """Maintain each ATM's balance in ``positions``, plus ``days_left`` at its smoothed demand level, if positive.

    Reports and cash loads may arrive out of order. An ATM's latest load date never decreases, so its row retains
    only the days since that load, which are needed to recompute the balance if a more recent load arrives late.
    """
    level = F.col(SES.amount)

    def process_batch(batch: DataFrame, label: str) -> None:
        updates = checkpoint_dataframe(aggregate_ledger(batch))
        atm_ids = broadcast_if_small(updates.select(ATM_ID).distinct())
        batch_cassettes, batch_params = (
            table.join(atm_ids, ATM_ID, "left_semi") for table in (cassettes, params)
        )

        def compute_positions(entries: DataFrame) -> DataFrame:
            positions = cash_positions(
                aggregate_ledger(entries.repartition(ATM_ID)), batch_cassettes
            )
            with_level = positions.join(
                batch_params.filter(level > 0).select(ATM_ID, level), ATM_ID, "left"
            )
            return with_level.withColumn(
                "days_left", floor_at_zero(BALANCE) / level
            ).drop(SES.amount)

        table = Table(batch.sparkSession, f"{output_dir}/positions", key=[ATM_ID])
        table.merge(
            updates,
            compute_positions,
            label,
            unpack=lambda stored: stored.select(ATM_ID, F.inline("open_days")),
        )

    entries = ledger_entries(feed, loads).select(
        *KEY_COLUMNS, AMOUNT, DEPOSITS, LOADED, SEQ
    )
    return each_batch(entries, output_dir, "positions", process_batch)


def read_positions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cash positions written by ``track_cash`` for ATMs with at least one cash load."""
    return (
        Table(spark, f"{output_dir}/positions")
        .read()
        .dropna(subset=[LOAD_DAY])
        .drop("open_days")
    )
