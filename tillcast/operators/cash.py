"""ATM cash balances.

A *ledger* has one row per ATM and day with valid reports or a cash load. It holds the day's withdrawals and
deposits (null without reports) and ``loaded_kwd`` (null without a load). A load replaces the cassettes before
the day's transactions, so the previous balance does not carry over.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, DEPOSITS, ATM_ID, KEY_COLUMNS, MEASURES, SEQ
from tillcast.functions.calendar import atm_cumulative_window
from tillcast.functions.numbers import (
    MONEY_TOLERANCE,
    finite_or_null,
    non_negative_or_zero,
)
from tillcast.operators.standardize import (
    existing_columns,
    usable_reports,
    zero_fill_measures,
)

LOAD_DAY = "load_dt"
LOADED = "loaded_kwd"
BALANCE = "balance_kwd"
BANKNOTE_KWD = 10.0


def ledger_entries(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Return a ledger entry for each valid report and each complete, non-negative cash load."""
    reports = zero_fill_measures(usable_reports(feed, (DAY, ATM_ID, AMOUNT, DEPOSITS)))
    refills = loads.select(
        ATM_ID,
        F.col(LOAD_DAY).alias(DAY),
        finite_or_null(F.col(LOADED)).alias(LOADED),
        SEQ,
    )
    cash_flows = reports.select(*KEY_COLUMNS, *existing_columns(reports, MEASURES))
    return cash_flows.unionByName(
        refills.dropna().filter(F.col(LOADED) >= 0), allowMissingColumns=True
    )


def aggregate_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate entries, or a union of ledgers, by ATM and day, keeping each day's last recorded load."""
    sums = (F.sum(name).alias(name) for name in existing_columns(entries, MEASURES))
    return entries.groupBy(*KEY_COLUMNS).agg(
        *sums, F.max_by(LOADED, SEQ).alias(LOADED), F.max(SEQ).alias(SEQ)
    )


def with_recycling(df: DataFrame, cassettes: DataFrame) -> DataFrame:
    """Add ``recycles``: whether the ATM dispenses deposited cash, defaulting to false if unknown."""
    return df.join(cassettes.select(ATM_ID, "recycles"), ATM_ID, "left").fillna(
        False, subset=["recycles"]
    )


def _balance(loaded: Column, withdrawn: Column, deposited: Column) -> Column:
    return loaded + (
        F.when(F.col("recycles"), non_negative_or_zero(deposited)).otherwise(0.0)
        - non_negative_or_zero(withdrawn)
    )


def daily_balances(ledger: DataFrame, cassettes: DataFrame) -> DataFrame:
    """Return the latest load, closing balance and ``ran_empty`` flag for each ATM and observed day.

    An ATM is empty when it holds at most one banknote. Before its first load, the balance is null and
    ``ran_empty`` is false.
    """
    load_window = Window.partitionBy(ATM_ID, LOAD_DAY).orderBy(DAY)
    load_day = F.max(F.when(F.col(LOADED).isNotNull(), F.col(DAY))).over(
        atm_cumulative_window()
    )
    loaded, withdrawn, deposited = (
        F.sum(name).over(load_window) for name in (LOADED, AMOUNT, DEPOSITS)
    )
    return (
        with_recycling(ledger, cassettes)
        .withColumn(LOAD_DAY, load_day)
        .withColumns({LOADED: loaded, BALANCE: _balance(loaded, withdrawn, deposited)})
        .withColumn(
            "ran_empty",
            (F.col(BALANCE) <= BANKNOTE_KWD + MONEY_TOLERANCE).eqNullSafe(True),
        )
        .dropna(subset=[AMOUNT])
    )


def cash_positions(ledger: DataFrame, cassettes: DataFrame) -> DataFrame:
    """Return each ATM's latest load, last observed day since that load, and balance; all null if never loaded.

    ``open_days`` holds the ledger rows that are still needed to process new entries incrementally.
    """
    load_day = F.max(F.when(F.col(LOADED).isNotNull(), F.col(DAY))).over(
        Window.partitionBy(ATM_ID)
    )
    atm_totals = (
        ledger.withColumn(LOAD_DAY, load_day)
        .filter(F.col(DAY) >= F.coalesce(LOAD_DAY, DAY))
        .groupBy(ATM_ID, LOAD_DAY)
        .agg(
            *(F.sum(name).alias(name) for name in (LOADED, AMOUNT, DEPOSITS)),
            F.max(
                F.when(
                    F.col(AMOUNT).isNotNull() & F.col(LOAD_DAY).isNotNull(), F.col(DAY)
                )
            ).alias("last_dt"),
            F.collect_list(F.struct(*ledger.drop(ATM_ID).columns)).alias("open_days"),
        )
    )
    balance = _balance(F.col(LOADED), F.col(AMOUNT), F.col(DEPOSITS)).alias(BALANCE)
    return with_recycling(atm_totals, cassettes).select(
        ATM_ID, LOAD_DAY, LOADED, "last_dt", balance, "open_days"
    )
