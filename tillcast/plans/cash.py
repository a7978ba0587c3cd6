"""Cash management jobs: stockout detection, net cash forecasts and refill plans."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    AMOUNT,
    DAY,
    DEPOSITS,
    ATM_ID,
    KEY_COLUMNS,
    MEASURES,
    PREDICTED_AMOUNT,
    SEQ,
)
from tillcast.functions.calendar import atm_cumulative_window
from tillcast.functions.numbers import finite_or_null, non_negative_or_zero
from tillcast.models.refills import CAPACITY, plan_refills, weekday_demand_quantiles
from tillcast.models.smoothing import fit_measures
from tillcast.operators.cash import (
    BALANCE,
    LOAD_DAY,
    LOADED,
    aggregate_ledger,
    cash_positions,
    daily_balances,
    ledger_entries,
    with_recycling,
)
from tillcast.operators.forecast import distinct_requests
from tillcast.operators.ordering import sort_panel
from tillcast.operators.panel import cap_outliers
from tillcast.operators.standardize import (
    keyed_reports,
    existing_columns,
    require_columns,
    zero_fill_measures,
)
from tillcast.session import checkpoint_dataframe
from tillcast.sources.files import write_table

_CASH_FLOW_COLUMNS = (AMOUNT, DEPOSITS)


def separate_stockouts(
    feed: DataFrame, loads: DataFrame, cassettes: DataFrame, history_output: str
) -> DataFrame:
    """Return the stockout days. Their withdrawals understate demand, so they should be excluded from training.

    The totals of all other observed days are written to ``history_output`` as a training feed.
    """
    balances = checkpoint_dataframe(
        daily_balances(aggregate_ledger(ledger_entries(feed, loads)), cassettes)
    )
    write_table(
        balances.filter("NOT ran_empty").select(
            DAY, ATM_ID, *existing_columns(balances, MEASURES)
        ),
        history_output,
    )
    return balances.filter("ran_empty").select(
        *KEY_COLUMNS, LOAD_DAY, LOADED, AMOUNT, BALANCE
    )


def forecast_net_cash(
    feed: DataFrame,
    requests: DataFrame,
    cassettes: DataFrame,
    model_path: str,
    output: str,
) -> DataFrame:
    """Fit and save a smoothing model of withdrawals and deposits, and write net demand per requested day as CSV.

    Deposits offset demand only for cash-recycling machines, where net demand can be negative.
    """
    required = (DAY, ATM_ID, *_CASH_FLOW_COLUMNS)
    require_columns(
        feed=(feed, required),
        requests=(requests, (DAY, ATM_ID)),
        cassettes=(cassettes, (ATM_ID, "recycles")),
    )
    history = zero_fill_measures(
        keyed_reports(feed, required).select(*KEY_COLUMNS, SEQ, *_CASH_FLOW_COLUMNS)
    )
    model = write_table(fit_measures(history, _CASH_FLOW_COLUMNS), model_path)
    withdrawals, deposits = (
        non_negative_or_zero(f"level_{name}") for name in _CASH_FLOW_COLUMNS
    )
    net_demand = withdrawals - F.when(F.col("recycles"), deposits).otherwise(0.0)
    forecasts = with_recycling(
        distinct_requests(requests).join(model, ATM_ID, "left"), cassettes
    ).select(
        DAY,
        ATM_ID,
        "recycles",
        withdrawals.alias(PREDICTED_AMOUNT),
        deposits.alias(f"predicted_{DEPOSITS}"),
        net_demand.alias("net_kwd"),
        F.sum(net_demand).over(atm_cumulative_window()).alias("cumulative_net_kwd"),
    )
    return write_table(sort_panel(forecasts), output, "csv")


def schedule_refills(
    feed: DataFrame,
    loads: DataFrame,
    cassettes: DataFrame,
    register: DataFrame,
    first_day: date,
    output: str,
    n_days: int = 14,
) -> DataFrame:
    """Write a CSV refill plan starting on ``first_day`` for active machines that have reports and a valid capacity.

    Each machine starts from the previous day's closing ledger balance, or with no cash if it was never loaded.
    """
    ledger = checkpoint_dataframe(
        aggregate_ledger(
            ledger_entries(feed, loads).select(
                *KEY_COLUMNS, *_CASH_FLOW_COLUMNS, LOADED, SEQ
            )
        )
    )
    decommissioned = register.filter(F.col("decommissioned_date") < first_day)
    machines = (
        weekday_demand_quantiles(
            cap_outliers(ledger.select(*KEY_COLUMNS, AMOUNT).dropna())
        )
        .join(
            cassettes.filter(finite_or_null(F.col(CAPACITY)) > 0).select(
                ATM_ID, CAPACITY
            ),
            ATM_ID,
        )
        .join(decommissioned, ATM_ID, "left_anti")
        .join(
            cash_positions(ledger.filter(F.col(DAY) < first_day), cassettes).select(
                ATM_ID, BALANCE
            ),
            ATM_ID,
            "left",
        )
    )
    plan_dates = [first_day + timedelta(days=offset) for offset in range(n_days)]
    return write_table(
        sort_panel(plan_refills(checkpoint_dataframe(machines), plan_dates)),
        output,
        "csv",
    )
