"""Plan refills that prevent cash-outs while minimizing visits and idle cash."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID
from tillcast.functions.numbers import MONEY_TOLERANCE, non_negative_or_zero, zero_below

CAPACITY = "capacity_kwd"


def weekday_demand_quantiles(amounts: DataFrame, q: float = 0.95) -> DataFrame:
    """Compute each machine's ``covers``: the ``q`` quantile of demand per weekday, starting with Monday.

    Weekdays without observations fall back to the quantile over all of the machine's days.
    """
    weekday_quantiles = (
        F.percentile(F.when(F.weekday(DAY) == weekday, F.col(AMOUNT)), q)
        for weekday in range(7)
    )
    quantiles = F.array(
        *(
            F.coalesce(quantile, F.percentile(AMOUNT, q))
            for quantile in weekday_quantiles
        )
    )
    return amounts.groupBy(ATM_ID).agg(quantiles.alias("covers"))


def _optimize_refills(
    demand: np.ndarray, capacity: np.ndarray, opening_balance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return daily refill flags and closing balances, given one row of daily demand per machine.

    A refill loads exactly the demand until the next refill, so the optimal plan from any day onwards depends only
    on the day of that next refill. This is solved by backward dynamic programming, vectorized across machines.
    """
    machine_idx = np.arange(len(demand))
    n_days = demand.shape[1]
    # State per refill day (the extra slot means no refill): remaining visits, idle cash and the next refill day.
    visits, idle_cash = np.zeros((2, len(demand), n_days + 1))
    next_refill = np.zeros((len(demand), n_days), np.int64)

    def choose_refill_day(
        first_day: int, is_feasible: np.ndarray, idle_before_refill: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pick a feasible day from ``first_day`` onwards by fewest visits, then least idle cash, then latest day."""
        candidate_visits = np.where(is_feasible, visits[:, first_day:], np.inf)
        total_idle = np.where(
            candidate_visits == candidate_visits.min(axis=1, keepdims=True),
            idle_before_refill + idle_cash[:, first_day:],
            np.nan,
        )
        best_offset = (
            total_idle.shape[1]
            - 1
            - (
                total_idle
                <= np.nanmin(total_idle, axis=1, keepdims=True) + MONEY_TOLERANCE
            )[:, ::-1].argmax(1)
        )
        return first_day + best_offset, total_idle[machine_idx, best_offset]

    for day in reversed(range(n_days)):
        within_capacity = (
            demand[:, day:].cumsum(axis=1) <= capacity[:, None] + MONEY_TOLERANCE
        )
        next_refill[:, day], idle_cash[:, day] = choose_refill_day(
            day + 1,
            within_capacity,
            (demand[:, day:] * np.arange(n_days - day)).cumsum(1),
        )
        visits[:, day] = 1 + visits[machine_idx, next_refill[:, day]]

    closing_balance = opening_balance[:, None] - demand.cumsum(axis=1)
    remaining_cash = np.column_stack([np.zeros(len(demand)), closing_balance])
    due_day, _ = choose_refill_day(
        0, remaining_cash >= -MONEY_TOLERANCE, remaining_cash.cumsum(axis=1)
    )
    refills = np.zeros(demand.shape, bool)
    for day in range(n_days):
        refills[:, day] = due_day == day
        due_day = np.where(due_day == day, next_refill[:, day], due_day)
        remaining_demand = (demand * (np.arange(n_days) < due_day[:, None]))[
            :, day + 1 :
        ].sum(axis=1)
        closing_balance[:, day] = np.where(
            refills.any(axis=1), remaining_demand, closing_balance[:, day]
        )
    return refills, closing_balance


def _refill_plan_column(
    demand: Column, capacity: Column, opening_balance: Column
) -> Column:
    @F.arrow_udf("refill array<boolean>, closing array<double>")
    def optimize_batch(
        daily_demand: pa.Array, capacities: pa.Array, opening_balances: pa.Array
    ) -> pa.Array:
        demand_matrix = daily_demand.flatten().to_numpy().reshape(len(daily_demand), -1)
        with np.errstate(all="ignore"):
            plans = _optimize_refills(
                demand_matrix, capacities.to_numpy(), opening_balances.to_numpy()
            )
        return pa.StructArray.from_arrays(
            [pa.array(list(field)) for field in plans], ["refill", "closing"]
        )

    return optimize_batch(demand, capacity, opening_balance)


def plan_refills(machines: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return a refill plan with one row per machine for each of the consecutive ``days``.

    ``machines`` must have ``covers``, ``capacity_kwd`` and ``balance_kwd``. Daily demand is taken from ``covers``
    and capped at capacity; ``short_kwd`` is the resulting shortfall. The plan minimizes the number of refills,
    then the sum of closing balances, and breaks ties by refilling as late as possible.
    """
    capacity = F.col(CAPACITY)
    demand = F.array(*(F.col("covers")[day.weekday()] for day in days))
    capped_demand = F.transform(demand, lambda amount: F.least(amount, capacity))
    plan = _refill_plan_column(
        capped_demand, capacity, F.least(non_negative_or_zero("balance_kwd"), capacity)
    )
    covered_amount = F.least("wanted", capacity)
    closing_balance = non_negative_or_zero("closing")
    return (
        machines.select(
            ATM_ID,
            capacity,
            F.lit(list(days)).alias(DAY),
            demand.alias("wanted"),
            plan.alias("plan"),
        )
        .select("*", "plan.*")
        .select(
            ATM_ID, capacity, F.inline(F.arrays_zip(DAY, "wanted", "refill", "closing"))
        )
        .select(
            ATM_ID,
            DAY,
            covered_amount.alias("cover_kwd"),
            zero_below(F.col("wanted") - capacity, MONEY_TOLERANCE).alias("short_kwd"),
            "refill",
            F.when(F.col("refill"), F.least(covered_amount + closing_balance, capacity))
            .otherwise(0.0)
            .alias("load_kwd"),
            closing_balance.alias("closing_kwd"),
        )
    )
