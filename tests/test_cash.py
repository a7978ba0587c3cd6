"""Tests for balances, refill plans and holiday effects against hand-computed and brute-force results.

The invalid rows are synthetic.
"""

import random
from itertools import product

import numpy as np
import pytest

from tests.support import approx_rows, day, create_df, collect_sorted
from tillcast.models.refills import plan_refills
from tillcast.operators.standardize import MissingColumnsError
from tillcast.plans.cash import forecast_net_cash, separate_stockouts
from tillcast.plans.training import train_models
from tillcast.queries import sql
from tillcast.reports.events import event_effects
from tillcast.sources.files import read_table

CASSETTES_SCHEMA = "atm_id string, recycles boolean"


def brute_force_refill_plan(covers, capacity, opening_balance) -> list[tuple]:
    """Return the optimal (refill, load, closing balance) per day by trying every combination of refill days."""
    plans = []
    for refills in product((False, True), repeat=len(covers)):
        balance, schedule = opening_balance, []
        for day_index, cover in enumerate(covers):
            load = (
                sum(covers[day_index : (*refills, True).index(True, day_index + 1)])
                * refills[day_index]
            )
            balance = (load if refills[day_index] else balance) - cover
            if load > capacity + 1e-6 or balance < -1e-6:
                break
            schedule.append((refills[day_index], load, max(balance, 0)))
        else:
            plans.append(
                (
                    sum(refills),
                    round(sum(closing_balance for *_, closing_balance in schedule), 5),
                    refills,
                    schedule,
                )
            )
    return min(plans)[-1]


def test_refill_plans_match_brute_force_with_many_ties(spark):
    rng = random.Random(1)
    atms = [
        (
            f"{n:03d}",
            rng.choices([0, 1, 1, 2, 5], k=7),
            rng.randint(1, 9),
            rng.choice([None, -1, 2, 4, 99]),
        )
        for n in range(150)
    ]
    schema = (
        "atm_id string, covers array<double>, capacity_kwd double, balance_kwd double"
    )
    actual = collect_sorted(
        plan_refills(
            create_df(spark, schema, atms),
            [day(day_number) for day_number in range(1, 10)],
        )
    )
    expected = []
    for atm_id, weekday_covers, capacity, balance in atms:
        uncapped_covers = (weekday_covers * 2)[:9]
        covers = [min(cover, capacity) for cover in uncapped_covers]
        plan = brute_force_refill_plan(
            covers, capacity, min(max(balance or 0, 0), capacity)
        )
        expected += [
            (atm_id, day(n + 1), covers[n], uncapped_covers[n] - covers[n], *plan[n])
            for n in range(9)
        ]
    assert actual == expected


def test_event_baseline_uses_only_non_event_days_of_same_weekday(spark):
    amounts = {1: 999, 8: 10, 29: 500, 36: 60, 37: 5, 43: 30}
    schema = "atm_id string, region string, dt date, withdrawn_kwd double"
    amounts_df = create_df(
        spark,
        schema,
        [
            ("A", "North", day(day_number), amount)
            for day_number, amount in amounts.items()
        ],
    )
    events = [("North", day(36), "holiday", "Feast")] * 2 + [
        ("North", day(26), "salary", "Pay"),
        ("North", day(8)),
    ]
    calendar_df = create_df(
        spark, "region string, event_dt date, kind string, name string", events
    )
    assert collect_sorted(event_effects(amounts_df, calendar_df)) == approx_rows(
        ("North", "holiday", "Feast", 0, 1, 1, 60.0, 20.0, 3.0),
        ("North", "salary", "Pay", 3, 1, 1, 500.0, 1039 / 3, 1500 / 1039),
    )
