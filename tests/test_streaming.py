"""Tests that streaming output is independent of batch boundaries, batch order and mid-batch failures."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    day,
    create_df,
    connect_duckdb,
    collect_sorted,
)
from tillcast.queries import sql
from tillcast.sources.files import read_table
from tillcast.streaming import models


def assert_matches_reference_sql(spark, path, data_dir: str, query_name: str) -> None:
    expected = (
        connect_duckdb(data_dir).sql(sql.build_statement(query_name)).to_arrow_table()
    )
    assert_same_rows(
        read_table(spark, str(path)).select(*expected.column_names).toArrow(), expected
    )


def test_mark_late_is_exact_across_partitions(spark, tiny_tasks):
    rng = random.Random(3)
    last_train_dates = {"flood": day(9), "quiet": day(200), "silent": day(5)}
    atm_ids = rng.choices(["flood", "new", "quiet"], [20, 2, 1], k=1500)
    dates = [day(i // 25 - rng.choice([0, 0, 0, 1, 30])) for i in range(len(atm_ids))]
    sequenced_reports = [
        (atm_id, dt, 2**60 + i) for i, (atm_id, dt) in enumerate(zip(atm_ids, dates))
    ]
    reports = [
        *sequenced_reports,
        *sequenced_reports[::50],
        ("flood", day(2), None),
        ("flood", day(99), None),
    ]

    def is_late(atm_id, dt, seq) -> bool:
        if seq is None:
            return False
        seen_dates = [
            other_dt
            for other_id, other_dt, other_seq in sequenced_reports
            if other_id == atm_id and other_seq < seq
        ]
        return dt < max([last_train_dates.get(atm_id, dt), *seen_dates])

    history_df = create_df(spark, "atm_id string, dt date, seq bigint", reports)
    flagged_df = models.mark_late(
        history_df,
        create_df(spark, "atm_id string, last_train_dt date", last_train_dates.items()),
    )
    assert collect_sorted(flagged_df, *history_df.columns, "late") == [
        (*report, is_late(*report)) for report in collect_sorted(history_df)
    ]
