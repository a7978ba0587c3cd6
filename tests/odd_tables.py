"""Synthetic, deliberately corrupted data for a small ATM fleet, covering the edge cases the jobs must handle."""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.columns import MEASURE_ALIASES, MEASURES

NAN, INF = float("nan"), float("inf")
LAST_DAY = date(2025, 6, 30)

REGULAR_ATM_IDS = ["A", "B", "C", "D"]
EDGE_CASE_ATM_IDS = [
    "a",
    "A ",
    " ",
    "\u00e9",
    "e\u0301",
    'q"uo,te',
    "l\nf",
    "cr\r\nlf",
    "b\\",
    "#1",
    "\ufeffA",
    "\uffee",
    "😀",
]
ATM_IDS = [
    *REGULAR_ATM_IDS,
    *EDGE_CASE_ATM_IDS,
    "POOL",
    "FLAT",
    "BLANK",
    "ONE",
    "RESENT",
    "OLD",
]
REGIONS = ["North", "north", "North ", "South, Outer", "unknown", "زرفانة"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NA",
    "nan",
    "-7.5",
    "-0",
    "1d",
    "0x1p3",
    "1e999",
    "Infinity",
    "１２",
    "1,5",
    " 12.5\t",
    "+.5e1",
    "9" * 2000,
]
INVALID_DATES = [
    None,
    "",
    "N/A",
    "2025-02-30",
    "2025-6-1",
    "2025-06-1T",
    "45123",
    "9999-12-31",
    "1677-12-31",
    "2025-06-01x",
]
DUP_FLAG_VALUES = ["1", " TRUE ", "Y\t", "yes", "1.0", "no", "", "NA", None]

_ARROW_TYPE_NAMES = {
    "bigint": "int64",
    "int": "int32",
    "date": "date32",
    "boolean": "bool",
}


def _maybe_corrupt(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _key(rng: random.Random, atm_id: str, day: date) -> list:
    date_str = _maybe_corrupt(
        rng, 0.1, [f" {day} ", f"{day}T09:30:00", f"{day} whenever"], str(day)
    )
    return [
        _maybe_corrupt(rng, 0.02, INVALID_DATES, date_str),
        _maybe_corrupt(rng, 0.02, [None, "", "null"], atm_id),
    ]


def _make_numeric_cells(rng: random.Random, *values: float) -> list:
    return [
        _maybe_corrupt(rng, 0.06, EDGE_CASE_NUMBERS, f"{value:.2f}") for value in values
    ]


def _make_random_report(
    rng: random.Random, atm_id: str, day: date, base_amount: float
) -> list:
    amount = (
        base_amount
        * (1.5 if day.weekday() > 3 else 1)
        * rng.uniform(0.8, 1.2)
        * _maybe_corrupt(rng, 0.03, [5, 40], 1)
    )
    reported_dt = day + timedelta(days=_maybe_corrupt(rng, 0.2, [-1, 0, 3, 20, 70], 1))
    return [
        *_key(rng, atm_id, day),
        _maybe_corrupt(rng, 0.2, [*REGIONS, None, "NA", None], "North"),
        *_make_numeric_cells(rng, amount, amount // 30, amount / 4, amount // 200),
        _maybe_corrupt(
            rng,
            0.1,
            [
                None,
                "soon",
                f"{reported_dt} 24:00:00",
                f"{reported_dt}T01:02",
                str(reported_dt),
            ],
            f"{reported_dt} 06:00:00",
        ),
        _maybe_corrupt(rng, 0.1, DUP_FLAG_VALUES, "0"),
    ]


def _make_simple_report(
    atm_id: str, day: date, amount: str | None, dup_flag: str = "0"
) -> list:
    return [str(day), atm_id, None, amount, amount, amount, amount, None, dup_flag]


def _date_range(n_days: int, end_date: date = LAST_DAY) -> list[date]:
    return [end_date - timedelta(days=offset) for offset in reversed(range(n_days))]


def _simulate_delivery(rng: random.Random, rows: list[list]) -> list[list]:
    """Simulate duplicate and late-arriving rows, then assign sequence numbers starting below zero."""
    rows = rows + rng.sample(rows, len(rows) // 12)
    arrival_order = sorted(
        range(len(rows)),
        key=lambda index: index + _maybe_corrupt(rng, 0.15, [30, 900], 0),
    )
    return [[3 * seq - 50, *rows[index]] for seq, index in enumerate(arrival_order)]


def _generate_feed(rng: random.Random) -> list[list]:
    rows = [
        _make_simple_report("OLD", day, "4") for day in _date_range(5, date(1970, 1, 2))
    ]
    for day in _date_range(210):
        days_ago = (LAST_DAY - day).days
        active = {
            "A": True,
            "B": days_ago > 40,
            "C": days_ago < 100 and not 50 < days_ago < 70,
            "D": days_ago < 30,
        }
        for atm_id in (
            candidate
            for candidate in REGULAR_ATM_IDS
            if active[candidate] and rng.random() < 0.93
        ):
            rows.append(
                _make_random_report(rng, atm_id, day, 900 if days_ago < 60 else 300)
            )
        rows += [
            _make_random_report(rng, "POOL", day, 100)
            for _ in range(150 if days_ago == 3 else 8 * (days_ago < 35))
        ]
        rows += [
            _make_random_report(rng, atm_id, day, 50)
            for atm_id in EDGE_CASE_ATM_IDS
            if days_ago < 20 and rng.random() < 0.2
        ]
        if days_ago < 45:
            rows += [
                _make_simple_report("FLAT", day, "32.5"),
                _make_simple_report("BLANK", day, None),
            ]
    return _simulate_delivery(
        rng, [*rows, _make_simple_report("RESENT", LAST_DAY, "9", "1")]
    ) + [[2**62, *_make_simple_report("ONE", LAST_DAY, "2.5")]]


def _to_csv(header: list[str], records: list[list], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def _generate_feed_files(rng: random.Random) -> list[list]:
    def generate_records() -> list[list]:
        days = _date_range(12, date(2025, 7, 6))
        return [
            _make_random_report(rng, rng.choice(ATM_IDS), rng.choice(days), 200)
            for _ in range(40)
        ]

    alias_header, canonical_header = (
        ["dt", "atm_id", "region", *names, "reported_dt", "dup_flag"]
        for names in (MEASURE_ALIASES, MEASURES)
    )
    duplicate_csv = _to_csv(alias_header, generate_records())
    contents = [
        duplicate_csv,
        duplicate_csv,
        "\ufeff"
        + _to_csv(
            [f" {name.upper()}\t" for name in alias_header],
            generate_records(),
            lineterminator="\r\n",
        ),
        "\ufeff"
        + _to_csv(canonical_header, generate_records(), quoting=csv.QUOTE_ALL).rstrip(
            "\n"
        ),
        _to_csv(
            [*reversed(canonical_header), "Region"],
            [[*reversed(record), "second"] for record in generate_records()],
        ),
        _to_csv(
            ["withdrawn_kwd", *alias_header],
            [["1", *record] for record in generate_records()],
        ),
        _to_csv(
            alias_header,
            [
                (record + ["", ""])[: rng.randint(1, 11)]
                for record in generate_records()
            ],
        ),
        _to_csv(["day", *alias_header[1:]], generate_records()),
        '\n\r\natm_id,dt,note\n\nA,2025-07-01,"say ""hi"",\n\nthen, go"\n \n""\n,,\n,,,\n"B",2025-07-02,c:\\\n',
        "dt;atm_id\n2025-07-01;A\n",
        "dt,atm_id\n",
        "\ufeff",
        "",
        None,
    ]
    return [
        [10 * index - 20, "same name.csv", content]
        for index, content in enumerate(contents)
    ]


def _generate_july_rows(
    rng: random.Random, atm_ids: list[str], n_days: int, *scales: float
) -> list[list]:
    keys = [
        (atm_id, day)
        for day in _date_range(n_days, date(2025, 7, n_days))
        for atm_id in [*atm_ids, *["POOL"] * 5]
    ]
    return [
        [
            *_key(rng, *key),
            *_make_numeric_cells(
                rng, *(rng.randint(0, 40) * scale for scale in scales)
            ),
        ]
        for key in keys
        if rng.random() < 0.85
    ]


def _make_cash_load(rng: random.Random) -> list:
    day = _maybe_corrupt(
        rng,
        0.03,
        [None, date(2026, 6, 1), date(1500, 1, 1)],
        rng.choice(_date_range(100)),
    )
    amount = _maybe_corrupt(
        rng, 0.15, [None, NAN, INF, -5.0, 0.0], rng.choice([75.0, 4000.0])
    )
    return [
        rng.choice([*ATM_IDS, *REGULAR_ATM_IDS * 4, "NEW", "NA", None]),
        day,
        amount,
    ]


def _make_event(rng: random.Random) -> list:
    cells = map(
        rng.choice, (["North", *REGIONS], _date_range(230), ["holiday", "salary"], "XY")
    )
    return [_maybe_corrupt(rng, 0.05, [None], cell) for cell in cells]
