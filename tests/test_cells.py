"""Tests for parsing raw text cells. The malformed values are synthetic."""

import math
import re
from datetime import date, datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import create_df
from tillcast.functions.cells import (
    MISSING_TOKENS,
    is_flagged,
    null_if_missing,
    parse_day,
    parse_number,
    parse_time,
)

CELL_STRATEGY = (
    st.text("0123456789+-.eET \t\n\x00", max_size=14)
    | st.dates().map(str)
    | st.floats().map(str)
)


def read(spark, parser, cells) -> dict:
    table = (
        create_df(spark, "`a.cell` string", [(cell,) for cell in cells])
        .select("*", parser("a.cell"))
        .toArrow()
    )
    return dict(zip(*(column.to_pylist() for column in table.columns)))


def reference_parse_number(cell: str) -> float | None:
    text = cell.strip(" \t\r\n")
    match = re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if match and math.isfinite(float(text)) else None


def reference_parse_date(cell: str) -> date | None:
    match = re.fullmatch(
        r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?", cell.strip(" \t\r\n"), re.DOTALL
    )
    try:
        return (
            date.fromisoformat(match[1])
            if match and "1678" <= match[1] < "2262"
            else None
        )
    except ValueError:
        return None


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "12.5": 12.5,
        " +12.50\t": 12.5,
        "-3": -3.0,
        "5.": 5.0,
        ".5": 0.5,
        "1.5E+02": 150.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        "n/a",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "1d",
        "0x1p3",
        "1,000",
        "１２",
        "\x0b1",
    ]
    invalid.append("1" * 50_000 + "x")
    assert read(spark, parse_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_number_normalizes_negative_zero(spark):
    assert math.copysign(1, read(spark, parse_number, ["-0.0"])["-0.0"]) == 1


def test_parse_number_fast_path_matches_reference(spark):
    cells = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("01.e-xpd ", repeat=length)
    ]
    assert read(spark, parse_number, cells) == {
        cell: reference_parse_number(cell) for cell in cells
    }


def test_parse_day_fast_path_matches_reference(spark):
    cells = ["2024" + "".join(chars) for chars in product("01- T\t", repeat=6)]
    assert read(spark, parse_day, cells) == {
        cell: reference_parse_date(cell) for cell in cells
    }


def test_parse_day_accepts_only_iso_dates_in_range(spark):
    same_day = [
        "2024-02-29",
        " 2024-02-29\r\n",
        "2024-02-29T",
        "2024-02-29 25:61",
        "2024-02-29 a\nb",
    ]
    boundaries = {"1678-01-01": date(1678, 1, 1), "2261-12-31": date(2261, 12, 31)}
    invalid = [
        None,
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\tx",
        "1677-12-31",
        " 2262-01-01",
        "45123",
        "٢٠٢٤-٠٥-٠١",
    ]
    expected = (
        dict.fromkeys(same_day, date(2024, 2, 29)) | boundaries | dict.fromkeys(invalid)
    )
    assert read(spark, parse_day, expected) == expected


def test_parse_time_accepts_only_supported_formats(spark):
    expected = {
        "2024-03-10": datetime(2024, 3, 10),
        " 2024-03-10T00:30:00 ": datetime(2024, 3, 10, 0, 30),
        "2024-03-10 23:59:59": datetime(2024, 3, 10, 23, 59, 59),
        **dict.fromkeys(
            [
                "2024-03-10 24:00:00",
                "2024-03-10 10:00",
                "2024-03-10 10:00:00Z",
                "2024-03-10 10:00:00.5",
            ]
        ),
    }
    assert read(spark, parse_time, expected) == expected


def test_is_flagged_recognizes_truthy_tokens(spark):
    expected = dict.fromkeys(["1", " True ", "YES", "y\t"], True) | dict.fromkeys(
        ["0", "1.0", "no", "", None], False
    )
    assert read(spark, is_flagged, expected) == expected


def test_null_if_missing_requires_exact_token_match(spark):
    expected = dict.fromkeys(MISSING_TOKENS) | {
        text: text for text in ["na", " NA", "Null", " "]
    }
    assert read(spark, null_if_missing, expected) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(CELL_STRATEGY, min_size=50))
def test_parsers_match_reference_on_arbitrary_text(spark, cells):
    assert read(spark, parse_number, cells) == {
        cell: reference_parse_number(cell) for cell in cells
    }
    assert read(spark, parse_day, cells) == {
        cell: reference_parse_date(cell) for cell in cells
    }
