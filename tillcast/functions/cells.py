"""Strict parsers for raw string columns. Invalid values become null instead of raising.

Spark's casts are too lenient for this feed (they parse ``1d`` as a number and ``45123`` as a year),
so a regex guards every cast. Parsing dominates scan time and regexes are slow, so common formats
take a fast path of a few comparisons first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null

WHITESPACE = " \t\r\n"
BYTE_ORDER_MARK = "\ufeff"

# Null markers written by spreadsheets and CSV tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Flag values that mark a report as a resent duplicate (case-insensitive).
DUP_FLAG_TRUE_VALUES = ("1", "true", "yes", "y")

# Supported year range. It spans about 213,000 days, which bounds the size of anything with
# one entry per day, such as an ATM's daily series or a list of distinct dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# Quantifiers are possessive so that a multi-kilobyte error dump is rejected in linear time.
_START, _END = r"^[ \t\r\n]*+", r"[ \t\r\n]*+\z"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_CELL_PATTERN = f"{_START}{_DATE_PATTERN}(?:[ T]|{_END})"
_TIMESTAMP_CELL_PATTERN = f"{_START}{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?{_END}"
_NUMBER_CELL_PATTERN = (
    f"{_START}[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+{_END}"
)
_DUP_FLAG_PATTERN = f"(?i){_START}(?:{'|'.join(DUP_FLAG_TRUE_VALUES)}){_END}"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that it can contain dots or spaces."""
    return f"`{name.replace('`', '``')}`"


def _ends_in_digit(col_sql: str) -> str:
    return f"contains('0123456789', substr({col_sql}, -1))"


def _matches_date_pattern(col_sql: str, pattern: str) -> str:
    year = rf"left(trim(LEADING ' \t\r\n' FROM {col_sql}), 4)"
    return f"{col_sql} RLIKE r'{pattern}' AND {year} BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"


def null_if_missing(name: str) -> Column:
    """Return the string unchanged, or null if it is one of ``MISSING_TOKENS``."""
    col_sql = f"string({quote_identifier(name)})"
    return F.expr(f"CASE WHEN {col_sql} NOT IN {MISSING_TOKENS} THEN {col_sql} END")


def parse_day(name: str) -> Column:
    """Parse ``yyyy-mm-dd`` as a date, ignoring anything after a following space or ``T``."""
    col_sql = quote_identifier(name)
    fast_path = f"""
        {col_sql} > '{FIRST_YEAR}' AND {col_sql} < '{LAST_YEAR + 1}' AND octet_length({col_sql}) = 10
        AND substr({col_sql}, 5, 1) = '-' AND substr({col_sql}, 8, 1) = '-' AND {_ends_in_digit(col_sql)}
    """
    return F.expr(
        f"CASE WHEN {fast_path} OR {_matches_date_pattern(col_sql, _DATE_CELL_PATTERN)} THEN try_cast({col_sql} AS DATE) END"
    )


def parse_time(name: str) -> Column:
    """Parse ``yyyy-mm-dd`` with an optional ``hh:mm:ss`` as a timestamp without time zone."""
    col_sql = quote_identifier(name)
    return F.expr(
        f"CASE WHEN {_matches_date_pattern(col_sql, _TIMESTAMP_CELL_PATTERN)} THEN try_cast({col_sql} AS TIMESTAMP_NTZ) END"
    )


def parse_number(name: str) -> Column:
    """Parse a finite number in decimal or scientific notation as a double."""
    col_sql = quote_identifier(name)
    # For values that start and end with a digit, hexadecimal is the only format the cast accepts but the regex rejects.
    fast_path = f"""
        {col_sql} >= '0' AND {col_sql} < ':' AND {_ends_in_digit(col_sql)}
        AND NOT startswith({col_sql}, '0x') AND NOT startswith({col_sql}, '0X')
    """
    return finite_or_null(
        F.expr(
            f"CASE WHEN {fast_path} OR {col_sql} RLIKE r'{_NUMBER_CELL_PATTERN}' THEN try_cast({col_sql} AS DOUBLE) END"
        )
    )


def is_flagged(name: str) -> Column:
    """Return whether the value flags its report as a resent duplicate. Never null."""
    col_sql = f"string({quote_identifier(name)})"
    return F.expr(
        f"{col_sql} IS NOT NULL AND {col_sql} <> '0' AND {col_sql} RLIKE r'{_DUP_FLAG_PATTERN}'"
    )
