"""Calendar expressions and per-ATM window specs ordered by date.

The windows process all of an ATM's rows in one task. Use them only on tables at daily grain,
where the date range bounds the partition size regardless of how many reports the ATM sent.
"""

from collections.abc import Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.columns import DAY, ATM_ID

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Friday and Saturday, counting Monday as 0.
DEFAULT_WEEKEND = (4, 5)


def is_weekend(
    day: Column | str, weekend_days: Iterable[int] = DEFAULT_WEEKEND
) -> Column:
    """Return 1 on weekend days, else 0. Day numbers outside 0 to 6 are ignored; if none remain, use the default."""
    valid_days = sorted(set(weekend_days).intersection(range(7)))
    return F.weekday(day).isin(*(valid_days or DEFAULT_WEEKEND)).cast("int")


def month_start(day: Column | str = DAY) -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return F.trunc(day, "month").alias("month_start")


def atm_date_window() -> WindowSpec:
    """Return a window partitioned by ATM and ordered by date."""
    return Window.partitionBy(ATM_ID).orderBy(DAY)


def atm_cumulative_window() -> WindowSpec:
    """Return a window over an ATM's rows up to and including the current row."""
    return atm_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def atm_unbounded_window() -> WindowSpec:
    """Return a window over all of an ATM's rows. It shares its sort with the other windows in this module."""
    return atm_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def count_preceding(value: Column | str, window: WindowSpec, num_rows: int) -> Column:
    """Count the non-null values in the ``num_rows`` rows before the current row.

    Spark recomputes a sliding frame for every row, so this subtracts two running counts instead.
    Do not compute sums this way: one huge value would destroy the precision of all later results.
    """
    through_previous, before_frame = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, -1 - num_rows)
    )
    return F.count(value).over(through_previous) - F.count(value).over(before_frame)


def atm_date_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-ATM window from ``start`` to ``end`` days relative to the current row, regardless of date gaps."""
    return Window.partitionBy(ATM_ID).orderBy(F.unix_date(DAY)).rangeBetween(start, end)
