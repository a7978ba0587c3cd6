"""Shared numeric expressions for nulls, negative values, rounding and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance within which two computed values count as a tie.
TIE_TOLERANCE = 1e-9
# Monetary differences below this are floating-point noise.
MONEY_TOLERANCE = 1e-6
# Amounts have three decimal places. Rounding sums to this scale keeps summation order from affecting ties.
MONEY_DECIMALS = 3

_MAX_COUNT = float(2**63 - 1024)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, and normalize -0 to 0."""
    # Modulo infinity preserves finite numbers and yields NaN otherwise, while evaluating the value only once.
    return F.nanvl(value % float("inf"), F.lit(None)) + 0.0


def floor_at_zero(value: Column | str) -> Column:
    """Clamp negative values to 0, preserving nulls."""
    value = _to_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def non_negative_or_zero(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0.0))


def round_count(value: Column, tolerance: float = 0.0) -> Column:
    """Round a non-negative count half to even.

    To absorb floating-point error, values within ``tolerance`` of a multiple of 0.5 are snapped to it first.
    Counts that would overflow are capped at 2^63 - 1024, the largest double that fits in a ``bigint``.
    """
    if tolerance:
        nearest_half = F.rint(value * 2) / 2
        value = F.when(
            F.abs(value - nearest_half) <= tolerance, nearest_half
        ).otherwise(value)
    return F.least(F.rint(value), F.lit(_MAX_COUNT)).cast("bigint")


def zero_below(value: Column, threshold: float) -> Column:
    """Set values below ``threshold`` to 0 to suppress floating-point noise, preserving nulls."""
    return F.when(value < threshold, 0.0).otherwise(value)


def root_mean_square(error: Column) -> Column:
    """Aggregate function: return the root mean square of the non-null errors, or null if there are none."""
    return F.sqrt(F.avg(error * error))


def mean_absolute_error(error: Column) -> Column:
    """Aggregate function: return the mean absolute value of the non-null errors, or null if there are none."""
    return F.avg(F.abs(error))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
