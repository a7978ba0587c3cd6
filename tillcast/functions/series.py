"""Collect an ATM's daily rows into one array, for steps that need the full time series."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import DAY


def collect_in_date_order(*columns: str) -> Column:
    """Aggregate function: collect ``dt`` and the given columns into an array of structs, oldest first.

    Use only on tables with one row per ATM and day, where the date range bounds the array size.
    """
    return F.sort_array(F.collect_list(F.struct(DAY, *columns)))
