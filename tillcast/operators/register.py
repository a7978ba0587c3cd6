"""Look up machine location attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import ATM_ID, REGION, UNKNOWN


def with_attributes(df: DataFrame, register: DataFrame, *attributes: str) -> DataFrame:
    """Left-join attributes from a table with one row per machine, filling null or unmatched values with ``unknown``.

    Aggregate ``df`` to machine or daily grain first, so that no machine is a hot key.
    """
    return df.join(register.select(ATM_ID, *attributes), ATM_ID, "left").fillna(
        UNKNOWN, subset=list(attributes)
    )


def majority_region(lookup: DataFrame) -> DataFrame:
    """Return each machine's most frequent region in a manually maintained lookup. Ties go to the first by code point."""
    region_counts = (
        lookup.dropna(subset=[ATM_ID, REGION]).groupBy(ATM_ID, REGION).count()
    )
    return region_counts.groupBy(ATM_ID).agg(
        F.min_by(REGION, F.struct(-F.col("count"), REGION)).alias(REGION)
    )
