"""Column profiles showing how the cleaning job parses each delivered file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.cells import MISSING_TOKENS, parse_number
from tillcast.functions.csv_text import split_fields, unquote
from tillcast.operators.standardize import usable_reports
from tillcast.sources.deliveries import FILE_ID


def _parse_cell(field: Column) -> Column:
    return F.when(~unquote(field).isin(*MISSING_TOKENS), unquote(field))


def column_profiles(records: DataFrame, n_samples: int = 5) -> DataFrame:
    """Profile the output of ``file_records``, returning one row per file and header field.

    ``read_as`` is the column that the field maps to, or null if it is ignored. Counts cover all records
    that are not overlong, and ``sample_values`` comes from the file's first usable reports.
    """
    rows = records.filter(F.col("record_no").isNotNull() & ~F.col("overlong"))
    rows = rows.withColumn("fields", split_fields(F.col("text")))
    counts = (
        rows.select(FILE_ID, F.posexplode("fields").alias("place", "field"))
        .withColumn("cell", _parse_cell(F.col("field")))
        .groupBy(FILE_ID, "place")
        .agg(
            F.count("*").alias("n"),
            F.count("cell").alias("values"),
            F.count(parse_number("cell")).alias("numbers"),
        )
    )
    samples = (
        usable_reports(rows.filter(F.col("fault").isNull()))
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(FILE_ID).orderBy("record_no")),
        )
        .filter(F.col("rank") <= n_samples)
        .groupBy(FILE_ID)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "fields"))).alias("samples"))
    )
    # Every record has a first field, so the maximum count across field positions is the record count.
    n_records = F.max("n").over(Window.partitionBy(FILE_ID))
    n_values = F.zeroifnull("values")
    sample_values = F.transform(
        "samples", lambda sample: _parse_cell(F.get(sample.fields, F.col("place")))
    )
    return (
        records.select(FILE_ID, F.posexplode("header").alias("place", "field"))
        .join(counts, [FILE_ID, "place"], "left")
        .join(samples, FILE_ID, "left")
        .select(
            FILE_ID,
            (F.col("place") + 1).alias("column_no"),
            "field.*",
            (F.zeroifnull(n_records) - n_values).alias("n_missing"),
            n_values.alias("n_values"),
            F.zeroifnull("numbers").alias("n_numbers"),
            F.coalesce(sample_values, F.array()).alias("sample_values"),
        )
    )
