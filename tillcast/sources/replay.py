"""Replay an archived table in arrival order to backfill the incremental and streaming jobs.

Every row is delivered exactly once and unchanged.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillcast.session import run_concurrently
from tillcast.sources.deliveries import FILE_ID
from tillcast.sources.folders import Folder

LOADS = 3
# Small files let the consumer parallelize a load across tasks without a shuffle.
_ROWS_PER_FILE = 100_000


def _split_by_range(df: DataFrame, order_col: Column, n_loads: int) -> list[DataFrame]:
    """Split ``df`` into roughly equal loads by ``order_col``. Each is a range filter, which allows data skipping."""
    quantiles = [load_no / n_loads for load_no in range(1, n_loads + 1)]
    upper_bounds = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
    if not upper_bounds:
        return [df, *[df.limit(0)] * (n_loads - 1)]
    above_bounds = [
        F.lit(True),
        *(order_col > bound for bound in upper_bounds[:-1]),
        F.lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]


def split_into_loads(
    df: DataFrame, order_col: str, n_loads: int = LOADS
) -> list[DataFrame]:
    """Split a table into consecutive ranges of ``order_col``, which must not contain nulls."""
    return _split_by_range(df, F.col(order_col), n_loads)


def _deliver_to_mount(contents: DataFrame, inbox: str) -> None:
    """Stage each task's files next to ``inbox`` and rename them into it, so readers never see a partial file."""
    staging_dir = f"{inbox}.incoming"
    file_name = f"part-{uuid.uuid4().hex}.txt"

    def write_partition(rows: Iterator[Row]) -> None:
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        for file_id, parts in groupby(rows, lambda row: row[FILE_ID]):
            with open(temp_path, "wb") as file:
                file.writelines((part.content or b"") + b"\n" for part in parts)
            partition_dir = f"{inbox}/{FILE_ID}={file_id}"
            os.makedirs(partition_dir, exist_ok=True)
            # A retried task uses the same file name, so the file is still delivered only once.
            os.replace(temp_path, f"{partition_dir}/{file_name}")

    for path in (inbox, staging_dir):
        os.makedirs(path, exist_ok=True)
    binary_contents = contents.withColumn("content", F.col("content").cast("binary"))
    binary_contents.sortWithinPartitions(FILE_ID).foreachPartition(write_partition)


def deliver_files(archive: DataFrame, inbox: str) -> str:
    """Write each archived ``content`` to ``inbox`` as a file in a ``file_id=<n>`` partition, and return ``inbox``.

    On a mounted file system the tasks write the files directly, because Spark's writer would spawn several
    ``chmod`` processes per file and then commit the partition folders sequentially.
    """
    spark = archive.sparkSession
    contents = archive.select(FILE_ID, "content").repartition(
        spark.sparkContext.defaultParallelism, FILE_ID
    )
    scheme, _, path = Folder(spark, inbox).qualified().partition(":")
    if scheme == "file":
        _deliver_to_mount(contents, path)
    else:
        contents.write.mode("append").partitionBy(FILE_ID).text(inbox)
    return inbox


def replay_files(
    archive: DataFrame, folder: str, n_loads: int = LOADS
) -> Iterator[str]:
    """Deliver archived files to an inbox in ``folder`` one load at a time, yielding the inbox path after each."""
    for load_df in split_into_loads(archive, FILE_ID, n_loads):
        yield deliver_files(load_df, f"{folder}/inbox")


def replay_rows(
    df: DataFrame, folder: str, order_col: str | None, n_loads: int = LOADS
) -> Iterator[str]:
    """Deliver rows as Parquet files to an inbox in ``folder`` one load at a time, yielding the inbox path after each.

    Without ``order_col``, rows are replayed by their row index within the source files.
    """
    spark = df.sparkSession
    load_dfs = _split_by_range(df, F.col(order_col or "_metadata.row_index"), n_loads)
    root = Folder(spark, folder)

    def stage_load(load_no: int) -> bool:
        path = root / f"waiting/load-{load_no}"
        load_dfs[load_no].write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            path, compression="zstd"
        )
        # An empty table still delivers one empty file, so that its consumer creates its outputs.
        return load_no == 0 or not spark.read.schema(df.schema).parquet(path).isEmpty()

    for load_no, should_deliver in enumerate(
        run_concurrently(
            spark, (partial(stage_load, load_no) for load_no in range(n_loads))
        )
    ):
        if should_deliver:
            root.move(f"waiting/load-{load_no}", f"inbox/load-{load_no}")
        yield root / "inbox"
