"""Helpers shared by the tests."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources.folders import Folder
from tillcast.sources.publications import VERSIONS

TABLES = (
    "atm_feed",
    "feed_files",
    "forecast_requests",
    "atm_actuals",
    "submitted_forecasts",
    "stored_naive_params",
    "stored_ma_params",
    "stored_ses_params",
    "atm_metadata",
    "atm_region_lookup",
    "atm_cassettes",
    "cash_loads",
    "region_calendar",
)


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is Monday, 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a small DataFrame from tuples, filling omitted trailing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_amounts_df(spark: SparkSession, reports) -> DataFrame:
    """Create a typed DataFrame of daily withdrawals from (ATM ID, day number, amount) tuples."""
    rows = [(atm_id, day(day_number), amount) for atm_id, day_number, amount in reports]
    return create_df(spark, "atm_id string, dt date, withdrawn_kwd double", rows)


def make_daily_reports(atm_id: str, amounts) -> list[tuple]:
    """Build one report per day starting at day 1, for ``feed_of`` and ``create_amounts_df``."""
    return [
        (atm_id, day_number, amount)
        for day_number, amount in enumerate(amounts, start=1)
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def approx_rows(*rows: tuple) -> list:
    """Wrap each row's floats in ``pytest.approx`` for comparison with ``collect_sorted`` output."""
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def collect_by_day(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by ATM ID and date."""
    return [row[-1] for row in collect_sorted(df, "atm_id", "dt", column)]


@contextmanager
def _crash_at_commit(table: str, committed: bool, surfaces_as: type[Exception]):
    original_move = Folder.move
    injected_error = InterruptedError("stopped by the test")

    def move_with_failure(folder: Folder, name: str, new_name: str) -> None:
        should_fail = f"/{table}/staged-" in (folder / name).replace(f"/{VERSIONS}", "")
        if committed or not should_fail:
            original_move(folder, name, new_name)
        if should_fail:
            raise injected_error

    with patch.object(Folder, "move", move_with_failure), pytest.raises(
        surfaces_as, match=str(injected_error)
    ):
        yield
    # Spark retains a streaming query's exception until process exit, and its traceback would prevent DuckDB from unloading.
    injected_error.__traceback__ = None


def crash_before_commit(table: str):
    """Inject a failure after the table's files are staged but before the commit, and expect the block to raise."""
    return _crash_at_commit(table, False, InterruptedError)


def crash_after_commit(table: str, surfaces_as: type[Exception]):
    """Inject a failure immediately after the table's commit, and expect the block to raise ``surfaces_as``."""
    return _crash_at_commit(table, True, surfaces_as)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with I/O metrics for the stages run in the block.

    ``read``, ``shuffled`` and ``wrote`` count input, shuffle write and output rows. ``per_task`` is the highest
    per-stage mean of shuffle rows read per task, ``tasks`` is the highest task count of any stage, and ``bytes``
    is the total shuffle write size.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
        )
        metrics.update(bytes=stage.shuffleWriteBytes())
        n_tasks = stage.numCompleteTasks()
        metrics |= Counter(
            tasks=n_tasks, per_task=stage.shuffleReadRecords() / max(n_tasks, 1)
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _get_column_types(table: pa.Table) -> list:
    """Return column types, ignoring list element nullability because DuckDB cannot declare elements non-null."""
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sort_table(table: pa.Table, schema: pa.Schema) -> pa.Table:
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    exact_columns = [
        field.name
        for field in schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]
    return table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"types {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual, actual.schema), _sort_table(
        expected, actual.schema
    )
    for field in actual.schema:
        actual_column, expected_column = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"{field.name} has nulls in other rows"
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-8, err_msg=field.name
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_column.to_pylist(), expected_column.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{field.name} differs in {len(mismatches)} rows, first {mismatches[0]}"
