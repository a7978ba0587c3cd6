import os

import pytest
from pyspark.sql import SparkSession
from tillcast.session import build_session, setting


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with midnight DST transitions to verify that dates are never converted via local time.
        "spark.sql.session.timeZone": "America/Havana",
        "spark.driver.memory": "3g",
        # Above this limit Spark evicts skipped stages first, regardless of age, and ``rows_moved`` needs every stage.
        "spark.ui.retainedStages": "1000000",
        # The tests run thousands of tiny plans, too short-lived to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the path to a dataset with enough machines to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def tiny_tasks(spark):
    """Split small inputs across many tasks and Arrow batches to simulate a high-volume machine."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 70),
    ):
        yield
