"""Logging helpers for jobs. Only single rows and short previews are collected to the driver."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillcast.operators.ordering import preview

log = logging.getLogger("tillcast")


def log_values(title: str, values: dict) -> None:
    """Log key-value pairs on one line."""
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in values.items())
    )


def log_metrics(title: str, metrics_df: DataFrame) -> dict:
    """Log a single-row aggregate and return it as a dict keyed by column name."""
    metrics = metrics_df.first().asDict()
    log_values(title, metrics)
    return metrics


def _log_lines(title: str, lines: Sequence[Sequence]) -> None:
    log.info("%s\n%s", title, "\n".join(", ".join(map(str, line)) for line in lines))


def log_rows(title: str, df: DataFrame, n: int = 5) -> None:
    """Log a header and the first ``n`` rows."""
    _log_lines(title, [df.columns, *df.take(n)])


def log_table(title: str, df: DataFrame, n: int = 5) -> None:
    """Log an output table's row count and its first ``n`` rows by machine and day, using a single scan."""
    observation = Observation()
    preview_rows = preview(
        df.observe(observation, F.count("*").alias("n_rows")), n
    ).take(n)
    _log_lines(
        f"{title}: {observation.get['n_rows'] if preview_rows else 0} rows",
        [df.columns, *preview_rows],
    )
