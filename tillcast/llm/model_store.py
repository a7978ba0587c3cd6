"""Save and load trained models so that every batch of a corpus is scored with the same models.

Each model is a small Parquet table on any Spark-accessible storage and is replaced atomically.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillcast.llm.byte_network import ByteNetwork
from tillcast.sources.publications import Publication

_NETWORK_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "shape": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float32()),
    }
)
_DICTIONARIES_SCHEMA = pa.schema(
    {"rank": pa.int32(), "lang": pa.string(), "content": pa.binary()}
)


def _save(spark: SparkSession, rows: list[tuple], schema: pa.Schema, path: str) -> None:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    Publication(spark, path).replace(spark.createDataFrame(table))


def save_network(spark: SparkSession, network: ByteNetwork, path: str) -> None:
    """Replace the quality classifier at ``path``, with one row for each array of weights."""
    _save(
        spark,
        [
            (name, array.shape, array.ravel())
            for name, array in network._asdict().items()
        ],
        _NETWORK_SCHEMA,
        path,
    )


def load_network(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a network written by ``save_network``. It reproduces the original's scores exactly."""
    rows = (
        Publication(spark, path)
        .read()
        .select(*_NETWORK_SCHEMA.names)
        .toArrow()
        .to_pylist()
    )
    return ByteNetwork(
        **{
            row["layer"]: np.array(row["weights"], np.float32).reshape(row["shape"])
            for row in rows
        }
    )


def save_dictionaries(
    spark: SparkSession, dictionaries: Mapping[str, bytes], path: str
) -> None:
    """Overwrite the language dictionaries at ``path``. ``dictionaries`` may be empty."""
    _save(
        spark,
        [(rank, *entry) for rank, entry in enumerate(dictionaries.items())],
        _DICTIONARIES_SCHEMA,
        path,
    )


def load_dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    """Load dictionaries written by ``save_dictionaries``, preserving their order because it breaks ties."""
    rows = (
        Publication(spark, path)
        .read()
        .select(*_DICTIONARIES_SCHEMA.names)
        .toArrow()
        .sort_by("rank")
    )
    return dict(zip(rows["lang"].to_pylist(), rows["content"].to_pylist()))
