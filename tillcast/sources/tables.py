"""Incrementally loaded Parquet tables whose write cost scales with the size of the load, not of the table.

Each load contains only new or changed rows. It is written to a staging folder and then renamed into place:

    totals/load_no=7/part-*.parquet
    totals/load_no=8/part-*.parquet

The folder is therefore a standard partitioned table. Upserts are merged on read: the latest load wins for each key.
Small loads are compacted as they accumulate. As with a ``Publication``, nothing is deleted: superseded
loads move to ``_versions``. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.skew import broadcast_if_small, fits_broadcast
from tillcast.session import checkpoint_dataframe
from tillcast.sources.folders import Folder
from tillcast.sources.publications import ABOUT, new_hidden_name

LOAD = "load_no"
MAX_LOADS = 8
_RECEIPT_KEYS_PATH = "_receipts/keys"
# Up to this many distinct values are pushed down to the scan as an IN list. Beyond that, a range filter is used.
_MAX_IN_LIST_VALUES = 200
# If the loads after the first total at most this size, all their keys are joined. Otherwise only superseded keys are.
_SMALL_LOADS_BYTES = 8 * 2**20


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata stored with the latest load, which supersedes all earlier loads numbered ``first`` or higher."""

    first: int
    label: str | None
    schema: dict
    replacing_key: list[str]


def _name(load_no: int) -> str:
    return f"{LOAD}={load_no}"


def _prefilter_by_key_hash(df: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Drop most unmatched rows from both join sides, shuffling only the key hashes."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    stored_hashes, lookup_hashes = (
        side.select(key_hash.alias("_digest")) for side in (df, keys)
    )
    # Force a sort-merge join: based on file size, Spark would consider millions of hashes small enough to broadcast.
    common_hashes = checkpoint_dataframe(
        lookup_hashes.join(stored_hashes.hint("merge"), "_digest", "left_semi")
    )
    if not fits_broadcast(common_hashes):
        return [df, keys]
    return [
        side.join(F.broadcast(common_hashes), key_hash == F.col("_digest"), "left_semi")
        for side in (df, keys)
    ]


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to ``keys`` with a null-safe semi join. Parquet skips pages using the first key column."""
    leading_col = F.col(keys.columns[0])
    key = F.struct(*keys.columns)
    min_value, max_value, n_values = keys.agg(
        F.min(leading_col), F.max(leading_col), F.approx_count_distinct(leading_col)
    ).first()
    use_in_list = n_values <= _MAX_IN_LIST_VALUES
    pushdown_filter = (
        leading_col.isin(keys.agg(F.collect_set(leading_col)).first()[0])
        if use_in_list
        else leading_col.between(min_value, max_value)
    )
    df = df.filter(pushdown_filter | leading_col.isNull())
    lookup_keys = keys.select(key.alias("_wanted"))
    if fits_broadcast(lookup_keys):
        lookup_keys = F.broadcast(lookup_keys)
    else:
        df, keys = _prefilter_by_key_hash(df, keys)
        lookup_keys = keys.select(key.alias("_wanted"))
    return df.join(lookup_keys, key == F.col("_wanted"), "left_semi")


def _find_superseded_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that appear in multiple loads, with their highest load number as ``_latest``."""
    load_ranges = df.groupBy(*key).agg(
        F.min(LOAD).alias("_earliest"), F.max(LOAD).alias("_latest")
    )
    return load_ranges.filter(F.col("_earliest") < F.col("_latest")).drop("_earliest")


class Table:
    """A table whose loads are sorted by ``key``. List the column that varies least within a load first.

    Two mechanisms make writes idempotent. A write whose ``label`` matches that of the latest load is skipped,
    which covers a replayed micro-batch. In addition, ``receipts`` (the keys of the inputs a load processed) are
    committed together with its rows, so that ``unseen`` can filter those inputs out later.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = list(key)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has any committed loads."""
        return bool(self._state()[0])

    def is_at(self, label: str | None) -> bool:
        """Return whether the latest load has this label."""
        return label is not None and getattr(self._state()[1], "label", None) == label

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``, which has some or all key columns.

        Stored rows are filtered before they are shuffled, unless there are too many matching keys to broadcast.
        """
        loads, metadata = self._state()
        if not loads:
            raise FileNotFoundError(f"Nothing has been loaded at {self.path}")
        return self._read(loads, metadata, matching)

    def unseen(self, df: DataFrame, key: str, since: int | None = None) -> DataFrame:
        """Return the rows whose ``key`` has no receipt from a previous load. Receipt keys below ``since`` are ignored."""
        if (processed_keys := self._receipts(self._state()[0])) is None:
            return df
        if since is not None:
            processed_keys = processed_keys.filter(F.col(key) >= since)
        return df.join(processed_keys, key, "left_anti").select(*df.columns)

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the table with ``df`` and discard all receipts."""
        self._add(df, first=0)
        return self

    def append(
        self, df: DataFrame, label: str | None = None, receipts: DataFrame | None = None
    ) -> None:
        """Append rows without checking for duplicate keys."""
        if not self.is_at(label):
            self._add(df, label, receipts)

    def insert_new(self, df: DataFrame, label: str | None = None) -> None:
        """Insert only the rows whose key is not already in the table."""
        if not self.is_at(label):
            if self.exists():
                df = checkpoint_dataframe(df)
                existing_keys = self.read(df.select(*self._key)).select(
                    F.struct(*self._key).alias("_stored")
                )
                existing_keys = broadcast_if_small(checkpoint_dataframe(existing_keys))
                df = df.join(
                    existing_keys, F.struct(*self._key) == F.col("_stored"), "left_anti"
                )
            self._add(df, label)

    def upsert(
        self, df: DataFrame, label: str | None = None, receipts: DataFrame | None = None
    ) -> None:
        """Insert rows, replacing all stored rows with the same key. Keys must not be null."""
        if not self.is_at(label):
            self._add(df, label, receipts, self._key)

    def merge(
        self,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        receipts: DataFrame | None = None,
        unpack: Callable[[DataFrame], DataFrame] = lambda stored: stored,
    ) -> None:
        """Union ``df`` with the stored rows that share its keys, apply ``reduce_fn`` and upsert the result.

        ``unpack`` converts the stored rows to the schema of ``df``.
        """
        if not self.is_at(label):
            if self.exists():
                df = checkpoint_dataframe(df)
                stored = checkpoint_dataframe(unpack(self.read(df.select(*self._key))))
                # Range partitioning by key serves both ``reduce_fn`` and the sorted write, which saves one shuffle.
                df = df.unionByName(stored).repartitionByRange(*self._key)
            self._add(reduce_fn(df), label, receipts, self._key)

    def compact(self, since: int = 0) -> None:
        """Compact the loads numbered ``since`` or higher into one, preserving rows, label and receipts."""
        loads, metadata = self._state()
        loads = [load_no for load_no in loads if load_no >= since]
        self._add(
            self._read(loads, metadata),
            metadata.label,
            self._receipts(loads),
            metadata.replacing_key,
            first=since,
        )

    def _state(self) -> tuple[list[int], _TableMetadata | None]:
        """Return the active load numbers and table metadata, archiving any loads superseded by the latest one."""
        names = (
            self._folder.names() if self._folder.has_match(f"{LOAD}=*/{ABOUT}") else []
        )
        loads = sorted(
            int(name.removeprefix(f"{LOAD}="))
            for name in names
            if name.startswith(f"{LOAD}=")
        )
        if not loads:
            return [], None
        metadata = _TableMetadata(
            **json.loads(self._folder.read_text(f"{_name(loads[-1])}/{ABOUT}"))
        )
        while len(loads) > 1 and loads[-2] >= metadata.first:
            self._folder.move(_name(loads.pop(-2)), new_hidden_name("earlier"))
        return loads, metadata

    def _read(
        self,
        loads: Sequence[int],
        metadata: _TableMetadata,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        key = metadata.replacing_key
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(self._folder / _name(load_no) for load_no in loads))
        if matching is not None:
            df = _filter_by_keys(df, matching)
        if not key or len(loads) == 1:
            return df.drop(LOAD)
        if matching is not None:
            df = df.withColumn("_latest", F.max(LOAD).over(Window.partitionBy(*key)))
        elif (
            sum(self._folder.size(_name(load_no)) for load_no in loads[1:])
            > _SMALL_LOADS_BYTES
        ):
            df = df.join(
                broadcast_if_small(
                    checkpoint_dataframe(_find_superseded_keys(df, key))
                ),
                key,
                "left",
            )
        else:
            latest_by_key = (
                df.filter(F.col(LOAD) > loads[0])
                .groupBy(*key)
                .agg(F.max(LOAD).alias("_latest"))
            )
            df = df.join(latest_by_key, key, "left")
        return df.filter(F.col(LOAD) == F.coalesce("_latest", LOAD)).select(
            *schema.names
        )

    def _receipts(self, loads: Sequence[int]) -> DataFrame | None:
        names = filter(
            self._folder.exists,
            (f"{_name(load_no)}/{_RECEIPT_KEYS_PATH}" for load_no in loads),
        )
        paths = [self._folder / name for name in names]
        return self._spark.read.parquet(*paths) if paths else None

    def _add(
        self,
        df: DataFrame,
        label: str | None = None,
        receipts: DataFrame | None = None,
        upsert_key: Sequence[str] = (),
        first: int | None = None,
    ) -> None:
        loads, prev_metadata = self._state()
        if (
            prev_metadata
            and first != 0
            and prev_metadata.replacing_key
            and set(prev_metadata.replacing_key) != set(upsert_key)
        ):
            raise ValueError(
                f"Loads of {self.path} replace rows by {prev_metadata.replacing_key}, not {list(upsert_key)}"
            )
        load_no = max(loads, default=0) + 1
        staging_dir = new_hidden_name("staged")
        sort_cols = self._key or upsert_key
        (df.orderBy(*sort_cols) if sort_cols else df).write.parquet(
            self._folder / staging_dir
        )
        if receipts is not None:
            receipts.write.parquet(self._folder / f"{staging_dir}/{_RECEIPT_KEYS_PATH}")
        metadata = _TableMetadata(
            load_no if first is None else first,
            label,
            df.schema.jsonValue(),
            list(upsert_key),
        )
        self._folder.write_text(f"{staging_dir}/{ABOUT}", json.dumps(asdict(metadata)))
        self._folder.move(staging_dir, _name(load_no))
        self._gather_small_loads()

    def _gather_small_loads(self) -> None:
        """Compact the latest loads, stopping at one that is much larger than all later loads combined.

        This limits write amplification: a row is rewritten only a few times as the table grows by orders of magnitude.
        """
        loads = self._state()[0]
        if len(loads) > MAX_LOADS:
            sizes = [self._folder.size(_name(load_no)) for load_no in loads]
            start = len(loads) - 2
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self.compact(since=loads[start])
