"""Publish full-refresh results at a path that any tool can read.

Spark's overwrite mode deletes the old output before it writes the new one, so a failed job leaves no output.
Here a result is written to a staging folder and renamed into place once it is complete:

    out/panel/part-*.csv                 the current result, a standard Spark output folder
    out/_versions/panel/staged-<id>/     an in-progress or failed write
    out/_versions/panel/earlier-<id>/    a previous version

Nothing is ever deleted. While no job is writing, a retention policy may remove staged and previous versions.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources.folders import Folder

ABOUT, VERSIONS = "_about.json", "_versions"

# Standard CSV that preserves text exactly: doubled quotes, no backslash escapes, no trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "multiLine": True, "lineSep": "\n", "enforceSchema": False},
}


def new_hidden_name(prefix: str) -> str:
    """Generate a unique relative path under ``_versions``, which readers ignore."""
    return f"{VERSIONS}/{prefix}-{uuid.uuid4().hex[:12]}"


class Publication:
    """A published CSV or Parquet result. Supports only one writer at a time.

    A write whose ``label`` matches that of the current result is skipped, which makes reruns idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"Unknown file format {file_format!r}; choose from {sorted(_FORMAT_OPTIONS)}"
            )
        self._spark = spark
        self._file_format = file_format
        parent, _, self._name = Folder(spark, path).qualified().rpartition("/")
        self._parent = Folder(spark, parent)
        # Location of a fully written result that is waiting to be swapped in.
        self._next = f"{VERSIONS}/{self._name}/next"
        self.path = self._parent / self._name

    def exists(self) -> bool:
        """Return whether a result has been published."""
        return self._about() is not None

    def is_at(self, label: str | None) -> bool:
        """Return whether the current result has this label."""
        return label is not None and (self._about() or {}).get("label") == label

    def read(self) -> DataFrame:
        """Read the current result using the schema it was written with."""
        if (metadata := self._about()) is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        schema = StructType.fromJson(metadata["schema"])
        file_format = metadata["file_format"]
        return self._spark.read.load(
            self.path, file_format, schema, **_FORMAT_OPTIONS[file_format]
        )

    def replace(self, df: DataFrame, label: str | None = None) -> "Publication":
        """Publish ``df``, preserving row order across part files. Raises if the path contains unmanaged files."""
        if self.is_at(label):
            return self
        if (
            not self.exists()
            and self._parent.exists(self._name)
            and self._parent.names(self._name)
        ):
            raise FileExistsError(
                f"{self.path} holds files that are no earlier result; choose another output path"
            )
        staging_dir = new_hidden_name(f"{self._name}/staged")
        df.write.save(
            self._parent / staging_dir,
            self._file_format,
            **_FORMAT_OPTIONS[self._file_format],
        )
        metadata = {
            "label": label,
            "file_format": self._file_format,
            "schema": df.schema.jsonValue(),
        }
        self._parent.write_text(f"{staging_dir}/{ABOUT}", json.dumps(metadata))
        self._parent.move(staging_dir, self._next)
        self._finish_swap()
        return self

    def _finish_swap(self) -> None:
        """Complete any pending swap. A swap takes two renames, so the next reader or writer resumes an interrupted one."""
        if self._parent.exists(self._next):
            if self._parent.exists(self._name):
                self._parent.move(self._name, new_hidden_name(f"{self._name}/earlier"))
            self._parent.move(self._next, self._name)

    def _about(self) -> dict | None:
        self._finish_swap()
        metadata_file = f"{self._name}/{ABOUT}"
        return (
            json.loads(self._parent.read_text(metadata_file))
            if self._parent.exists(metadata_file)
            else None
        )
