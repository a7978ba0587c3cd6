"""File system helpers that work on any storage Spark is configured for."""

import re
from collections.abc import Iterable
from contextlib import closing

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Maximum number of Parquet footers sampled to estimate rows per byte, regardless of the file count.
_MAX_SAMPLED_FOOTERS = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally. Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A path on local disk, HDFS or an object store. Names passed to the methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str = ""):
        return self._path_type(self / name)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the path, or ``name`` under it, exists."""
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._fs.getFileStatus(self._at()).isFile()

    def names(self, name: str = "") -> list[str]:
        """List the entry names of a folder in sorted order."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def files(self) -> pa.Table:
        """Recursively list every file at or under the path, including hidden and empty files.

        The columns are ``path``, ``uri``, ``name`` (relative to this path), ``size`` and ``modified`` (in ms).
        """
        commons = self._jvm.org.apache.commons

        def invoke_getters(statuses, *getters: str) -> list[str]:
            # Batch all files into one JVM call. A Py4J round trip per file would take longer than reading them.
            values = commons.collections4.IteratorUtils.getIterator(statuses)
            for getter in map(
                commons.collections4.TransformerUtils.invokerTransformer, getters
            ):
                values = commons.collections4.IteratorUtils.transformedIterator(
                    values, getter
                )
            return commons.lang3.StringUtils.join(values, "\0").split("\0")

        pattern = escape_glob(self.path)
        rows = []
        root = self.qualified()
        getter_chains = (
            ["isFile"],
            ["getPath"],
            ["getPath", "toUri"],
            ["getLen"],
            ["getModificationTime"],
        )
        while level_statuses := self._fs.globStatus(self._path_type(pattern)):
            entries = zip(
                *(invoke_getters(level_statuses, *getters) for getters in getter_chains)
            )
            level_files = [
                {
                    "path": path,
                    "uri": uri,
                    "name": path.removeprefix(root),
                    "size": int(size),
                    "modified": int(mtime),
                }
                for is_file, path, uri, size, mtime in entries
                if is_file == "true"
            ]
            rows += level_files
            if len(level_files) == len(level_statuses):
                break
            pattern += "/*"
        string, int64 = pa.string(), pa.int64()
        return pa.Table.from_pylist(
            rows,
            pa.schema(
                dict(path=string, uri=string, name=string, size=int64, modified=int64)
            ),
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob."""
        return bool(self._fs.globStatus(self._at(pattern)))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Raises if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, creating parent folders as needed. Never overwrites the target."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise FileExistsError(f"Cannot move {self / name} to {self / new_name}")


def require_folder(spark: SparkSession, path: str) -> Folder:
    """Return the path as a ``Folder``. Raises ``FileNotFoundError`` if it does not exist."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"Input not found: {path}")
    return folder


def _read_parquet_row_count(spark: SparkSession, path, hadoop_conf) -> int:
    """Return the row count from a file's footer, or 0 if unreadable, leaving the scan to skip or reject the file."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    try:
        with closing(
            parquet.ParquetFileReader.open(
                parquet.util.HadoopInputFile.fromPath(path, hadoop_conf)
            )
        ) as reader:
            return reader.getRecordCount()
    except Py4JJavaError:
        return 0


def estimate_input_size(spark: SparkSession, uris: Iterable[str]) -> tuple[int, int]:
    """Return the total bytes and estimated Parquet row count for file URIs from ``DataFrame.inputFiles``."""
    path_type = spark._jvm.org.apache.hadoop.fs.Path
    uri_type = spark._jvm.java.net.URI
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = {uri: path_type(uri_type(uri)) for uri in uris}
    sizes = {
        uri: path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for uri, path in paths.items()
    }
    parquet_uris = sorted(
        (uri for uri in paths if uri.endswith(".parquet")),
        key=lambda uri: (-sizes[uri], uri),
    )
    sampled_uris = parquet_uris[:: len(parquet_uris) // _MAX_SAMPLED_FOOTERS + 1]
    n_sampled_rows = sum(
        _read_parquet_row_count(spark, paths[uri], hadoop_conf) for uri in sampled_uris
    )
    return sum(sizes.values()), n_sampled_rows * sum(
        map(sizes.get, parquet_uris)
    ) // max(1, sum(map(sizes.get, sampled_uris)))
