"""Directory listings and marker files on any storage Spark supports: HDFS, an object store or local disk."""

from __future__ import annotations

from contextlib import ExitStack
from functools import lru_cache, partial, reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_SMALL_FILE_COUNT = 16


@lru_cache
def _java_member(jvm, name: str):
    return reduce(getattr, name.split("."), jvm)


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem API. It never reads or writes table rows."""

    def __init__(self, spark: SparkSession) -> None:
        self._java = partial(_java_member, spark._jvm)
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, as Spark reports file paths."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil.stat2Paths")(
            fs.listStatus(hadoop_path)
        )
        # Fetch the listing from the JVM as one "{path,path}" string to avoid three Py4J calls per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils.toString")(paths)[
            1:-1
        ]
        return sorted(
            f",{listing}".split(f",{fs.makeQualified(hadoop_path).toString()}/")[1:]
        )

    def rows_in_footers(self, df: DataFrame) -> int | None:
        """Sum the footer row counts of ``df``'s input files. Return None unless it reads only a few Parquet files."""
        uris = df._jdf.inputFiles()
        if not 0 < len(uris) <= _SMALL_FILE_COUNT:
            return None
        uris = list(uris)
        return (
            sum(map(self._parquet_rows, uris))
            if all(uri.endswith(".parquet") for uri in uris)
            else None
        )

    def _parquet_rows(self, uri: str) -> int:
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(unquote(uri))
        file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile.fromPath")(
            hadoop_path, self._configuration
        )
        options = self._java("org.apache.parquet.HadoopReadOptions.builder")(
            self._configuration
        ).build()
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")(
            file, options
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file. Fail without overwriting if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to a path that doesn't exist yet."""
        fs, destination = self._locate(target)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(
            self._locate(source)[1], destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def temporary_folder(
        self, parent: str, prefix: str, exit_stack: ExitStack | None = None
    ) -> str:
        """Create a uniquely named folder, deleted when ``exit_stack`` closes or, by default, on application exit."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        if exit_stack is None:
            fs.deleteOnExit(hadoop_path)
        else:
            exit_stack.callback(fs.delete, hadoop_path, True)
        return folder
