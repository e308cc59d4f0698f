"""File and directory helpers that work on any file system Spark supports."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_hidden_entries(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the files and directories whose names start with ``_`` or ``.``, which Spark readers skip."""

    def glob(pattern: str):
        fs, path = _resolve_path(spark, pattern)
        return fs.globStatus(path) or []

    hidden_paths, parent_glob = [], re.sub(r"[][{}*?\\]", r"\\\g<0>", directory)
    while glob(f"{parent_glob}/*"):
        hidden_paths += [
            status.getPath().toString() for status in glob(f"{parent_glob}/[_.]*")
        ]
        parent_glob += "/*"
    return hidden_paths


def get_size_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def write_file(spark: SparkSession, location: str, content: bytes) -> str:
    """Create a new file and return its fully qualified URI."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(path).toUri().toString()


class OwnedFolder:
    """A directory that did not exist before this run. Only such directories can be deleted."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._system, self._path = _resolve_path(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(location)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
