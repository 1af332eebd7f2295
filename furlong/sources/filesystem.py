"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def listing(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of the data files at ``path``."""
    return spark.read.load(path, "binaryFile").select(
        "path", "length", "modificationTime"
    )


def mean_file_bytes(spark: SparkSession, folders: Iterable[str]) -> float:
    """Return the mean file size in bytes under ``folders``, recursively, or 0 if there are none."""
    resolved_paths = (_get_fs_and_path(spark, folder) for folder in folders)
    summaries = [
        fs.getContentSummary(hadoop_path) for fs, hadoop_path in resolved_paths
    ]
    n_files = sum(summary.getFileCount() for summary in summaries)
    return sum(summary.getLength() for summary in summaries) / max(n_files, 1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a single small UTF-8 file into a string."""
    return "".join(row.value for row in spark.read.text(path, wholetext=True).take(1))


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List subfolder names, excluding hidden ones that start with ``.`` or ``_``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    names = (status.getPath().getName() for status in statuses if status.isDirectory())
    return [name for name in names if not name.startswith((".", "_"))]


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI qualified with Spark's default scheme and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Like ``absolute_uri``, but without percent-encoding, matching Spark's own path format."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/furlong-{uuid.uuid4().hex}"
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
