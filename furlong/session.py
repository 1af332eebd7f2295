"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Self, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furlong.sources.filesystem import TemporaryFolder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Makes Spark delete an action's shuffle files as soon as it finishes instead of deferring cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile longer methods, and the feature jobs generate many classes.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts, and a per-session class loader slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A batch of report files would otherwise be listed with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("furlong")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Return a session setting as an integer, or ``default`` if it is unset."""
    return int(spark.conf.get(key, None) or default)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="furlong-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/furlong-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that plans reusing them avoid recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, skipping any that the user has already set.

    Threads share a session's settings, so they are reference-counted and the last block to exit
    unsets them.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes, and actions on new DataFrames, clean up shuffle files."""
    return configured(spark, _SHUFFLE_CLEANUP_SETTINGS)


class Scratch:
    """Intermediate Parquet tables, stored in the shared folder so that they survive executor loss.

    They are deleted when the ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = TemporaryFolder(spark, shared_folder(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def table(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise ``rows`` as Parquet and return a DataFrame over the written files."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        with shuffle_cleanup(self.spark):
            rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
        return self.spark.read.schema(rows.schema).parquet(path)


def checkpoint_to_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``rows`` to a Parquet table that is kept until the application ends.

    Unlike ``checkpoint``, this allows column and partition pruning. Spark also knows the table's
    size when it plans a join, and broadcasts it if that is below the session's threshold.
    """
    return Scratch(rows.sparkSession).table(rows, partition_by)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of parameters or metrics, that needs no Spark job to read."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
