"""Limit the executor memory and disk space used by training data."""

import logging
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Condition, Event, Thread

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.modelling.coding import build_value_codec
from furlong.operators.blocks import (
    BATCH_ROWS,
    BlockSerializer,
    BlockDeserializer,
    shuffle_as_blocks,
)
from furlong.session import checkpoint, get_int_setting, shuffle_cleanup

log = logging.getLogger(__name__)

# Row budget shared by all running fits, each of which caches its own binned copy of its rows.
HELD_ROWS_SETTING = "spark.furlong.fit.heldRows"
DEFAULT_ROWS_PER_CORE = 200_000

# Minimum interval between shuffle cleanups during a fit, and maximum fraction of time they take.
RELEASE_SECONDS = 5.0
RELEASE_SHARE = 1 / 25

# VectorUDT type tag for a dense vector.
_DENSE = 1

_held_row_counts: list[int] = []
_release_condition = Condition()


def held_rows_limit(spark: SparkSession) -> int:
    """Return the row budget shared by all concurrent fits in the application."""
    default = DEFAULT_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return get_int_setting(spark, HELD_ROWS_SETTING, default)


@contextmanager
def room_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Reserve ``n_rows`` of the row budget, blocking until available. Oversized work runs alone."""
    limit = held_rows_limit(spark)
    with _release_condition:
        _release_condition.wait_for(
            lambda: not _held_row_counts or sum(_held_row_counts) + n_rows <= limit
        )
        _held_row_counts.append(n_rows)
    try:
        yield
    finally:
        with _release_condition:
            _held_row_counts.remove(n_rows)
            _release_condition.notify_all()


def _checked(examples: DataFrame) -> DataFrame:
    """Build MLlib's input validation query. The plan must match exactly to get a cache hit."""
    jvm = examples.sparkSession._jvm
    dataset_utils = getattr(
        getattr(jvm.org.apache.spark.ml.util, "DatasetUtils$"), "MODULE$"
    )
    for name in ("target", "weight"):
        examples = examples.withColumn(name, F.col(name).cast("double"))
    return examples.select(
        Column(dataset_utils.checkClassificationLabels("target", jvm.scala.Some(2))),
        Column(dataset_utils.checkNonNegativeWeights("weight")),
        Column(dataset_utils.checkNonNanVectors("features")),
    )


@contextmanager
def checked_once(examples: DataFrame) -> Iterator[None]:
    """Read and validate ``examples`` once for all fits inside the ``with`` block.

    A fit scans its input three times, and each time MLlib checks that every value is finite. That
    costs about as much as training ten trees. The validated rows are cached in memory only, and
    Spark reuses them. Partitioning and row order are preserved.
    """
    with ExitStack() as cleanup:
        try:
            validated_df = _checked(examples)
        except Py4JError:
            log.warning("this version of MLlib checks the examples anew for every fit")
        else:
            cleanup.callback(validated_df.unpersist)
            validated_df.persist(StorageLevel.MEMORY_ONLY).count()
        yield


def release_ended_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle files that completed fits leave for every tree level.

    Spark only deletes them after a driver garbage collection, which may not otherwise happen soon.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def releasing_ended_shuffles(spark: SparkSession) -> Iterator[None]:
    """Run ``release_ended_shuffles`` periodically and on exit, so files do not accumulate."""
    stop_event = Event()

    def clean_up_periodically() -> None:
        elapsed = 0.0
        while not stop_event.wait(max(RELEASE_SECONDS, elapsed / RELEASE_SHARE)):
            start_time = time.monotonic()
            release_ended_shuffles(spark)
            elapsed = time.monotonic() - start_time

    cleanup_thread = Thread(target=clean_up_periodically, daemon=True)
    cleanup_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        cleanup_thread.join()
    release_ended_shuffles(spark)


def _build_block_codec() -> tuple[BlockSerializer, BlockDeserializer]:
    """Build a block codec for rows whose last column, ``values``, has equal-length numeric arrays.

    Values are stored in column-major order for better compression.
    """

    def transpose_values(table: pa.Table, is_column_major: bool) -> pa.Table:
        flat_values = table["values"].combine_chunks().flatten().to_numpy()
        n_features = len(flat_values) // len(table)
        flat_values = flat_values.reshape(
            n_features if is_column_major else len(table), -1
        ).T.ravel()
        offsets = np.arange(len(table) + 1, dtype=np.int32) * n_features
        values = pa.ListArray.from_arrays(offsets, flat_values)
        return table.drop_columns("values").append_column("values", values)

    def serialize(table: pa.Table) -> bytes:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        table = transpose_values(table, is_column_major=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
            stream.write_table(table)
        return sink.getvalue().to_pybytes()

    def deserialize(block: bytes) -> pa.Table:
        return transpose_values(
            pa.ipc.open_stream(block).read_all(), is_column_major=True
        )

    return serialize, deserialize


class CompressedRows:
    """Stores rows whose last column is ``values`` as checkpointed, compressed blocks.

    Unlike a Parquet table, this preserves partitioning and row order, which MLlib's sampling
    depends on.
    """

    def __init__(self) -> None:
        self._checkpoints: list[DataFrame] = []

    def in_place(self, rows: DataFrame) -> DataFrame:
        """Compress and checkpoint the rows, keeping their current partitioning and order."""
        serialize, deserialize = _build_block_codec()

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch({"block": [serialize(pa.table(batch))]})

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch["block"]):
                yield from deserialize(block.as_py()).to_batches()

        return self._kept(rows.mapInArrow(pack, "block binary")).mapInArrow(
            unpack, rows.schema
        )

    def as_examples(self, rows: DataFrame, n_rows: int, n_partitions: int) -> DataFrame:
        """Shuffle and store the rows as blocks, and return ``target`` and a ``features`` vector.

        The layout matches repartitioning by ``content``, then sorting each partition by ``content``
        and ``id``.
        """
        serialize, deserialize = _build_block_codec()
        encode, decode = build_value_codec(rows, n_rows)

        def sort_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if tables := [
                deserialize(block.as_py())
                for batch in batches
                for block in batch["block"]
            ]:
                sort_keys = [("content", "ascending"), ("id", "ascending")]
                table = pa.concat_tables(tables).sort_by(
                    sort_keys, null_placement="at_start"
                )
                for batch in table.drop_columns(["content", "id"]).to_batches(
                    BATCH_ROWS
                ):
                    yield pa.record_batch({"block": [serialize(pa.table(batch))]})

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = (
                deserialize(block.as_py())
                for batch in batches
                for block in batch["block"]
            )
            for batch in (
                decode(encoded) for table in tables for encoded in table.to_batches()
            ):
                vector_fields = {
                    "type": pa.array(np.full(len(batch), _DENSE, np.int8)),
                    "size": pa.nulls(len(batch), pa.int32()),
                    "indices": pa.nulls(len(batch), pa.list_(pa.int32())),
                    "values": batch["values"].cast(pa.list_(pa.float64())),
                }
                vectors = pa.StructArray.from_arrays(
                    list(vector_fields.values()), list(vector_fields)
                )
                yield pa.record_batch({"target": batch["target"], "features": vectors})

        shuffled_df = shuffle_as_blocks(
            rows,
            n_partitions,
            F.pmod(F.hash("content"), F.lit(n_partitions)),
            serialize,
            encode,
        )
        blocks_df = self._kept(shuffled_df.mapInArrow(sort_partition, "block binary"))
        # Every fit reads the vectors three times, and array_to_vector would box each number.
        output_schema = StructType([rows.schema["target"]]).add("features", VectorUDT())
        return blocks_df.mapInArrow(unpack, output_schema)

    def release(self) -> None:
        """Delete this instance's checkpoints. DataFrames backed by them become unreadable."""
        while self._checkpoints:
            rdd = self._checkpoints.pop()._jdf.queryExecution().logical().rdd()
            if (cleaner := rdd.context().cleaner()).isDefined():
                cleaner.get().doCleanCheckpoint(rdd.id())

    def _kept(self, blocks_df: DataFrame) -> DataFrame:
        with shuffle_cleanup(blocks_df.sparkSession):
            blocks_df = checkpoint(blocks_df)
        self._checkpoints.append(blocks_df)
        return blocks_df
