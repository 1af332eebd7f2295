"""Base class for streaming jobs, and helpers to replay a stored table as a stream."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furlong.session import configured, create_local_df
from furlong.sources import filesystem
from furlong.sources.formats import FORMATS, stream_files
from furlong.sources.store import Store

REPLAY_BATCHES = 3
BATCH_BYTES = 16 * 2**30
INBOX_FILE_ROWS = 1_000_000


class StreamingJob(ABC):
    """Incrementally updates tables in ``store``, resuming from its checkpoint there on restart."""

    name: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, store: Store) -> None:
        self.store = store
        self._progress = f"{store.path}/{self.name}_progress"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Must be idempotent."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger every ``interval``, e.g. ``"10 minutes"``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with configured(self.store.spark, self.settings):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self._progress)
                .trigger(**trigger)
                .foreachBatch(self.apply_batch)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, creating the output tables even if the stream is empty."""
        spark = self.store.spark
        self.start(stream).awaitTermination()
        if not filesystem.children(spark, f"{self._progress}/commits"):
            self.apply_batch(
                self.transform(create_local_df(spark, [], stream.schema)), 0
            )


def _record_files(source: Store, table: str, scratch: Store) -> None:
    """Save the table's file manifest, checking that no recorded file was removed or modified."""
    manifest = f"{table}_inbox/sources"
    current_files = source.files(table)
    if scratch.has(manifest) and (
        missing := scratch.read(manifest).subtract(current_files).first()
    ):
        raise ValueError(
            f"{table} was replaced: {missing.path} is gone or changed. Its rows are already part of"
            f" the state in {scratch.path}, so stream the new table into a new output folder."
        )
    scratch.write(manifest, current_files)


def _batch_limit(files: DataFrame, batches: int, batch_bytes: int) -> tuple[int, bool]:
    """Return the byte limit per micro-batch and whether any single file exceeds it."""
    total_bytes, max_file_bytes = files.agg(F.sum("length"), F.max("length")).first()
    limit = min(math.ceil((total_bytes or 1) / batches), batch_bytes)
    return limit, (max_file_bytes or 0) > limit


def replay(
    source: Store,
    table: str,
    scratch: Store,
    batches: int = REPLAY_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a stored table in about ``batches`` micro-batches, or more to fit ``batch_bytes``.

    The table's files are read directly unless one exceeds the batch size on the first call. In
    that case, each call stages new files exactly once in an inbox directory in ``scratch``,
    splitting them into smaller files. The choice is permanent because the file source tracks
    files by path. Files may be appended between calls; a removed or modified file raises
    ``ValueError``.
    """
    spark = source.spark
    df = source.read(table)
    inbox = f"{scratch.path}/{table}_inbox"
    _, path, file_format, _ = source.latest(table)
    if file_format not in FORMATS:
        raise ValueError(
            f"{table} has days that get replaced, which no stream of files can follow"
        )
    limit, has_oversized_file = _batch_limit(source.files(table), batches, batch_bytes)
    if has_oversized_file and not scratch.has(f"{table}_inbox/sources"):
        filesystem.create_folder(spark, f"{inbox}/progress")
    _record_files(source, table, scratch)
    if not filesystem.exists(spark, f"{inbox}/progress"):
        return stream_files(spark, path, file_format, df.schema, limit).select(
            *df.columns
        )

    rows_per_file = min(math.ceil(df.count() / batches), INBOX_FILE_ROWS)
    (
        stream_files(spark, path, file_format, df.schema, batch_bytes)
        .writeStream.options(
            checkpointLocation=f"{inbox}/progress", maxRecordsPerFile=rows_per_file
        )
        .trigger(availableNow=True)
        .start(f"{inbox}/rows", "parquet")
        .awaitTermination()
    )
    limit, _ = _batch_limit(
        filesystem.listing(spark, f"{inbox}/rows"), batches, batch_bytes
    )
    return stream_files(spark, f"{inbox}/rows", "parquet", df.schema, limit)
