"""Append-only change logs that store only the rows changed by each micro-batch."""

import math
from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.schemas import BIGINT
from furlong.session import create_local_df
from furlong.sources import filesystem
from furlong.sources.formats import read_files
from furlong.sources.store import Store, new_attempt_id

# Number of weeks per partition in time-partitioned logs.
WEEKS_PER_PART = 4

# Compaction fan-in: this many batches are merged into one run, this many runs into the next, etc.
MERGE_EVERY = 16

# Skip compaction at this mean file size: the cost of opening files no longer justifies a copy.
LARGE_FILE_BYTES = 16 << 20


class ChangeLog:
    """An append-only table of each batch's rows, tagged with a ``batch`` ID. Files are immutable.

    A batch replayed after a restart is written again, and readers use the latest attempt. The log's
    single writer lists its folder once and then tracks new commits in memory, so batch latency does
    not grow with the number of earlier batches.

    Unless ``merging`` is disabled, runs of consecutive small batches are compacted into one folder,
    which readers use instead of the originals. The number of folders read then grows
    logarithmically with the number of batches. A run is compacted only once the following batch
    arrives, when none of its batches can be replayed.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | None = None,
        merging: bool = True,
    ) -> None:
        self._store = store
        self._name = name
        self._changes = f"{name}/changes"
        self._merging = merging
        self._runs_of = cache(self._list_runs)
        self._schema = schema and StructType(list(schema)).add("batch", BIGINT)
        self._remembered: dict[int, str] | None = None

    def commit(
        self, changes_df: DataFrame, batch_id: int, **options: object
    ) -> DataFrame:
        """Write a batch atomically and read it back."""
        lengths = self._run_lengths(max(committed := self._finished(), default=0))
        if any(
            batch_id - batch_id % length in self._runs_of(length) for length in lengths
        ):
            raise ValueError(
                f"batch {batch_id} of {self._name} is merged and cannot be replaced"
            )
        batch_df = changes_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        self._schema = self._schema or batch_df.schema
        # Invalidate the cached listing: a write that raises may still have committed.
        self._remembered = None
        written_df, committed[batch_id] = self._write(
            self._changes, batch_df, batch_id, **options
        )
        self._remembered = committed
        self._merge_before(batch_id)
        return written_df

    def _write(
        self, table: str, rows: DataFrame, number: int, **options: object
    ) -> tuple[DataFrame, str]:
        """Write one log folder and return the written rows and the folder path."""
        attempt = new_attempt_id()
        written_df = self._store.write(
            table, rows, number=number, attempt=attempt, **options
        )
        return written_df, self._store.folder(table, number, attempt, "parquet")

    def _run_lengths(self, n_batches: int) -> list[int]:
        """Return the compaction run lengths that fit in ``n_batches``, in ascending order."""
        lengths = (MERGE_EVERY**level for level in range(1, n_batches.bit_length()))
        return [length for length in lengths if self._merging and length <= n_batches]

    def _merge_before(self, batch_id: int) -> None:
        """Compact the runs ending just before ``batch_id``, building each from the level below."""
        for length in self._run_lengths(batch_id):
            first_batch = batch_id - length
            if first_batch % length or first_batch in self._runs_of(length):
                continue
            folders = self._folders(first_batch, batch_id)
            avg_file_bytes = filesystem.mean_file_bytes(self._store.spark, folders)
            if len(folders) > 1 and avg_file_bytes < LARGE_FILE_BYTES:
                table = f"{self._name}/runs_of_{length}"
                run_df = self._all_rows_in(folders)
                _, self._runs_of(length)[first_batch] = self._write(
                    table, run_df, first_batch
                )

    def _list(self, table: str) -> dict[int, str]:
        versions = reversed(list(self._store.versions(table)))
        return {version.number: version.path for version in versions}

    def _list_runs(self, length: int) -> dict[int, str]:
        """Return the folder of each compacted run of this length, keyed by its first batch ID."""
        return self._list(f"{self._name}/runs_of_{length}")

    def _finished(self) -> dict[int, str]:
        """Return the folder of each committed batch, keyed by batch ID."""
        return (
            self._list(self._changes) if self._remembered is None else self._remembered
        )

    def _folders(self, since: int = 0, before: float = math.inf) -> list[str]:
        """Return the fewest folders that cover exactly the batch range ``[since, before)``."""
        committed = self._finished()
        start, end, folders = (
            max(since, 0),
            min(before, max(committed, default=-1) + 1),
            [],
        )
        runs = {
            length: self._runs_of(length) for length in self._run_lengths(end - start)
        }
        while start < end:
            lengths = (
                length
                for length in runs
                if start in runs[length] and start + length <= end
            )
            length = max(lengths, default=1)
            if folder := runs.get(length, committed).get(start):
                folders.append(folder)
            start += length
        return folders

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if there is none."""
        return max(self._finished(), default=None)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        folders = self._folders()
        if not folders and self._schema is None:
            raise FileNotFoundError(
                f"no batch has reached {self._store.path}/{self._changes}"
            )
        return self._all_rows_in(folders)

    def _all_rows_in(self, folders: list[str]) -> DataFrame:
        return self._rows_in(folders)

    def _rows_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self._store.spark, [], self._schema)
        return read_files(self._store.spark, folders, "parquet", self._schema)


class PartitionedLog(ChangeLog):
    """A change log with the given ``schema``, partitioned by the integer expression ``part``.

    A batch that needs earlier rows reads only the partitions it affects.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        part: Column,
        merging: bool = True,
    ) -> None:
        super().__init__(store, name, schema, merging)
        self._part = part.cast("int").alias("part")
        self._parts_in = cache(self._list_parts)

    def _write(
        self, table: str, rows: DataFrame, number: int, **options: object
    ) -> tuple[DataFrame, str]:
        output_df = rows.select("*", self._part).hint("rebalance", "part")
        written_df, folder = super()._write(
            table, output_df, number, partition_by=["part"], **options
        )
        return written_df.drop("part"), folder

    def _all_rows_in(self, folders: list[str]) -> DataFrame:
        return self._rows_in(
            [f"{path}/part={part}" for path in folders for part in self._parts_in(path)]
        )

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct partition values of ``rows``, a small set of weeks or buckets."""
        return [part for (part,) in rows.select(self._part).distinct().collect()]

    def _list_parts(self, folder: str) -> set[int]:
        names = filesystem.children(self._store.spark, folder)
        return {
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        }

    def parts(self) -> list[int]:
        """List all non-empty partitions in ascending order."""
        return sorted(set().union(*map(self._parts_in, self._folders())))

    def read_parts(
        self, parts: Collection[int], since: int = 0, before: float = math.inf
    ) -> DataFrame:
        """Read the given partitions for the batch range ``[since, before)``."""
        folders = self._folders(since, before)
        return self._rows_in(
            [
                f"{path}/part={part}"
                for path in folders
                for part in self._parts_in(path) & {*parts}
            ]
        )
