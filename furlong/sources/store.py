"""Versioned table storage with atomic overwrites.

Each write goes to a new folder ``<table>/<number>-<attempt>.<format>``, and readers use the highest
version with a ``_SUCCESS`` marker. A failed job therefore leaves the previous version readable,
reruns add no duplicates, and a job can overwrite the table it is reading. Nothing is renamed or
deleted, so these guarantees also hold on object stores. Cleaning up old versions is left to the
owner of the folder.

Starts and snapshots are partitioned and bucketed as defined in ``layout``. A version may also be an
index of daily partitions (see ``days``) that shares unchanged partitions with earlier versions.
"""

import logging
import math
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from datetime import UTC, date, datetime
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.periods import Period
from furlong.schemas import KINDS, TABLE_SCHEMAS
from furlong.session import (
    run_concurrently,
    new_scratch_path,
    get_int_setting,
    create_local_df,
)
from furlong.sources import days, filesystem, layout
from furlong.sources.counts import RowCounts
from furlong.sources.csv_scan import REJECTS_SCHEMA, CsvScan, scan_csv
from furlong.sources.formats import FORMATS, read_files, write_files

log = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8,})-\w+(?:-(?P<buckets>\d+)buckets)?\.(?P<file_format>\w+)"
)


class Version(NamedTuple):
    """A committed version of a table."""

    number: int
    path: str
    file_format: str
    buckets: int = 0


def new_attempt_id() -> str:
    """Generate a write attempt ID. IDs sort by time, so a version's latest attempt is used."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"


class Store:
    """Versioned tables stored under ``path``, or under a new scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def versions(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of a table, newest first."""
        folder = f"{self.path}/{name}"
        attempts = []
        for child in filesystem.children(self.spark, folder):
            if match := _VERSION_NAME_PATTERN.fullmatch(child):
                number, buckets, file_format = match.groups(default="0")
                path = f"{folder}/{child}"
                attempts.append(Version(int(number), path, file_format, int(buckets)))
        for attempt in sorted(attempts, reverse=True):
            if filesystem.exists(self.spark, f"{attempt.path}/_SUCCESS"):
                yield attempt

    def latest(self, name: str) -> Version | None:
        """Return the latest version, falling back to an unversioned ``<name>.<format>``."""
        candidates = (
            Version(-1, f"{self.path}/{name}.{suffix}", suffix) for suffix in FORMATS
        )
        unversioned = (
            version
            for version in candidates
            if filesystem.exists(self.spark, version.path)
        )
        return next(chain(self.versions(name), unversioned), None)

    def has(self, name: str) -> bool:
        """Return whether the table has a readable version."""
        return self.latest(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with ``schema``, which defaults to the table's declared schema."""
        df = self._open(name, schema)
        return df.drop(layout.QUARTER_COLUMN) if name in layout.BUCKET_KEYS else df

    def scan(self, name: str, schema: StructType) -> CsvScan:
        """Like ``read``, but split CSV files across tasks and quarantine malformed lines."""
        version = self._existing(name)
        if version.file_format == "csv":
            return scan_csv(self.spark, version.path, schema)
        return CsvScan(
            self.read(name, schema), create_local_df(self.spark, [], REJECTS_SCHEMA)
        )

    def in_period(self, period: Period) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Read a period's starts and the snapshots they may need, pruning other quarters."""
        tables = {
            name: layout.with_quarter(name, self._open(name))
            for name in layout.BUCKET_KEYS
        }
        starts = layout.filter_starts_by_period(tables["race_starts"], period)
        return starts, {
            kind: layout.prune_snapshot_partitions(tables[f"{kind}_snapshots"], starts)
            for kind in KINDS
        }

    def _existing(self, name: str) -> Version:
        if version := self.latest(name):
            return version
        raise FileNotFoundError(f"there is no table {name} in {self.path}")

    def _open(self, name: str, schema: StructType | None = None) -> DataFrame:
        version = self._existing(name)
        schema = schema or TABLE_SCHEMAS.get(name)
        if version.file_format == days.FORMAT:
            return self.read_days(name, schema)
        if version.buckets:
            df = layout.read_bucketed(self.spark, name, version.path, version.buckets)
            return df.select(*schema.names, layout.QUARTER_COLUMN)
        return read_files(self.spark, version.path, version.file_format, schema)

    def files(self, name: str) -> DataFrame:
        """Return the ``path``, ``length`` and ``modificationTime`` of a table's files."""
        return filesystem.listing(self.spark, self._existing(name).path)

    def fingerprint(self, *names: str) -> int | None:
        """Return a hash that changes when a file in these tables is added, removed or rewritten."""
        listings = [self.files(name) for name in names if self.has(name)]
        if not listings:
            return None
        return (
            reduce(DataFrame.union, listings).agg(F.bit_xor(F.xxhash64("*"))).first()[0]
        )

    def snapshots(self) -> dict[str, DataFrame]:
        """Read the three snapshot tables, keyed by kind."""
        return {kind: self.read(f"{kind}_snapshots") for kind in KINDS}

    def folder(self, name: str, number: int, attempt: str, file_format: str) -> str:
        """Return the output path for a version's write attempt."""
        return f"{self.path}/{name}/{number:08d}-{attempt}.{file_format}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        number: int | None = None,
        counts: RowCounts | None = None,
        buckets: int | None = None,
        attempt: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Write the next version of a table, or version ``number``, and read it back.

        ``counts`` are collected during the write. Starts and snapshots are bucketed unless key skew
        would make a bucket too large. ``buckets`` defaults to the session setting.
        """
        if number is None:
            latest = self.latest(name)
            number = latest.number + 1 if latest else 0
        attempt = attempt or new_attempt_id()
        schema = rows.schema
        path = self.folder(name, number, attempt, file_format)
        observe = counts.watch if counts else lambda df: df
        if name not in layout.BUCKET_KEYS or file_format != "parquet":
            write_files(observe(rows), path, file_format, **options)
            return read_files(self.spark, path, file_format, schema)

        buckets = buckets or get_int_setting(self.spark, layout.BUCKETS_SETTING, 0)
        if buckets and layout.has_balanced_buckets(name, rows, buckets):
            path = self.folder(name, number, f"{attempt}-{buckets}buckets", file_format)
            output_df = observe(layout.repartition_for_write(name, rows, buckets))
            layout.write_bucketed(name, output_df, path, buckets)
        else:
            output_df = observe(layout.repartition_for_write(name, rows))
            write_files(
                output_df,
                path,
                file_format,
                partition_by=[layout.QUARTER_COLUMN],
                **options,
            )
        return read_files(self.spark, path, file_format, schema).drop(
            layout.QUARTER_COLUMN
        )

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        counts: Mapping[str, RowCounts] | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently, collecting any ``counts`` keyed by table name."""
        writes = [
            partial(self.write, name, df, counts=(counts or {}).get(name))
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def read_days(
        self,
        name: str,
        schema: StructType,
        selected_days: Collection[date] | None = None,
        before: float = math.inf,
    ) -> DataFrame:
        """Read all daily partitions, or ``selected_days``, as they were ``before`` a version."""
        index = self._index(name, before)
        return days.read_days(
            self.spark, f"{self.path}/{name}", index, schema, selected_days
        )

    def replace_days(
        self,
        name: str,
        rows: DataFrame,
        updated_entries: Collection[days.DayIndexEntry],
        number: int,
        counts: RowCounts,
    ) -> None:
        """Write version ``number`` as the previous version with some daily partitions replaced.

        ``rows`` should be repartitioned by day, since each task writes one file per day it holds.
        """
        table_path = f"{self.path}/{name}"
        attempt = new_attempt_id()
        index = {entry.day: entry for entry in self._index(name, before=number)}
        index |= {entry.day: entry._replace(write=attempt) for entry in updated_entries}
        observed_df = counts.watch(rows)
        write_files(
            observed_df,
            days.get_data_folder(table_path, attempt),
            "parquet",
            partition_by=[days.DAY_COLUMN],
        )
        version_path = self.folder(name, number, attempt, days.FORMAT)
        days.write_index(self.spark, version_path, index.values())

    def _index(self, name: str, before: float) -> list[days.DayIndexEntry]:
        latest = self.latest(name)
        if latest and latest.file_format != days.FORMAT:
            raise ValueError(
                f"{name} in {self.path} is not stored by day; use a new folder"
            )
        previous = next(
            (version for version in self.versions(name) if version.number < before),
            None,
        )
        return days.read_index(self.spark, previous.path) if previous else []

    def report(
        self, name: str, metrics_df: DataFrame, number: int | None = None
    ) -> DataFrame:
        """Write a small metrics table as JSON, then read it back, log its rows and return it."""
        written_df = self.write(name, metrics_df, "json", number=number)
        if log.isEnabledFor(logging.INFO):
            for row in written_df.collect():
                log.info("%s: %s", name, row.asDict())
        return written_df
