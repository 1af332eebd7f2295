"""Incremental publishing of the four tables by report date, so cost scales with the new data."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.operators import race_reports, rosters
from furlong.operators.downloads import RECENCY_COLUMNS, ROSTER_FILE_KEYS
from furlong.operators.groups import (
    latest_per_key,
    build_period_filter,
    union_tables,
    union_with_label,
)
from furlong.operators.numbering import with_offsets
from furlong.plans.ingest import report_load_counts
from furlong.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    KINDS,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    schema,
)
from furlong.session import Scratch, run_concurrently
from furlong.sources.counts import RowCounts
from furlong.sources.days import DAY_COLUMN, SERIAL_COUNT_COLUMNS, DayIndexEntry
from furlong.sources.report_files import undecodable_files
from furlong.sources.store import Store
from furlong.streaming.changelog import ChangeLog

TABLE_BY_KIND = {"race": "race_starts", **{kind: f"{kind}_snapshots" for kind in KINDS}}
REASONS = (*race_reports.REASONS, *rosters.REASONS)

DOWNLOAD_KEYS = ["kind", "report_id"]
KIND_DATE_KEYS = ["kind", "report_date"]
COUNT_COLUMNS = ("n_rows", "n_races", *(f"n_{reason}" for reason in REASONS))
MANIFEST_SCHEMA = schema(
    report_date=DATE,
    meet=BIGINT,
    kind=STRING,
    fetched_at=TIMESTAMP,
    report_id=BIGINT,
    loaded=BOOLEAN,
    **dict.fromkeys(COUNT_COLUMNS, BIGINT),
)

# Days with more rows than this are split across tasks by source file.
DAY_TASK_ROWS = 500_000

# Takes a subset of the available downloads and returns them with their ``body`` column.
Fetch = Callable[[DataFrame], DataFrame]


def _file_position_columns(kind: str) -> tuple[str, ...]:
    return ("block", "line_number") if kind == "race" else ("line_number",)


def _schema_for_kind(kind: str) -> StructType:
    lineage_schema = schema(
        meet=BIGINT,
        report_id=BIGINT,
        **dict.fromkeys(_file_position_columns(kind), INT),
    )
    return StructType([*lineage_schema, *TABLE_SCHEMAS[TABLE_BY_KIND[kind]]])


def filter_known_kinds(downloads: DataFrame) -> DataFrame:
    """Drop rosters with no target table and set ``kind`` for race reports based on ``source``."""
    is_race = F.col("source") == "race_reports"
    supported = downloads.filter(is_race | F.col("kind").isin(*KINDS))
    return supported.withColumn(
        "kind", F.when(is_race, "race").otherwise(F.col("kind"))
    )


class Publisher:
    """Maintains tables in ``store`` with the rows from each file's latest download.

    A manifest tracks every processed download, with row counts for those that were ``loaded``.
    Each run reads only new downloads and rewrites only the dates with a new or updated file.
    It starts from the last completed run and commits the manifest last, so an interrupted run is
    safe to retry. Concurrent runs on the same store are not supported.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self._manifest = ChangeLog(store, "download_manifest", MANIFEST_SCHEMA)

    def table(self, kind: str) -> DataFrame:
        """Read a table with its lineage columns, which ``Store.read`` omits by default."""
        return self.store.read(TABLE_BY_KIND[kind], _schema_for_kind(kind))

    def rejected_lines(self, kind: str) -> DataFrame:
        """Return the quarantined lines from the latest downloads of the given ``kind``."""
        lines = self._quarantine("race" if kind == "race" else "roster").read()
        latest_files = self._current_files(
            self._manifest.read().filter(F.col("kind") == kind)
        )
        return lines.join(latest_files, ["report_id", "batch"], "semi").drop("batch")

    def rejected_files(self) -> DataFrame:
        """Return the files quarantined as undecodable."""
        return self._quarantine("file").read().drop("batch")

    def ledger(self) -> DataFrame:
        """Return file, before/after row and reject counts per run, kind and changed date."""
        file_window = Window.partitionBy(*ROSTER_FILE_KEYS).orderBy("batch")
        reject_columns = [f"n_{reason}" for reason in REASONS]
        rows_after = F.sum("gained").over(
            Window.partitionBy(*KIND_DATE_KEYS).orderBy("batch")
        )
        return (
            self._manifest.read()
            .filter("loaded")
            .withColumn(
                "gained", F.col("n_rows") - F.lag("n_rows", default=0).over(file_window)
            )
            .groupBy("batch", *KIND_DATE_KEYS)
            .agg(
                F.count("*").alias("files_changed"),
                *[F.sum(name).alias(name) for name in ("gained", *reject_columns)],
            )
            .select(
                F.col("batch").cast("int").alias("run"),
                *KIND_DATE_KEYS,
                "files_changed",
                (rows_after - F.col("gained")).alias("rows_before"),
                rows_after.alias("rows_after"),
                *reject_columns,
            )
        )

    def publish_downloads(self, downloads: DataFrame, least_run: int = 1) -> None:
        """Publish a table of downloads, reading bodies only for dates with new downloads."""

        def fetch_bodies(new_downloads: DataFrame) -> DataFrame:
            in_period = downloads.filter(
                build_period_filter(new_downloads, "report_date")
            )
            return in_period.dropDuplicates(DOWNLOAD_KEYS).join(
                new_downloads, DOWNLOAD_KEYS, "semi"
            )

        self.publish(downloads.drop("body"), fetch_bodies, least_run)

    def publish(
        self, downloads: DataFrame, fetch_bodies: Fetch, least_run: int = 1
    ) -> None:
        """Ingest the ``downloads`` that are not yet in the manifest as the next run.

        Writes nothing if there are no new downloads, except that the first run creates the tables.
        """
        last_run = self._manifest.last_batch()
        run = max((last_run or 0) + 1, least_run)
        manifest = self._manifest.read()
        with Scratch(self.store.spark) as scratch:
            new_downloads = scratch.table(
                downloads.dropDuplicates(DOWNLOAD_KEYS).join(
                    manifest, DOWNLOAD_KEYS, "anti"
                )
            )
            if last_run is not None and new_downloads.isEmpty():
                return
            fetched = scratch.table(fetch_bodies(new_downloads))
            if "charset" in fetched.columns:
                self._quarantine("file").commit(undecodable_files(fetched), run)

            published_files = self._current_files(
                manifest.filter(build_period_filter(new_downloads, "report_date"))
            )
            valid_downloads = fetched.filter(F.isnotnull("body")).select(
                *ROSTER_FILE_KEYS, *RECENCY_COLUMNS
            )
            latest_files = scratch.table(
                latest_per_key(
                    union_tables([published_files, valid_downloads]),
                    ROSTER_FILE_KEYS,
                    RECENCY_COLUMNS,
                )
            )
            keys_to_load = latest_files.filter(F.isnull("batch")).select(
                *DOWNLOAD_KEYS, F.lit(True).alias("loaded")
            )
            race_lines, roster_lines = _parse_downloads(
                fetched.join(keys_to_load, DOWNLOAD_KEYS, "semi"), scratch
            )
            new_entries = scratch.table(
                new_downloads.join(keys_to_load, DOWNLOAD_KEYS, "left")
                .join(
                    _count_by_download(race_lines, roster_lines), DOWNLOAD_KEYS, "left"
                )
                .fillna({"loaded": False, **dict.fromkeys(COUNT_COLUMNS, 0)})
                .select(*MANIFEST_SCHEMA.names)
            )
            files = union_tables(
                [
                    latest_files.filter(F.isnotnull("batch")),
                    new_entries.filter("loaded"),
                ]
            )
            self._write(
                run,
                race_lines,
                roster_lines,
                scratch.table(_get_changed_date_offsets(files)),
            )
            self._manifest.commit(new_entries, run)

    def _quarantine(self, name: str) -> ChangeLog:
        return ChangeLog(self.store, f"{name}_quarantine")

    @staticmethod
    def _current_files(entries: DataFrame) -> DataFrame:
        return latest_per_key(
            entries.filter("loaded"), ROSTER_FILE_KEYS, RECENCY_COLUMNS
        )

    def _write(
        self, run: int, race_lines: DataFrame, roster_lines: DataFrame, files: DataFrame
    ) -> None:
        """Write the changed dates and quarantine tables concurrently, and report row counts."""
        totals = [F.sum(name).alias(name) for name in ("n_rows", "n_races")]
        all_fresh = F.bool_and("fresh").alias("all_fresh")
        date_stats = files.groupBy(*KIND_DATE_KEYS).agg(*totals, all_fresh).collect()
        parsed = {
            kind: rosters.select_valid_snapshots(roster_lines, kind) for kind in KINDS
        }
        parsed["race"] = race_reports.select_valid_starts(race_lines)
        writes = {}
        for kind, rows in parsed.items():
            kind_stats = [stats for stats in date_stats if stats.kind == kind]
            writes[TABLE_BY_KIND[kind]] = partial(
                self._replace_days, run, kind, kind_stats, rows, files
            )
        for name, parser, validated_lines in (
            ("race", race_reports, race_lines),
            ("roster", rosters, roster_lines),
        ):
            rejected = parser.rejected_lines(validated_lines)
            write = partial(self._reject, run, name, rejected, parser.REASONS)
            writes[f"{name}_quarantine"] = write
        counts = run_concurrently(self.store.spark, writes.values())
        report_load_counts(self.store, dict(zip(writes, counts, strict=True)), run)

    def _replace_days(
        self,
        run: int,
        kind: str,
        date_stats: Sequence[Row],
        new_rows: DataFrame,
        files: DataFrame,
    ) -> Mapping[str, int]:
        """Overwrite changed dates, carrying over rows from unchanged files without reparsing."""
        table_schema = _schema_for_kind(kind)
        table_name = TABLE_BY_KIND[kind]
        schema_without_ids = StructType(
            [field for field in table_schema if field.name not in SERIAL_COUNT_COLUMNS]
        )
        partially_updated_dates = {
            stats.report_date for stats in date_stats if not stats.all_fresh
        }
        existing_rows = self.store.read_days(
            table_name, schema_without_ids, partially_updated_dates, before=run
        )
        rows = _assign_ids_by_day(
            union_with_label({False: existing_rows, True: new_rows}, "fresh").select(
                *schema_without_ids.names, "fresh"
            ),
            files.filter(F.col("kind") == kind),
            kind,
            _lot(date_stats),
        ).select(*table_schema.names, "fresh")
        counts = RowCounts(loaded=F.col("fresh"), carried_over=~F.col("fresh"))
        index_entries = [
            DayIndexEntry(stats.report_date, stats.n_rows, stats.n_races)
            for stats in date_stats
        ]
        self.store.replace_days(table_name, rows, index_entries, run, counts)
        return counts.get()

    def _reject(
        self, run: int, name: str, lines: DataFrame, reasons: Sequence[str]
    ) -> Mapping[str, int]:
        counts = RowCounts.by_reason(reasons)
        self._quarantine(name).commit(lines, run, counts=counts)
        return counts.get()


def _lot(date_stats: Sequence[Row]) -> Column:
    """Build the repartition key for writes: a hash of the day, salted by file for skewed days."""
    skewed_days = {
        stats.report_date: stats.n_rows
        for stats in date_stats
        if stats.n_rows > DAY_TASK_ROWS
    }
    n_salts = math.ceil(max(skewed_days.values(), default=1) / DAY_TASK_ROWS)
    salt = F.when(
        F.col(DAY_COLUMN).isin(list(skewed_days)),
        F.pmod(F.hash("report_id"), F.lit(n_salts)),
    )
    return F.xxhash64(DAY_COLUMN, salt)


def _assign_ids_by_day(
    rows: DataFrame, files: DataFrame, kind: str, partition_key: Column
) -> DataFrame:
    """Assign sequential IDs to the rows of the listed ``files``, partitioned by ``partition_key``.

    Each file's offset row sorts just before its data rows, which read their offsets from it. This
    lets the offset lookup, row numbering and write share a single shuffle and sort.
    """
    file_keys = [DAY_COLUMN, "report_id", "fresh"]
    offsets = files.withColumnRenamed("report_date", DAY_COLUMN)
    file_window = Window.partitionBy(*file_keys, "_lot").orderBy(
        *_file_position_columns(kind)
    )
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    id_columns = {
        "id": F.first("rows_before").over(running_window)
        + F.count("line_number").over(running_window)
    }
    if kind == "race":
        id_columns["round_detail"] = F.first("races_before").over(
            running_window
        ) + F.col("block")
    return (
        union_tables([rows, offsets.select(*file_keys, "rows_before", "races_before")])
        .withColumn("_lot", partition_key)
        .repartition("_lot")
        .withColumns(id_columns)
        .filter(F.isnotnull("line_number") & F.isnotnull("id"))
    )


def _parse_downloads(downloads: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Parse and validate race report and roster lines, keeping the raw text only for rejects."""
    # The parsers group lines within a download, so they need no shuffle after this one.
    downloads = downloads.repartition("report_id")
    race_lines = race_reports.parse_and_validate_lines(
        downloads.filter(F.col("kind") == "race").drop("kind")
    )
    rejected_text = F.when(F.isnotnull("reason"), F.col("line"))
    parsers = [
        partial(scratch.table, lines.withColumn("line", rejected_text))
        for lines in (race_lines, rosters.judge_lines(downloads))
    ]
    return run_concurrently(downloads.sparkSession, parsers)


def _count_by_download(race_lines: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Compute the ``COUNT_COLUMNS`` for each download with at least one line."""
    lines = [
        race_lines.select(
            F.lit("race").alias("kind"), "report_id", "reason", "loaded", "block"
        ),
        roster_lines.select(
            *DOWNLOAD_KEYS, "reason", F.isnull("reason").alias("loaded")
        ),
    ]
    return (
        union_tables(lines)
        .groupBy(*DOWNLOAD_KEYS)
        .agg(
            F.count_if("loaded").alias("n_rows"),
            F.max("block").cast("bigint").alias("n_races"),
            *[
                F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
                for reason in REASONS
            ],
        )
    )


def _get_changed_date_offsets(files: DataFrame) -> DataFrame:
    """Return all files on dates that have a ``fresh`` file, with their row and race offsets."""
    files = files.withColumn("fresh", F.isnull("batch"))
    changed_dates = files.filter("fresh").select(*KIND_DATE_KEYS).distinct()
    # Safe to broadcast: there is at most one row per kind and calendar date.
    files_to_rewrite = files.join(F.broadcast(changed_dates), KIND_DATE_KEYS, "semi")
    increments = {"rows_before": F.col("n_rows"), "races_before": F.col("n_races")}
    return with_offsets(files_to_rewrite, ["meet"], increments, within=KIND_DATE_KEYS)
