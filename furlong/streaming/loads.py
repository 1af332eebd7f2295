"""Streaming ingestion of report files."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame

from furlong.operators import race_reports, rosters
from furlong.operators.downloads import (
    RACE_FILE_KEYS,
    RECENCY_COLUMNS,
    ROSTER_FILE_KEYS,
    get_latest_downloads,
)
from furlong.operators.groups import latest_per_key
from furlong.schemas import KINDS
from furlong.session import checkpoint, run_concurrently
from furlong.sources.report_files import undecodable_files
from furlong.sources.store import Store
from furlong.streaming.changelog import ChangeLog
from furlong.streaming.job import StreamingJob


class ReportLoader(StreamingJob):
    """Maintains tables that expose only the rows from each file's latest download.

    Each batch writes its parsed rows first and commits its downloads to a ledger last. Readers see
    only rows from the latest download in the ledger. A newer download therefore replaces its file
    atomically across all tables, even if it has no rows, and a stale download that arrives late is
    never visible. The cost of a batch is independent of the amount of data already stored.
    """

    file: tuple[str, ...]
    tables: tuple[str, ...]

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self._ledger = ChangeLog(store, f"{self.name}_ledger")
        self.file_rejects = f"{self.name}_file_rejects"
        self._logs = {
            table: ChangeLog(store, table)
            for table in (*self.tables, self.file_rejects)
        }

    @abstractmethod
    def parse(self, downloads: DataFrame) -> dict[str, DataFrame]:
        """Parse downloads into rows for each of ``tables``, keeping the source ``report_id``."""

    @abstractmethod
    def numbered(self) -> dict[str, DataFrame]:
        """Return the tables with sequential IDs, matching a batch load of all data received.

        IDs are assigned on read because a late report shifts all subsequent IDs.
        """

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = self.parse(get_latest_downloads(batch, self.file))
        if "charset" in batch.columns:
            parsed[self.file_rejects] = undecodable_files(batch)
        commits = [
            partial(self._logs[name].commit, parsed[name], batch_id) for name in parsed
        ]
        run_concurrently(self.store.spark, commits)
        self._ledger.commit(
            batch.filter("body IS NOT NULL").select(*self.file, *RECENCY_COLUMNS),
            batch_id,
        )

    def read(self, table: str) -> DataFrame:
        """Return the current contents of one of ``tables``."""
        # Read the ledger first so it cannot reference a concurrent batch whose rows are missing.
        latest = latest_per_key(
            self._ledger.read(), self.file, [*RECENCY_COLUMNS, "batch"]
        )
        return (
            self._logs[table]
            .read()
            .join(latest, ["report_id", "batch"], "semi")
            .drop("batch")
        )


class RaceLoader(ReportLoader):
    """Loads race reports into the starts table and quarantines rejected lines."""

    name = "race_load"
    file = RACE_FILE_KEYS
    tables = ("live_race_starts", "live_race_line_rejects", "live_race_files")

    def parse(self, downloads: DataFrame) -> dict[str, DataFrame]:
        parsed_lines = checkpoint(race_reports.parse_and_validate_lines(downloads))
        return {
            "live_race_starts": race_reports.select_valid_starts(parsed_lines),
            "live_race_line_rejects": race_reports.rejected_lines(parsed_lines),
            "live_race_files": race_reports.count_blocks_and_starts(parsed_lines),
        }

    def numbered(self) -> dict[str, DataFrame]:
        starts = self.read("live_race_starts")
        counts_per_file = self.read("live_race_files")
        return {"race_starts": race_reports.assign_start_ids(starts, counts_per_file)}


class RosterLoader(ReportLoader):
    """Loads a roster stream into the three snapshot tables and quarantines rejected lines."""

    name = "roster_load"
    file = ROSTER_FILE_KEYS
    tables = (*(f"live_{kind}_snapshots" for kind in KINDS), "live_roster_line_rejects")

    def parse(self, downloads: DataFrame) -> dict[str, DataFrame]:
        parsed_lines = checkpoint(rosters.judge_lines(downloads))
        return {
            **{
                f"live_{kind}_snapshots": rosters.select_valid_snapshots(
                    parsed_lines, kind
                )
                for kind in KINDS
            },
            "live_roster_line_rejects": rosters.rejected_lines(parsed_lines),
        }

    def numbered(self) -> dict[str, DataFrame]:
        snapshots = {kind: self.read(f"live_{kind}_snapshots") for kind in KINDS}
        return {
            f"{kind}_snapshots": rosters.assign_snapshot_ids(snapshots[kind], kind)
            for kind in KINDS
        }
