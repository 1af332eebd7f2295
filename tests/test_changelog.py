"""Test that compacting small changelog batches changes the files scanned but not the results."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.schemas import BIGINT, schema
from furlong.sources.store import Store
from furlong.streaming import changelog
from furlong.streaming.changelog import ChangeLog, PartitionedLog
from tests.compare import values


@pytest.fixture(autouse=True)
def merging_in_twos(monkeypatch) -> None:
    monkeypatch.setattr(changelog, "MERGE_EVERY", 2)


def commit(spark, log: ChangeLog, *batch_ids: int) -> None:
    for batch_id in batch_ids:
        log.commit(
            spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1), batch_id
        )


def scanned_folder_kinds(rows: DataFrame) -> list[str]:
    """Return the kind of each scanned folder: a single batch or a compacted run."""
    folders = {
        tuple(path.rsplit("/log/")[-1].split("/")[:2]) for path in rows.inputFiles()
    }
    return sorted(table for table, _ in folders)


def test_reads_use_longest_compacted_runs_within_batch_range(spark, store):
    def open_log() -> PartitionedLog:
        return PartitionedLog(store, "log", schema(id=BIGINT), F.col("id") % 2)

    commit(spark, open_log(), *range(7))
    assert scanned_folder_kinds(open_log().read()) == [
        "changes",
        "runs_of_2",
        "runs_of_4",
    ]
    assert values(open_log().read(), "id", "batch") == [(i, i // 2) for i in range(14)]
    range_df = open_log().read_parts([1], since=1, before=5)
    assert scanned_folder_kinds(range_df) == ["changes", "changes", "runs_of_2"]
    assert values(range_df, "id") == [3, 5, 7, 9]


def test_compaction_keeps_latest_attempt_and_retries_after_failure(
    spark, store, monkeypatch
):
    original_write = Store.write

    def fail_on_compaction(self, table, *args, **kwargs):
        if "runs_of" in table:
            raise RuntimeError("stopped by the test")
        return original_write(self, table, *args, **kwargs)

    log = ChangeLog(store, "log")
    log.commit(spark.range(0), 0)
    log.commit(spark.range(90, 99), 1)
    commit(spark, log, 1)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="by the test"
    ):
        patch.setattr(Store, "write", fail_on_compaction)
        commit(spark, log, 2)
    assert values(ChangeLog(store, "log").read(), "id") == [2, 3, 4, 5]

    commit(spark, ChangeLog(store, "log"), 2, 2)
    df = ChangeLog(store, "log").read()
    assert (scanned_folder_kinds(df), values(df, "id")) == (
        ["changes", "runs_of_2"],
        [2, 3, 4, 5],
    )
    assert len(list(store.versions("log/runs_of_2"))) == 1
    with pytest.raises(ValueError, match="batch 1 of log is merged"):
        commit(spark, ChangeLog(store, "log"), 1)


def test_compaction_skips_large_files(spark, store, monkeypatch):
    monkeypatch.setattr(changelog, "LARGE_FILE_BYTES", 1)
    commit(spark, ChangeLog(store, "log"), *range(3))
    assert [path.name for path in Path(store.path, "log").iterdir()] == ["changes"]
