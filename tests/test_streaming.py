"""Tests that streaming results are independent of batching, arrival order and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from furlong.operators.downloads import union_downloads
from furlong.plans import ingest, streams
from furlong.schemas import TABLE_SCHEMAS
from furlong.sources import filesystem
from furlong.sources.report_files import save_report_files, stream_report_files
from furlong.sources.store import Store
from furlong.streaming import changelog, records
from furlong.streaming.job import replay
from furlong.streaming.loads import RaceLoader
from furlong.streaming.records import EntityRecords, RecentForm
from tests import made_up
from tests.compare import assert_tables_equal, run_reference_sql, values
from tests.made_up import (
    SATURDAY,
    THURSDAY,
    block,
    make_download,
    make_runner_lines,
    start,
)

# The last table each job writes in a micro-batch.
LAST_WRITES = {
    "stream_race_load": "race_load_ledger/changes",
    "stream_roster_load": "roster_load_ledger/changes",
    "stream_snapshot_join": "snapshot_matches/changes",
    "stream_entity_record": "entity_records/changes",
    "stream_recent_form": "recent_form",
    "stream_winner_picks": "winner_picks/changes",
}


@pytest.mark.parametrize("name", LAST_WRITES)
def test_restarts_do_not_change_output(spark, odd_dir, store, monkeypatch, name):
    """Inject failures just before the last write of batch 1 and just after that of batch 2."""
    failure_points = {(1, "before"), (2, "after")}
    original_write = Store.write

    def fail_once(point: tuple) -> None:
        if point in failure_points:
            failure_points.remove(point)
            raise RuntimeError("stopped by the test")

    def flaky_write(self, table, df, *args, **kwargs):
        batch_id = kwargs["number"] if table == LAST_WRITES[name] else None
        fail_once((batch_id, "before"))
        written_df = original_write(self, table, df, *args, **kwargs)
        fail_once((batch_id, "after"))
        return written_df

    monkeypatch.setattr(Store, "write", flaky_write)
    job = getattr(streams, name)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, odd_dir, store.path, batches=4)
    assert_tables_equal(
        job(spark, odd_dir, store.path, batches=4), run_reference_sql(name, odd_dir)
    )


@pytest.mark.parametrize("name", LAST_WRITES)
def test_ingests_file_appended_to_single_file_table(
    spark, odd_dir, tmp_path, run_ahead, name
):
    def run_in_two_increments(job_name: str):
        job_dir = tmp_path / job_name
        for increment in range(2):
            for table in TABLE_SCHEMAS:
                arrow_table = pq.read_table(f"{odd_dir}/{table}.parquet")
                split_index = (
                    len(arrow_table) if table == "tree_nodes" else len(arrow_table) // 2
                )
                (job_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
                chunk = (
                    arrow_table[split_index:]
                    if increment
                    else arrow_table[:split_index]
                )
                pq.write_table(
                    chunk, job_dir / f"{table}.parquet" / f"{increment}.parquet"
                )
            result_df = getattr(streams, job_name)(
                spark, str(job_dir), str(job_dir / "output"), batches=1
            )
        return result_df

    assert_tables_equal(
        run_ahead(run_in_two_increments), run_reference_sql(name, odd_dir)
    )


def test_rejects_replaced_source_table_without_double_counting(spark, tmp_path, store):
    source = Store(spark, str(tmp_path / "input"))
    starts_df = made_up.table(spark, "race_starts", [start(1, horse_name="가")])
    source.write("race_starts", starts_df)
    streams.stream_recent_form(spark, source.path, store.path)
    source.write("race_starts", starts_df)
    with pytest.raises(ValueError, match="race_starts was replaced"):
        streams.stream_recent_form(spark, source.path, store.path)
    assert values(RecentForm(store).read(), "name", "run_sum") == [("가", 1)]


def test_batches_are_bounded_by_bytes(spark, tmp_path, store):
    source = Store(spark, str(tmp_path / "input"))
    batch_sizes = []
    source.write("numbers", spark.range(40, numPartitions=4), "json")
    stream_df = replay(source, "numbers", store, batches=1, batch_bytes=1)
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.path}/progress"
    )
    batch_writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    batch_writer.trigger(availableNow=True).start().awaitTermination()
    assert batch_sizes == [10] * 4


def test_files_within_batch_size_are_streamed_in_place(spark, tmp_path, store):
    source = Store(spark, str(tmp_path / "input"))
    ids_per_batch = []

    def process_available() -> None:
        stream_df = replay(source, "race_starts", store, batches=2)
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{store.path}/progress"
        )
        batch_writer = writer.foreachBatch(
            lambda batch_df, _: ids_per_batch.append(values(batch_df, "id"))
        )
        batch_writer.trigger(availableNow=True).start().awaitTermination()
        assert stream_df.columns == TABLE_SCHEMAS["race_starts"].names

    starts = [start(i, SATURDAY + timedelta(weeks=14 * i)) for i in range(3)]
    source.write("race_starts", made_up.table(spark, "race_starts", starts))
    process_available()
    assert len(ids_per_batch) > 1
    # The first run fixes the source path, so a later file is read in place even if it exceeds
    # the batch size.
    partition_dir = next(Path(source.latest("race_starts").path).glob("*=*"))
    made_up.write_file(
        partition_dir / "late.parquet",
        "race_starts",
        list(map(start, range(3, 20_000))),
    )
    process_available()
    assert sorted(sum(ids_per_batch, [])) == list(range(20_000))
    assert not Path(store.path, "race_starts_inbox", "rows").exists()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a table's input directory and runs a job on them."""

    def append_and_process(job, table: str, *rows: dict):
        input_dir = tmp_path / table
        made_up.write_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows
        )
        job.catch_up(
            spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(input_dir))
        )
        return job

    return append_and_process


def test_only_newer_download_replaces_loaded_report(store, deliver):
    def ingest_and_get_horses(*downloads):
        job = deliver(RaceLoader(store), "race_reports", *downloads)
        return values(job.read("live_race_starts"), "horse_name")

    final_report = make_download(2, block(make_runner_lines(1, 1, "확정")))
    assert ingest_and_get_horses(final_report) == ["확정"]
    assert ingest_and_get_horses(
        make_download(1, block(make_runner_lines(1, 2, "초안"))), make_download(3, None)
    ) == ["확정"]
    assert ingest_and_get_horses(final_report) == ["확정"]
    assert ingest_and_get_horses(make_download(4, "<html>503</html>")) == []


def test_incremental_file_load_matches_batch_load(spark, tmp_path, store):
    # The second increment amends one date and backfills an earlier one, which renumbers all rows.
    increments = [
        [
            make_download(1, block(make_runner_lines(1, 1, "초안"))),
            make_download(2, block(make_runner_lines(1, 1, "끝")), meet=2),
        ],
        [
            make_download(3, block(make_runner_lines(1, 2, "확정"))),
            make_download(4, block(make_runner_lines(1, 1, "앞")), THURSDAY),
        ],
    ]
    for increment in increments:
        race_reports_df = made_up.table(spark, "race_reports", increment)
        downloads_df = union_downloads(
            race_reports_df, made_up.table(spark, "roster_reports", [])
        )
        save_report_files(downloads_df, str(tmp_path / "input" / "report_files"))
        job = RaceLoader(store)
        job.catch_up(
            stream_report_files(spark, f"{tmp_path}/input/report_files/race_reports")
        )
    batch_input_dir = made_up.write_tables(
        tmp_path / "all", race_reports=sum(increments, [])
    )
    assert_tables_equal(
        job.numbered()["race_starts"], ingest.race_report_load(spark, batch_input_dir)
    )
    assert values(store.read("live_race_starts/changes"), "report_id") == [3, 4]


def test_empty_input_yields_empty_output_and_does_not_skip_later_rows(
    spark, store, tmp_path, deliver
):
    (tmp_path / "race_starts").mkdir()
    empty_stream_df = spark.readStream.schema(TABLE_SCHEMAS["race_starts"]).parquet(
        str(tmp_path / "race_starts")
    )
    job = EntityRecords(store)
    job.catch_up(empty_stream_df)
    assert job.read().isEmpty()
    assert values(
        deliver(job, "race_starts", start(1, horse_name="가")).read(), "name"
    ) == ["가"]


def test_name_correction_retracts_counts_and_last_day(store, deliver):
    def ingest_and_get_records(*starts):
        job = deliver(EntityRecords(store), "race_starts", *starts)
        return values(job.read(), "name", "runs", "win_cnt", "last_day")

    sunday = SATURDAY + timedelta(days=1)
    first = start(1, SATURDAY, start_number=1, jockey_name="가", goal_number=2)
    second = start(5, sunday, start_number=1, jockey_name="가", goal_number=1)
    assert ingest_and_get_records(first, second) == [("가", 2, 1, sunday)]
    corrected = [("가", 1, 0, SATURDAY), ("나", 1, 1, sunday)]
    assert ingest_and_get_records(second | {"id": 9, "jockey_name": "나"}) == corrected
    assert ingest_and_get_records(second | {"id": 7, "jockey_name": "다"}) == corrected
    assert (
        ingest_and_get_records(first | {"id": 2, "jockey_name": None}) == corrected[1:]
    )


def test_dates_with_only_null_names_still_advance_window(store, deliver):
    def ingest_and_get_names(*rides):
        starts = [
            start(
                random.getrandbits(40),
                SATURDAY + timedelta(days=day_offset),
                jockey_name=name,
            )
            for day_offset, name in rides
        ]
        return values(
            deliver(RecentForm(store, days=2), "race_starts", *starts).read(), "name"
        )

    assert ingest_and_get_names((0, "가"), (1, "나")) == ["가", "나"]
    assert ingest_and_get_names((2, None)) == ["나"]
    assert ingest_and_get_names((0, "다"), (1, "라")) == ["나", "라"]
    assert store.read("recent_form_state").select("race_date").distinct().count() == 2


def test_late_batch_reads_and_rewrites_only_affected_partitions(
    store, deliver, monkeypatch
):
    def make_start(partition_index: int, row_id: int, **overrides) -> dict:
        race_date = SATURDAY + timedelta(
            weeks=changelog.WEEKS_PER_PART * partition_index
        )
        return start(
            row_id,
            race_date,
            start_number=1,
            jockey_name=f"기수{partition_index}",
            **overrides,
        )

    deliver(EntityRecords(store), "race_starts", *[make_start(i, i) for i in range(20)])
    existing_partitions = set(Path(store.path).rglob("part=*"))
    read_paths = []
    original_read_files = changelog.read_files

    def spy_read_files(spark, paths, *args):
        read_paths.extend(paths)
        return original_read_files(spark, paths, *args)

    monkeypatch.setattr(changelog, "read_files", spy_read_files)
    job = deliver(EntityRecords(store), "race_starts", make_start(3, 99, goal_number=1))
    new_partitions = set(Path(store.path).rglob("part=*")) - existing_partitions
    assert len(existing_partitions) > 30 and len(read_paths) == len(new_partitions) == 2
    assert values(job.read().filter("win_cnt = 1"), "name", "runs") == [("기수3", 1)]
    assert job.read().count() == 20


def test_batch_writes_only_changed_entities_without_relisting_old_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(records, "SNAPSHOT_EVERY", 3)
    job = EntityRecords(store)
    listed_dirs = []
    original_children = filesystem.children

    def spy_children(spark, folder):
        listed_dirs.append(folder)
        return original_children(spark, folder)

    for batch_id, jockey_ids in enumerate([range(200), [1, 2], [2], [3], [1]]):
        if batch_id == 1:
            monkeypatch.setattr(filesystem, "children", spy_children)
        starts = [
            start(1_000 * batch_id + jockey_id, jockey_name=f"기수{jockey_id}")
            for jockey_id in jockey_ids
        ]
        job.apply_batch(made_up.table(spark, "race_starts", starts), batch_id)
    assert len(listed_dirs) == len(set(listed_dirs))
    written_df = spark.read.parquet(
        f"{store.path}/entity_records", recursiveFileLookup=True
    )
    batch_sizes = values(written_df.groupBy("batch").count(), "batch", "count")
    assert batch_sizes == [(0, 200), (1, 2), (2, 1), (3, 200), (4, 1)]
    current_df = EntityRecords(store).read()
    assert values(current_df.filter("runs > 1"), "name", "runs") == [
        ("기수1", 3),
        ("기수2", 3),
        ("기수3", 2),
    ]
    assert current_df.count() == 200
