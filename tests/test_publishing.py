"""Tests that publishing updates only the dates whose reports changed, even if interrupted."""

from datetime import date
from pathlib import Path

import pytest

from furlong.operators.downloads import union_downloads
from furlong.periods import HELD_OUT
from furlong.plans import ingest, publishing, streams
from furlong.plans.publisher import Publisher
from furlong.sources.formats import write_files
from furlong.sources.report_files import save_report_files
from furlong.sources.store import Store
from tests import made_up
from tests.compare import assert_tables_equal, values
from tests.made_up import (
    SATURDAY,
    THURSDAY,
    block,
    make_download,
    make_runner_lines,
    corrupt_files,
)

LATER_DATE = date(2022, 3, 5)


def make_race_downloads(spark, *races: dict):
    empty_rosters_df = made_up.table(spark, "roster_reports", [])
    return union_downloads(
        made_up.table(spark, "race_reports", races), empty_rosters_df
    )


def data_file_mtimes(store: Store) -> dict[Path, int]:
    files = Path(store.path, "race_starts", "rows").rglob("*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


def race(*horses: str) -> str:
    return block(
        *[
            make_runner_lines(gate, gate, horse)
            for gate, horse in enumerate(horses, start=1)
        ]
    )


def test_publish_reads_and_writes_only_changed_partitions(spark, store):
    publisher = Publisher(store)
    downloads = [
        make_download(1, race("가", "나")),
        make_download(2, race("다"), LATER_DATE),
        make_download(3, race("라"), LATER_DATE, meet=2),
    ]
    publisher.publish_downloads(make_race_downloads(spark, *downloads))
    corrupt_files(
        file for file in data_file_mtimes(store) if str(SATURDAY) in str(file)
    )
    mtimes_before = data_file_mtimes(store)

    stale = make_download(0, race("옛"))
    amended = make_download(4, race("마", "바"), LATER_DATE)
    publisher.publish_downloads(make_race_downloads(spark, *downloads, stale, amended))
    mtimes_after = data_file_mtimes(store)
    assert mtimes_before.items() < mtimes_after.items()
    assert {file.parent.name for file in mtimes_after.keys() - mtimes_before} == {
        f"current_day={LATER_DATE}"
    }
    holdout_df, _ = store.in_period(HELD_OUT)
    expected = [(3, 2, "마"), (4, 2, "바"), (5, 3, "라")]
    assert values(holdout_df, "id", "round_detail", "horse_name") == expected
    counts_df = store.read("load_counts").filter("table_name = 'race_starts'")
    assert values(counts_df, "outcome", "n_rows") == [
        ("carried_over", 1),
        ("loaded", 2),
    ]

    # An error page empties the earlier date, renumbering the later one without rewriting its files.
    publisher.publish_downloads(
        make_race_downloads(spark, make_download(5, "<html>503</html>"))
    )
    assert data_file_mtimes(store) == mtimes_after
    assert values(publisher.table("race"), "id", "report_id") == [
        (1, 4),
        (2, 4),
        (3, 3),
    ]
    assert values(
        publisher.ledger(), "run", "report_date", "rows_before", "rows_after"
    ) == [
        (1, SATURDAY, 0, 2),
        (1, LATER_DATE, 0, 2),
        (2, LATER_DATE, 2, 3),
        (3, SATURDAY, 2, 0),
    ]

    paths_before = set(Path(store.path).rglob("*"))
    Publisher(store).publish_downloads(make_race_downloads(spark, *downloads, stale))
    assert set(Path(store.path).rglob("*")) == paths_before
    with pytest.raises(ValueError, match="days that get replaced"):
        streams.stream_recent_form(spark, store.path)


def test_incremental_ingest_reads_only_new_files_and_matches_batch_load(
    spark, tmp_path, store
):
    # The second batch amends one date and backfills an earlier one, shifting all sequence numbers.
    batches = [
        [
            make_download(1, race("초안")),
            make_download(2, race("끝"), meet=2),
            make_download(6, race("뒤"), LATER_DATE),
        ],
        [
            make_download(3, race("확정", "둘째")),
            make_download(4, race("앞"), THURSDAY),
        ],
    ]
    reports_dir = tmp_path / "input" / "report_files"
    for batch in batches:
        corrupt_files(reports_dir.rglob("*.txt"))
        save_report_files(make_race_downloads(spark, *batch), str(reports_dir))
        (
            reports_dir / "race_reports" / "2019-07" / f"{SATURDAY}_7_7_0_race.txt"
        ).write_bytes(b"\xff")
        starts_df = publishing.incremental_ingest(
            spark, str(tmp_path / "input"), store.path
        )
    full_load_dir = made_up.write_tables(
        tmp_path / "all", race_reports=sum(batches, [])
    )
    assert_tables_equal(starts_df, ingest.race_report_load(spark, full_load_dir))
    assert sum(str(LATER_DATE) in str(file) for file in data_file_mtimes(store)) == 1
    assert values(Publisher(store).rejected_files(), "report_id", "reason") == [
        (7, "undecodable")
    ]


def test_read_days_rejects_table_not_partitioned_by_day(spark, store):
    store.write("race_starts", made_up.table(spark, "race_starts", [made_up.start(1)]))
    with pytest.raises(ValueError, match="not stored by day"):
        store.read_days("race_starts", store.read("race_starts").schema)


def test_publish_numbers_rows_and_splits_skewed_dates_in_one_shuffle(
    spark, store, configure, many_partitions, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("furlong.plans.publisher.DAY_TASK_ROWS", 4)

    def explain_and_write(df, path, *args, **options):
        if "/race_starts/rows/" in path:
            df.explain()
        write_files(df, path, *args, **options)

    monkeypatch.setattr("furlong.sources.store.write_files", explain_and_write)
    large_day_reports = [
        make_download(meet, race("가", "나"), meet=meet) for meet in range(1, 9)
    ]
    small_day_reports = [
        make_download(10 + meet, race("다"), LATER_DATE, meet=meet)
        for meet in (1, 2, 3)
    ]
    Publisher(store).publish_downloads(
        make_race_downloads(spark, *large_day_reports, *small_day_reports)
    )
    assert capsys.readouterr().out.count("Exchange") == 1
    partition_dirs = [file.parent.name for file in data_file_mtimes(store)]
    assert (
        partition_dirs.count(f"current_day={LATER_DATE}")
        == 1
        < partition_dirs.count(f"current_day={SATURDAY}")
    )
    report_ids = [*sorted(2 * list(range(1, 9))), 11, 12, 13]
    assert values(Publisher(store).table("race"), "id", "report_id") == list(
        enumerate(report_ids, 1)
    )
