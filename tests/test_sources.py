"""Round-trip and failure recovery tests for data sources."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from furlong.operators.downloads import union_downloads
from furlong.plans import ingest
from furlong.sources import file_list, filesystem, report_files
from furlong.sources.store import Store
from tests import made_up
from tests.compare import assert_tables_equal, values
from tests.made_up import SATURDAY, block, make_runner_lines, start


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_edge_case_values_round_trip(spark, store, file_format):
    names = [
        None,
        "",
        " ",
        " 가람 ",
        "a,b",
        '"',
        '""',
        'a\\"',
        "a\nb",
        "\r\n",
        "\r",
        "#1",
        "null",
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, math.nan, math.inf, -math.inf]
    df = spark.createDataFrame(
        [(name, i, numbers[i % 6], SATURDAY, name) for i, name in enumerate(names)],
        "first string, id bigint, odds double, day date, last string",
    )
    assert_tables_equal(store.write("awkward", df, file_format), df)


def test_reads_plain_csv_file_as_table(spark, tmp_path):
    (tmp_path / "given.csv").write_text("id,name,odds\n1,가람,2.5\n2,,\n", "utf-8")
    df = Store(spark, str(tmp_path)).read("given")
    assert values(df, "id", "name", "odds") == [(1, "가람", 2.5), (2, None, None)]


def test_sorted_export_preserves_order_across_files(spark, store, many_partitions):
    store.write("ordered", spark.range(500).repartition(5).orderBy("id"), "csv")
    files = sorted(Path(store.latest("ordered").path).glob("*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert len(files) > 1 and lines == [str(number) for number in range(500)]


def test_failed_write_preserves_previous_version(spark, store):
    store.write("numbers", spark.range(3))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        store.write("numbers", failing_df)
    uncommitted_dir = Path(store.path, "numbers", "00000007-0123456789ab.parquet")
    made_up.write_file(uncommitted_dir / "part-0.parquet", "race_starts", [start(99)])
    assert values(store.read("numbers"), "id") == [0, 1, 2]


def test_write_can_overwrite_its_source_table(spark, store):
    store.write("numbers", spark.range(3))
    store.write("numbers", store.read("numbers").filter("id > 0"))
    assert values(store.read("numbers"), "id") == [1, 2]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="race_starts"):
        store.read("race_starts")


def test_downloads_round_trip_through_report_files(spark, odd_dir, tmp_path):
    source = Store(spark, odd_dir)
    report_dir = tmp_path / "saved reports"
    downloads_df = union_downloads(
        source.read("race_reports"), source.read("roster_reports")
    )
    expected_df = downloads_df.filter("body != ''").distinct()
    assert (
        report_files.save_report_files(downloads_df, str(report_dir))
        == expected_df.count()
    )
    saved_bodies = sorted(
        file.read_bytes().decode() for file in report_dir.rglob("*") if file.is_file()
    )
    assert saved_bodies == sorted(values(expected_df, "body"))
    assert_tables_equal(
        report_files.read_report_files(spark, str(report_dir)).drop("charset"),
        expected_df,
    )


@pytest.fixture
def archive(tmp_path):
    """Create an archive of 12 reports across three months, plus files that should be ignored."""
    for month in range(1, 4):
        month_dir = tmp_path / "my archive" / "race_reports" / f"2020-0{month}"
        month_dir.mkdir(parents=True)
        for i in range(4):
            name = f"2020-0{month}-04_{i}_{month}{i}_0_race.txt"
            (month_dir / name).write_text("x" * month)
        for name, content in {
            "empty.txt": "",
            ".hidden.txt": "x",
            "notes.md": "x",
        }.items():
            (month_dir / name).write_text(content)
    return str(tmp_path / "my archive")


def test_report_files_are_not_listed_on_driver(spark, archive, monkeypatch):
    listed_dirs = []
    original_subfolders = filesystem.subfolders

    def spy_subfolders(spark, folder):
        listed_dirs.append(Path(folder).name)
        return original_subfolders(spark, folder)

    monkeypatch.setattr(report_files, "subfolders", spy_subfolders)
    manifest_df = report_files.list_report_files(spark, archive)
    assert (
        listed_dirs == ["my archive", "race_reports"] and not manifest_df.inputFiles()
    )
    expected = [(10 * month + i, month) for month in range(1, 4) for i in range(4)]
    assert values(manifest_df, "report_id", "length") == expected


def test_falls_back_to_spark_reader_for_unsupported_pyarrow_scheme(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(file_list, "_BATCH_BYTES", 2)
    pyarrow_df = report_files.read_report_files(spark, archive)
    monkeypatch.setitem(file_list._PYARROW_SCHEMES, "file", "unknown")
    assert pyarrow_df.count() == 12
    assert_tables_equal(report_files.read_report_files(spark, archive), pyarrow_df)


def test_invalid_report_filename_error_includes_filename(spark, archive):
    Path(archive, "race_reports", "2020-01", "draft.txt").write_text("x")
    with pytest.raises(Exception, match="draft.txt is not named like a report file"):
        report_files.list_report_files(spark, archive).collect()


def test_decodes_legacy_encoding_and_quarantines_undecodable_files(
    spark, tmp_path, store
):
    body = block(make_runner_lines(1, 1, "똠방"))
    month_dir = tmp_path / "report_files" / "race_reports" / "2019-07"
    month_dir.mkdir(parents=True)
    for i, charset in enumerate(["utf-8", "cp949", "utf-16"]):
        (month_dir / f"{SATURDAY}_{i}_{i}_0_race.txt").write_bytes(body.encode(charset))
    files_df = ingest.archive_load(spark, str(tmp_path), store.path)
    expected = [(0, "UTF-8", body, 1), (1, "CP949", body, 1), (2, None, None, 0)]
    assert values(files_df, "report_id", "charset", "text", "n_rows") == expected
    assert values(store.read("race_starts"), "horse_name") == ["똠방"] * 2
    assert values(store.read("file_rejects"), "report_id", "reason") == [
        (2, "undecodable")
    ]


def test_hadoop_schemes_are_mapped_for_pyarrow():
    assert file_list.to_pyarrow_uri("s3a://example/a:b") == "s3://example/a:b"
    assert file_list.to_pyarrow_uri("hdfs://example/a") == "hdfs://example/a"
