"""Tests that the table layout enables partition pruning and a shuffle-free horse join."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from furlong.operators import extract
from furlong.operators.groups import GROUP_LIMIT_SETTING
from furlong.periods import HELD_OUT
from furlong.plans import storage
from furlong.sources import layout
from furlong.sources.counts import RowCounts
from furlong.sources.store import Store
from tests import made_up, volumes
from tests.compare import assert_tables_equal, run_reference_sql, values
from tests.made_up import snapshot, corrupt_files, start


def get_query_plan(rows, capsys) -> str:
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("buckets", [0, 2])
def test_period_filter_prunes_start_and_snapshot_partitions(
    spark, store, configure, capsys, buckets
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, layout.BUCKETS_SETTING: buckets}
    )
    days = [date(year, month, 15) for year in (2021, 2022, 2023) for month in (2, 8)]
    starts = [
        start(i, day, horse_name="가", jockey_name="가") for i, day in enumerate(days)
    ]
    late_start = starts[3] | {"id": 9, "round": starts[4]["round"]}
    snapshots = [
        snapshot(i, "가", day, grade="국5", weight_1=i + 1)
        for i, day in enumerate(days)
    ]
    rows_by_table = dict.fromkeys(layout.BUCKET_KEYS, snapshots) | {
        "race_starts": [*starts, late_start]
    }
    store.write_all(
        {name: made_up.table(spark, name, rows) for name, rows in rows_by_table.items()}
    )

    required_paths = re.compile(r"quarter=2022|snapshots/.*quarter=2023-01")
    files = list(Path(store.path).rglob("part-*.parquet"))
    assert len(files) >= 24
    corrupt_files(file for file in files if not required_paths.search(str(file)))
    extract_df = extract.training_extract(*store.in_period(HELD_OUT))
    assert values(extract_df, "id", "jockey_weight") == [(2, 3), (3, 4), (9, 5)]
    assert (
        get_query_plan(extract_df, capsys).count("dynamicpruningexpression(quarter")
        >= 3
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read("race_starts").collect()


def test_bucketed_horse_join_avoids_shuffle(
    spark, tiny_dir, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    tables = Store(spark, str(tmp_path / "the owner's tables"))
    storage.bucketed_extract(spark, tiny_dir, tables.path, buckets=3)
    # Simulate a new Spark application, which starts with an empty catalog.
    for table in spark.sql("SHOW TABLES LIKE 'furlong_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")

    extract_df = extract.training_extract(
        tables.read("race_starts"), tables.snapshots()
    )
    plan = get_query_plan(extract_df, capsys)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "trainer",
        "jockey",
    ]
    assert plan.count("SortMergeJoin") == 3 and plan.count("Bucketed: true") == 4
    assert_tables_equal(extract_df, run_reference_sql("training_extract", tiny_dir))


def test_table_with_skewed_key_is_not_bucketed(spark, store, configure):
    configure({GROUP_LIMIT_SETTING: 20})
    uniform = [start(i, horse_name=f"말{i}") for i in range(200)]
    skewed = uniform + [start(-i, horse_name="말") for i in range(1, 101)]
    for starts, expected_buckets in ((uniform, 8), (skewed, 0)):
        counts = RowCounts(loaded=F.lit(True))
        df = made_up.table(spark, "race_starts", starts)
        store.write("race_starts", df, counts=counts, buckets=8)
        assert store.latest("race_starts").buckets == expected_buckets
        assert counts.get() == {"loaded": len(starts)}
        assert_tables_equal(store.read("race_starts"), df)


def test_bucketed_write_shuffles_fewer_bytes_than_repartition(spark, store):
    template_df = made_up.table(spark, "race_starts", [start(1)])
    keys_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id",
        "concat('말', id % 999) AS horse_name",
        "date'2020-01-01' + int(id % 300) AS current_day",
    )
    df = keys_df.crossJoin(F.broadcast(template_df.drop(*keys_df.columns))).select(
        *template_df.columns
    )
    baseline_bytes = volumes.measure_shuffle_write_bytes(
        spark, lambda: store.write("plain", df.repartition(4, "id"))
    )
    bucketed_bytes = volumes.measure_shuffle_write_bytes(
        spark, lambda: store.write("race_starts", df, buckets=4)
    )
    assert 0 < bucketed_bytes < baseline_bytes / 2
    assert len(list(Path(store.latest("race_starts").path).rglob("part-*"))) == 4 * 4
    assert_tables_equal(store.read("race_starts"), df)


def test_compression_defaults_to_zstd_and_can_be_overridden(spark, store):
    for codec, options in (("zstd", {}), ("snappy", {"compression": "snappy"})):
        files = store.write("numbers", spark.range(3), **options).inputFiles()
        assert files and all(file.endswith(f".{codec}.parquet") for file in files)
