"""Test that block-based joins and sorts match standard Spark results. All data is synthetic."""

import random
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from furlong.operators import blocks, extract, features, history
from furlong.operators.groups import GROUP_LIMIT_SETTING
from furlong.operators.joins import Lookup, join_by_period
from furlong.plans import datasets
from furlong.schemas import KINDS
from furlong.sources.store import Store
from tests import volumes
from tests.compare import assert_tables_equal, shuffle_column_counts, run_reference_sql


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize(("limit", "parquet_rows"), [(20_000, 1_000), (40, 5)])
def test_join_by_period_matches_standard_joins(
    spark, configure, monkeypatch, limit, parquet_rows
):
    configure({GROUP_LIMIT_SETTING: limit})
    monkeypatch.setattr(blocks, "_PARQUET_ROWS", parquet_rows)
    rng = random.Random(1)
    names = [None, "", "가", "가 ", "b"]
    weeks = [None, *range(-3, 30)]

    def make_random_df(n_rows, schema, weeks):
        rows = [(i, rng.choice(weeks), rng.choice(names)) for i in range(n_rows)]
        return spark.createDataFrame(rows, schema)

    df = make_random_df(500, "id int, week int, name string", weeks + [7] * 10)
    required_df = make_random_df(300, "a int, week bigint, name string", weeks)
    optional_df = make_random_df(
        90, "b int, week int, name string", weeks[:15]
    ).withColumn("c", F.struct("b"))
    join_keys = ["name", "week"]
    lookups = [
        Lookup(required_df, join_keys, "inner", "a"),
        Lookup(optional_df, join_keys, "left", "b"),
    ]
    actual_df = join_by_period(df, lookups, "week")
    inner_df = df.join(required_df, join_keys)
    columns = ["id", *join_keys, "a", "b", "c.b AS nested"]
    assert_tables_equal(
        actual_df.selectExpr(columns),
        inner_df.join(optional_df, join_keys, "left").selectExpr(columns),
    )


def test_extract_does_not_shuffle_wide_rows(spark, odd_dir):
    extract_df = datasets.read_extract(Store(spark, odd_dir))
    assert max(shuffle_column_counts(extract_df)) <= 4
    assert_tables_equal(extract_df, run_reference_sql("training_extract", odd_dir))


def test_feature_table_does_not_shuffle_wide_rows(spark, odd_dir):
    assert max(shuffle_column_counts(datasets.start_features(spark, odd_dir))) <= 10


@pytest.mark.parametrize("most", [2_000_000, 16])
def test_history_join_by_day_matches_join_by_name(spark, odd_dir, monkeypatch, most):
    monkeypatch.setattr(history, "MOST_PERIOD_ROWS", most)
    results_df = extract.as_results(Store(spark, odd_dir).read("race_starts"))
    history_df = features.build_entity_history(results_df).checkpoint()
    columns = {kind: features.history_feature_names(kind) for kind in KINDS}
    columns["jockey"]["pre_race_date"] = "pre_jockey_race_date"
    assert_tables_equal(
        history.history_join_by_day(results_df, history_df, columns),
        history.join_history(results_df, history_df, columns),
    )


@pytest.mark.parametrize(
    ("key", "in_blocks"), [("hash(id) % 700", True), ("least(id, 9)", False)]
)
def test_sort_uses_blocks_unless_keys_are_skewed(
    spark, configure, monkeypatch, key, in_blocks
):
    configure({GROUP_LIMIT_SETTING: 100})
    monkeypatch.setattr(blocks, "TASK_ROWS", 300)
    df = spark.range(2_000).selectExpr(
        f"{key} AS key", *[f"id AS c{i}" for i in range(6)]
    )
    sorted_df = blocks.sort_by_integer_key(df, "key")
    assert (max(shuffle_column_counts(sorted_df)) <= 4) == in_blocks
    actual = sorted_df.collect()
    assert [row.key for row in actual] == sorted(row.key for row in actual)
    assert sorted(actual) == sorted(df.collect())


def test_clustering_similar_rows_reduces_block_size(spark):
    count_exprs = [
        f"if(hash(id) < 0, 0, pmod(hash(id, {i}), 50)) AS c{i}" for i in range(20)
    ]
    df = spark.range(5_000, numPartitions=1).selectExpr(
        "1 AS day", "hash(id) < 0 kind", *count_exprs
    )
    partition_plan = blocks.plan_partitions([df], F.col("day"))
    unclustered_df, clustered_df = (
        blocks.cogroup_by_period(
            [df], partition_plan, lambda table: [table], df.schema, cluster_by
        )
        for cluster_by in ([], ["kind"])
    )
    sizes = [
        volumes.measure_shuffle_write_bytes(spark, result.toArrow)
        for result in (clustered_df, unclustered_df)
    ]
    assert 0 < sizes[0] < 0.9 * sizes[1]
    assert sorted(clustered_df.collect()) == sorted(df.collect())


@pytest.mark.parametrize(("n_rows", "most_bytes"), [(500, 1.45), (1_500, 1.25)])
def test_block_codec_encodes_small_integers_compactly(n_rows, most_bytes):
    rng, (encode, decode) = random.Random(1), blocks._make_block_codec()
    counts = pa.table(
        {f"count_{i}": rng.choices(range(250), k=n_rows) for i in range(30)}
    )
    assert len(encode(counts)) < most_bytes * n_rows * counts.num_columns
    assert decode(encode(counts)).equals(counts)


@pytest.mark.parametrize("n_rows", [3, 3_000])
def test_block_codec_round_trips_nulls_and_extreme_values(n_rows):
    rng, (encode, decode) = random.Random(1), blocks._make_block_codec()
    columns = {
        "missing": pa.nulls(n_rows, pa.int32()),
        "extreme": pa.array(
            rng.choices([None, -(2**63), 2**63 - 1], k=n_rows), pa.int64()
        ),
        "tiny": pa.array(rng.choices([None, -128, 127], k=n_rows), pa.int8()),
    }
    for table in (
        pa.table(columns),
        pa.table({**columns, "nested": [{"a": 1}] * n_rows}),
    ):
        assert decode(encode(table.slice(1))).equals(table.slice(1))
