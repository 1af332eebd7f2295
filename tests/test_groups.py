"""Test row numbering, first-row selection and joins for groups that span multiple partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from furlong.operators.groups import GROUP_LIMIT_SETTING, flag_first
from furlong.operators.joins import Lookup, fits_broadcast, join_lookups
from furlong.operators.numbering import (
    SLICE,
    with_range_slices,
    numbered,
    rank_within_groups,
    with_offsets,
)
from tests.compare import assert_tables_equal, values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows():
    rng = random.Random(3)
    keys = rng.sample(range(-(2**60), 2**60), 900)
    return [
        (rng.choice([5, 5, rng.randrange(40)]), key, rng.randrange(4)) for key in keys
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "team int, key bigint, amount int")


def test_offsets_accumulate_across_slices(rows, table):
    totals, expected = Counter(), []
    for team, key, amount in sorted(rows):
        expected.append((team, key, totals[team]))
        totals[team] += amount
    actual_df = with_offsets(
        table, ["key"], {"before": F.col("amount")}, within=["team"]
    )
    assert values(actual_df, "team", "key", "before") == expected


def test_large_group_is_split_across_slices(table):
    sizes = values(
        with_range_slices(table, ["team", "key"]).groupBy(SLICE).count(), "count"
    )
    assert len(sizes) == 8
    assert max(sizes) < table.where("team = 5").count() / 3


def test_row_numbers_are_consecutive(rows, table):
    sorted_keys = sorted((key for _, key, _ in rows), reverse=True)
    actual_df = numbered(table, [F.desc("key")], "number")
    assert values(actual_df, "number", "key") == list(enumerate(sorted_keys, start=1))


def test_ranks_are_independent_of_group_size_limit(table, configure):
    order_by = [F.desc("amount"), "key"]
    single_window_df = rank_within_groups(table, order_by, "rank", ["team"])
    configure({GROUP_LIMIT_SETTING: 100})
    assert_tables_equal(
        rank_within_groups(table, order_by, "rank", ["team"]), single_window_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, configure, how):
    # Cover keys skewed on the left, the right or both sides, with and without matches.
    left_keys = [1] * 30 + [2] + [3] * 20 + [4] * 30 + [None] * 30 + [6, 7]
    right_keys = [1] + [2] * 30 + [3] * 20 + [5] * 30 + [None] * 30 + [6, 8]
    left_df = spark.createDataFrame(list(enumerate(left_keys)), "id int, team int")
    right_df = spark.createDataFrame(
        list(enumerate(right_keys)), "entry int, team bigint"
    )
    configure({GROUP_LIMIT_SETTING: 1})
    salted_df = join_lookups(left_df, [Lookup(right_df, ["team"], how, row_id="entry")])
    assert_tables_equal(salted_df, left_df.join(right_df, "team", how))


def test_equally_frequent_hot_keys_are_all_salted(spark, configure):
    configure(
        {
            GROUP_LIMIT_SETTING: 2,
            "spark.sql.shuffle.partitions": 600,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(10_000, numPartitions=1).withColumn("team", F.col("id") % 500)
    teams_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS team", "-id AS label"
    )
    joined_df = join_lookups(df, [Lookup(teams_df, ["team"])]).withColumn(
        "task", F.spark_partition_id()
    )
    actual = joined_df.toPandas()
    assert sorted(actual["id"]) == list(range(10_000))
    assert (actual["label"] == -(actual["id"] % 500)).all()
    assert actual.groupby("team")["task"].nunique().min() > 1


def test_broadcast_lookup_skips_skew_detection(spark, configure):
    teams_df = spark.range(100).toDF("team")
    unreadable_df = spark.range(1).withColumn(
        "team", F.raise_error("read").cast("bigint")
    )
    join_lookups(
        unreadable_df, [Lookup(teams_df, ["team"], small=fits_broadcast(teams_df))]
    )
    for threshold in (-1, 799):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        assert not fits_broadcast(teams_df)


def test_large_lookup_after_small_lookup_is_still_salted(spark, configure):
    configure({GROUP_LIMIT_SETTING: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(800, numPartitions=1).selectExpr(
        "id", "id AS gate", "least(id, 1) AS team"
    )
    gates_df = spark.range(800).toDF("gate")
    teams_df = spark.range(2).toDF("team")
    joined_df = join_lookups(
        df, [Lookup(gates_df, ["gate"], small=True), Lookup(teams_df, ["team"])]
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_flag_first_marks_exactly_one_duplicate(spark):
    df = spark.createDataFrame(
        [(1, 5)] * 20 + [(1, 6), (None, 7)], "team int, cost int"
    )
    flagged_df = flag_first(df.repartition(4), ["team"], F.col("cost"), "first")
    assert flagged_df.count() == 22
    assert values(flagged_df.where("first = 1"), "cost", "team") == [(5, 1), (7, None)]
