"""Tests that joins spread a hot key (a source, hub or duplicate group) across partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm import candidates, frames, mixing
from furlong.llm.components import with_component
from tests.llm import corpus

N_ROWS = 30_000


@pytest.fixture(autouse=True)
def shuffled_joins(configure, many_partitions) -> None:
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def assert_complete_and_balanced(rows: DataFrame) -> None:
    partition_sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 3


def test_source_join_balances_null_sources(spark):
    source = F.when(F.col("id") < 10, "a").alias("source")
    sizes = spark.range(N_ROWS, numPartitions=1).select(
        F.col("id").alias("doc_id"), source
    )
    sources = corpus.table(
        spark, [("a", True), (None, False)], "source string, named boolean"
    )
    joined = mixing._join_sources(sizes, sources)
    assert_complete_and_balanced(
        joined.filter(F.col("named") != (F.col("doc_id") >= 10))
    )


def test_pair_join_balances_hub_item(spark):
    items = spark.range(N_ROWS + 1, numPartitions=1).withColumn("size", F.col("id") + 1)
    pairs = items.filter("id > 0").selectExpr("0L AS `left`", "id AS `right`")
    assert_complete_and_balanced(
        candidates.join_pair_items(pairs, items).filter("a.size < b.size")
    )


def test_component_join_balances_large_duplicate_group(spark):
    rows = spark.range(N_ROWS, numPartitions=1).selectExpr(
        "id AS doc_id", "least(id, 9) AS node"
    )
    components = corpus.table(spark, [(9, 3)], "id long, component long")
    labelled = with_component(rows, "node", components, "label", "doc_id")
    assert_complete_and_balanced(labelled.filter("label = if(node = 9, 3, node)"))


@pytest.mark.parametrize(
    ("n_items", "join"), [(10, "ShuffledHashJoin"), (10**9, "SortMergeJoin")]
)
def test_uses_hash_join_only_if_lists_fit_in_memory(spark, capsys, n_items, join):
    docs = spark.range(5).toDF("doc_id")
    frames.with_collected_items(
        docs, docs.withColumn("item", F.lit(1)), "items", n_items
    ).explain()
    assert join in capsys.readouterr().out
