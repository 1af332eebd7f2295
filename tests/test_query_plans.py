"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators import extract, features
from furlong.operators.groups import GROUP_LIMIT_SETTING
from furlong.plans import backtests, datasets, histories, ingest
from furlong.sources.store import Store
from tests.compare import values


@pytest.fixture
def final_plan(capsys):
    """Provide a function that runs a query and returns its final adaptive (AQE) plan."""

    def explain(rows: DataFrame) -> str:
        rows.collect()
        capsys.readouterr()
        rows.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables: disable auto-broadcast and coalescing, and lower the skew threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            GROUP_LIMIT_SETTING: 200,
        }
    )


def max_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = values(
        rows.checkpoint().groupBy(F.spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def with_hot_key(rows: DataFrame, row_id: int) -> DataFrame:
    """Append copies of one row with new IDs so that they make up a third of the result."""
    new_ids = F.explode(F.sequence(F.lit(-rows.count() // 2), F.lit(-1)))
    return rows.unionByName(
        rows.filter(F.col("id") == row_id).withColumn("id", new_ids)
    )


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Store(spark, sample_dir)


@pytest.fixture(scope="module")
def matched(tables):
    """Return a start with a match in all three snapshot tables."""
    results_df = extract.as_results(tables.read("race_starts"))
    return (
        extract.join_snapshots(results_df, tables.snapshots())
        .dropna()
        .orderBy("id")
        .first()
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_snapshot_key_is_spread_across_partitions(tables, matched):
    snapshots = tables.snapshots()
    snapshots["trainer"] = with_hot_key(
        snapshots["trainer"], matched.trainer_snapshot_id
    )
    extract_df = extract.training_extract(tables.read("race_starts"), snapshots)
    assert max_partition_share(extract_df.filter(F.col("id") == matched.id)) < 0.5


def test_report_parsing_uses_single_shuffle(spark, tiny_dir, final_plan):
    plan = final_plan(ingest.runner_sections(spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_form_momentum_avoids_dense_grid(spark, tiny_dir, final_plan):
    plan = final_plan(histories.form_momentum(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_dense_grid_is_exploded_after_last_shuffle(spark, tiny_dir, final_plan):
    plan = final_plan(histories.dense_activity_grid(spark, tiny_dir))
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning")
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", [backtests.hit_rate_by_field_size, datasets.expanding_folds]
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, configure, final_plan, job
):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    (scan,) = re.findall(r"FileScan.*", final_plan(job(spark, tiny_dir)))
    assert "GreaterThanOrEqual(current_day" in scan and "LessThan(current_day" in scan
    assert "horse_name" not in scan


def test_bet_type_hits_limits_to_top_three_before_shuffle_and_scores_once(
    spark, tiny_dir, final_plan
):
    plan = final_plan(backtests.bet_type_hits(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert plan.count("ArrowEvalPython") == 1


def test_history_is_computed_once_and_joined_to_starts_once(
    spark, tiny_dir, configure, final_plan
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = final_plan(histories.prior_record_features(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning") == 6
    assert plan.count("SortMergeJoin") == 2


def test_training_scan_reads_only_required_dates_and_features(
    spark, tiny_dir, configure, final_plan
):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    feature_table = datasets.feature_table(
        Store(spark, tiny_dir), ["month", "horse_id"]
    )
    train_df, _ = datasets.scale_and_split(feature_table)
    (scan,) = re.findall(r"FileScan.*", final_plan(train_df.select("month")))
    assert "LessThan(race_date" in scan and "horse_id" not in scan
