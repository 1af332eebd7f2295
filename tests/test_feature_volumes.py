"""Test that the feature table shuffles and stores only what is needed. All data is synthetic."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from furlong.modelling.trees import Node
from furlong.operators import extract, features, history
from furlong.operators.groups import GROUP_LIMIT_SETTING
from furlong.plans import datasets
from furlong.session import shared_folder
from furlong.sources.model_store import ModelStore
from furlong.sources.store import Store
from tests import volumes
from tests.compare import assert_tables_equal

SPLIT_FEATURES = ["distance"] * 12 + ["horse_id"] * 10 + ["month"] * 4


@pytest.fixture
def starts(spark):
    return spark.range(300, numPartitions=2).selectExpr(
        "id",
        "id div 5 AS round_detail",
        "date'2020-12-20' + int(id div 10) AS race_date",
        "nullif(pmod(hash(id), 7), 0) AS position_at_finish",
        "string(id % 41) AS horse",
        "string(nullif(id % 7, 0)) AS jockey",
        "string(id % 3) AS trainer",
    )


def test_stored_feature_table_leaves_no_intermediate_extract(
    spark, starts, tmp_path, monkeypatch
):
    shared_folder(spark)
    monkeypatch.setattr("furlong.session.shared_folder", lambda _: str(tmp_path))
    features_df = features.start_features(starts, only=["horse_id"], stored=True)
    remaining_dfs = [
        spark.read.parquet(str(path)) for path in tmp_path.glob("furlong-*/*")
    ]
    assert [
        "horse_id" in df.columns for df in remaining_dfs if "round_detail" in df.columns
    ] == [True]
    assert features_df.count() == 300


def test_weekly_join_prunes_unused_columns(spark, odd_dir, monkeypatch):
    source = Store(spark, odd_dir)
    feature_names = ["win_odd", "course_condition_2", "jockey_age"]
    expected_df = features.start_features(
        datasets.read_extract(source), only=feature_names
    )
    input_columns = set()
    original_join = extract.join_by_period

    def spy_join(df, lookups, period):
        input_columns.update(
            df.columns,
            *(lookup.table.drop(lookup.row_id).columns for lookup in lookups),
        )
        return original_join(df, lookups, period)

    monkeypatch.setattr(extract, "join_by_period", spy_join)
    assert_tables_equal(datasets.feature_table(source, feature_names), expected_df)
    keys = {"id", "round", "round_detail", "race_date", "horse", "jockey", "trainer"}
    assert input_columns - keys == {
        "position_at_finish",
        "win_odd",
        "humidity",
        "jockey_age",
    }


@pytest.fixture
def features_built_by(spark, starts, store, monkeypatch):
    """Provide a helper that runs a job and returns the features it requests.

    The helper saves models with one split per entry in ``splits``, and asserts that the job
    returns the same rows when given the full feature table.
    """
    feature_names = (*features.MODEL_FEATURES, *features.ODDS)
    features_df = starts.selectExpr(
        "id",
        "round_detail",
        "race_date + 365 AS race_date",
        "int(id % 5 = 0) AS target",
        *[f"pmod(hash(id, '{name}'), 9) AS {name}" for name in feature_names],
    )

    def get_requested_features(job, module, splits):
        model = [Node(tree, 1, name, 0.5) for tree, name in enumerate(splits)]
        model += [
            Node(root.tree, leaf, leaf_value=leaf - 2.5)
            for root in model
            for leaf in (2, 3)
        ]
        ModelStore(store).save_models("normal", [sorted(model)] * 3)
        requested_features = []

        def fake_feature_table(_, columns=features.MODEL_FEATURES):
            requested_features.extend(columns)
            return features.project_features(features_df, columns)

        monkeypatch.setattr(module, "feature_table", lambda *_: features_df)
        expected_df = job(spark, store.path)
        monkeypatch.setattr(module, "feature_table", fake_feature_table)
        assert_tables_equal(job(spark, store.path), expected_df)
        return set(requested_features)

    return get_requested_features


def test_daily_counts_by_entity_match_default_aggregation(starts, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    null_date_df = starts.selectExpr("* EXCEPT (race_date)", "date(null) AS race_date")
    df = starts.union(starts.filter("id % 4 = 0")).unionByName(null_date_df)
    expected_df = history.entity_daily_counts(df)
    assert_tables_equal(history.entity_daily_counts(df, by_entity=True), expected_df)


def test_entity_history_shuffles_daily_counts_once(spark):
    results_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id",
        "date'2020-01-01' + int(id div 50) AS race_date",
        "pmod(hash(id), 9) AS position_at_finish",
        *[f"string(pmod(hash(id, '{kind}'), 200)) AS {kind}" for kind in history.KINDS],
    )
    baseline_bytes = volumes.measure_shuffle_write_bytes(
        spark, history.entity_daily_counts(results_df).toArrow
    )
    total_bytes = volumes.measure_shuffle_write_bytes(
        spark, lambda: features.build_entity_history(results_df).toArrow()
    )
    assert 0 < total_bytes < 1.5 * baseline_bytes


def test_feature_table_is_range_partitioned_by_date_in_one_directory(starts, configure):
    configure({GROUP_LIMIT_SETTING: 100})
    features_df = features.start_features(starts, only=["horse_id"], stored=True)
    files = [
        Path(uri.removeprefix("file://")) for uri in sorted(features_df.inputFiles())
    ]
    assert len(files) == 3 and len({file.parent for file in files}) == 1
    dates_per_file = [pq.read_table(file)["race_date"].to_pylist() for file in files]
    assert all(max(earlier) < min(later) for earlier, later in pairwise(dates_per_file))
