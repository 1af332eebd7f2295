"""Tests comparing scoring with a reference tree traversal, and fits with MLlib's predictions."""

import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from furlong.modelling import scoring
from furlong.modelling.boosting import TASK_ROWS_SETTING, Trainer, regularise_leaf_step
from furlong.modelling.parameters import Parameters, saved_parameters
from furlong.modelling.trees import Node, truncate_model, tree_count, used_features
from furlong.sources import model_store
from furlong.sources.model_store import ModelStore
from furlong.sources.store import Store
from tests import made_up
from tests.compare import assert_tables_equal, pairwise_auc, values, reference_raw_score

FEATURES = ["speed", "luck", "level"]
SMALL_MODEL_PARAMS = Parameters(
    trees=4,
    learning_rate=0.09,
    max_depth=2,
    min_leaf_rows=10,
    max_bins=20,
    feature_share=1.0,
    row_share=1.0,
)


@pytest.mark.parametrize("depth", [0, 1, 2, 6])
def test_lookup_scoring_matches_tree_traversal(spark, odd_dir, depth):
    node_rows = made_up.generate_dirty_tree_nodes(random.Random(depth), depth)
    model = [
        Node(*map(row.get, Node._fields))
        for row in node_rows
        if (row["stage"], row["model"]) == ("best", 0)
    ]
    starts_df = Store(spark, odd_dir).read("race_starts")
    for row in scoring.with_raw_scores(
        starts_df, {"score": model, "nothing": []}
    ).collect():
        assert (row.score, row.nothing) == (reference_raw_score(model, row.asDict()), 0)


def test_reports_missing_and_non_numeric_features(spark):
    model = [
        Node(tree, 1, name, 0.0)
        for tree, name in enumerate(["rating", "Rating", "record"])
    ]
    starts_df = made_up.table(spark, "race_starts", [])
    assert scoring.missing_features(starts_df, [model]) == ["Rating", "record"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data in which win probability depends only on ``speed``."""
    rng = np.random.default_rng(2)
    speed, luck, draw = rng.random((3, 2_000))
    data = {
        "id": np.arange(2_000),
        "race_date": [date(2020, 1, 1) + timedelta(days=i // 20) for i in range(2_000)],
        "target": (draw < speed**3 / 2).astype("int32"),
    }
    return spark.createDataFrame(
        pd.DataFrame({**data, "speed": speed, "luck": luck, "level": 1.0})
    )


def test_converted_model_matches_mllib_predictions(planted):
    with Trainer(planted, FEATURES) as trainer:
        model = trainer.fit(SMALL_MODEL_PARAMS)
    train_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        planted
    )
    train_df = train_df.selectExpr("*", "target AS label", "1 + 7 * target AS weight")
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=4,
        stepSize=0.09,
        maxDepth=2,
        minInstancesPerNode=10,
        maxBins=20,
    )
    scored_df = classifier.fit(train_df).transform(train_df)
    expected_df = scored_df.select(
        "id", vector_to_array(scored_df["probability"])[1].alias("pred")
    )
    assert_tables_equal(
        scoring.with_probabilities(planted, {"pred": model}).select("id", "pred"),
        expected_df,
    )
    assert tree_count(model) == 4 and "level" not in used_features([model])


def test_fit_learns_signal_using_only_rows_before_cutoff(planted):
    cutoff = date(2020, 3, 1)
    flipped_df = planted.selectExpr(
        "id",
        "race_date",
        *FEATURES,
        f"if(race_date < '{cutoff}', target, 1 - target) AS target",
    )
    params = replace(SMALL_MODEL_PARAMS, row_share=0.5, feature_share=0.6)
    with Trainer(planted, FEATURES) as trainer, Trainer(
        flipped_df.repartition(7), FEATURES
    ) as flipped_trainer:
        model = trainer.fit(params, cutoff)
        assert flipped_trainer.fit(params, cutoff) == model
        assert trainer.fit(params, date(2020, 1, 1)) == []
    holdout_df = planted.where(f"race_date >= '{cutoff}'")
    predictions = scoring.with_probabilities(holdout_df, {"p": model}).toPandas()
    assert pairwise_auc(predictions["target"], predictions["p"]) > 0.75


@pytest.fixture
def mllib_fits(monkeypatch):
    """Record the training dataset passed to each MLlib fit during a test."""
    datasets, original_fit = [], GBTClassifier._fit

    def spy_fit(self, dataset):
        datasets.append(dataset)
        return original_fit(self, dataset)

    monkeypatch.setattr(GBTClassifier, "_fit", spy_fit)
    return datasets


def test_fit_is_reused_when_only_tree_count_or_regularisation_differs(
    planted, mllib_fits
):
    base_params = replace(SMALL_MODEL_PARAMS, row_share=0.5, feature_share=0.6)
    variants = [
        replace(base_params, trees=2, l2=50.0),
        base_params,
        replace(base_params, trees=3, l1=5.0),
    ]
    with Trainer(planted, FEATURES) as trainer:
        two_tree_model = trainer.fit(variants[0])
        models = trainer.fit_all([(params, date.max) for params in variants])
        assert trainer.fit(variants[2]) == models[2]
    assert len(mllib_fits) == 2
    assert models[0] == two_tree_model != truncate_model(models[1], 2)
    assert [tree_count(model) for model in models] == [2, 4, 3]


def test_fit_is_reused_only_when_all_leaves_meet_min_leaf_rows(planted, mllib_fits):
    def fit_independently(params):
        with Trainer(planted, FEATURES) as trainer:
            return trainer.fit(params)

    stump_params = replace(SMALL_MODEL_PARAMS, trees=1, max_depth=1)
    root = fit_independently(stump_params)[0]
    left_count = planted.where(F.col(root.feature) <= root.threshold).count()
    min_leaf_size = min(left_count, 2_000 - left_count)
    variants = [
        replace(stump_params, min_leaf_rows=limit)
        for limit in (min_leaf_size + 1, min_leaf_size, 10)
    ]
    expected = [fit_independently(variant) for variant in variants]
    mllib_fits.clear()
    with Trainer(planted, FEATURES) as trainer:
        assert (
            trainer.fit_all([(variant, date.max) for variant in variants]) == expected
        )
        assert trainer.fit(replace(stump_params, min_leaf_rows=20)) == expected[2]
    assert len(mllib_fits) == 2 and expected[0] != expected[1]


@pytest.mark.parametrize(("feature_share", "full_trees"), [(1.0, True), (0.6, False)])
def test_subsampled_models_match_independent_fits_for_any_min_leaf_rows(
    planted, mllib_fits, feature_share, full_trees
):
    base_params = replace(
        SMALL_MODEL_PARAMS, row_share=0.8, feature_share=feature_share, max_bins=4
    )
    trees_by_min_rows = {400: 2, 5: 4, 1: 2, 2: 3}
    variants = [
        replace(base_params, min_leaf_rows=n, trees=trees)
        for n, trees in trees_by_min_rows.items()
    ]
    with Trainer(planted, FEATURES) as trainer:
        models = trainer.fit_all([(variant, date.max) for variant in variants])
    assert (len(models[1]) == 4 * 7) == full_trees
    assert len(mllib_fits) == (2 if full_trees else 4)
    for params, model in zip(variants, models, strict=True):
        with Trainer(planted, FEATURES) as trainer:
            assert trainer.fit(params) == model


def test_heavily_duplicated_row_is_spread_across_partitions(
    planted, configure, mllib_fits
):
    configure({TASK_ROWS_SETTING: 2_000})
    duplicates_df = planted.where("id = 7").selectExpr(
        "*", "explode(sequence(1, 30000)) AS copy"
    )
    with Trainer(planted.unionByName(duplicates_df.drop("copy")), FEATURES) as trainer:
        trainer.fit(replace(SMALL_MODEL_PARAMS, trees=1))
        partition_sizes = values(
            mllib_fits[0].groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 8_000


def test_regularisation_shrinks_low_weight_leaves_most():
    assert regularise_leaf_step(-0.5, 40, SMALL_MODEL_PARAMS) == -0.5
    assert regularise_leaf_step(-0.5, 40, replace(SMALL_MODEL_PARAMS, l2=10)) == -0.25
    assert regularise_leaf_step(0.5, 40, replace(SMALL_MODEL_PARAMS, l1=1)) == 0.4
    assert regularise_leaf_step(0.5, 4, replace(SMALL_MODEL_PARAMS, l1=1)) == 0


def test_saving_stage_preserves_other_stages(store):
    registry = ModelStore(store)
    stump = [
        Node(0, 1, "speed", 0.1),
        Node(0, 2, leaf_value=-1 / 3),
        Node(0, 3, leaf_value=0.7),
    ]
    registry.save_models("normal", [stump, stump, stump])
    registry.save_models("best", [stump, stump])
    registry.save_models("best", [[], stump])
    assert registry.load_models("normal") == [stump, stump, stump]
    assert registry.load_models("best") == [[], stump, []]


def test_loading_oversized_stage_raises_instead_of_truncating(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(model_store, "MAX_STAGE_NODES", 100)
    with pytest.raises(ValueError, match="more than 100 nodes"):
        ModelStore(Store(spark, tiny_dir)).load_models("best")


def test_tuned_parameters_override_bundled_defaults(store):
    registry = ModelStore(store)
    assert registry.load_parameters() == saved_parameters()
    registry.save_parameters([replace(SMALL_MODEL_PARAMS, l1=0.05), SMALL_MODEL_PARAMS])
    assert registry.load_parameters() == [
        replace(SMALL_MODEL_PARAMS, l1=0.05),
        SMALL_MODEL_PARAMS,
    ]
