"""Tests for the scaling, feature selection and ensemble stages, and for pipeline persistence."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from furlong.modelling.stages import (
    BoundsScaler,
    CollinearitySelector,
    build_win_pipeline,
)
from furlong.modelling.trees import tree_count, used_features
from furlong.periods import Period
from tests.compare import assert_tables_equal, pairwise_auc, values
from tests.test_models import SMALL_MODEL_PARAMS

FEATURES = ["speed", "pace", "luck", "level"]
TRAINING_PERIOD = Period(date(2020, 1, 1), date(2020, 3, 1))


@pytest.fixture(scope="module")
def table(spark):
    """Build a dataset where ``speed`` predicts the label and ``pace`` is collinear with ``speed``.

    Labels are inverted after the training period.
    """
    speed, luck, noise = np.random.default_rng(2).random((3, 2_000))
    race_dates = np.array(
        [TRAINING_PERIOD.start + timedelta(days=i // 20) for i in range(2_000)]
    )
    labels = (noise < speed**3 / 2) ^ (race_dates >= TRAINING_PERIOD.end)
    base_columns = {
        "id": np.arange(2_000),
        "race_date": race_dates,
        "target": labels.astype("int32"),
    }
    feature_columns = {
        "speed": 40 + 30 * speed,
        "pace": 7 * speed,
        "luck": luck,
        "level": 5,
    }
    return spark.createDataFrame(pd.DataFrame(base_columns | feature_columns))


def test_loaded_pipeline_matches_fitted_pipeline_on_unscaled_input(table, tmp_path):
    parameter_sets = [SMALL_MODEL_PARAMS, replace(SMALL_MODEL_PARAMS, trees=2, l2=3.0)]
    pipeline = build_win_pipeline(
        FEATURES, ["level", "pace", "speed"], parameter_sets, TRAINING_PERIOD
    )
    pipeline.save(f"{tmp_path}/a")
    fitted = Pipeline.load(f"{tmp_path}/a").fit(table)
    fitted.save(f"{tmp_path}/b")
    loaded = PipelineModel.load(f"{tmp_path}/b")

    ensemble = loaded.stages[-1]
    assert ensemble.models == fitted.stages[-1].models
    assert ensemble.parameter_sets() == parameter_sets
    assert used_features(ensemble.models) == ensemble.getInputCols() == ["speed"]
    assert [tree_count(model) for model in ensemble.models] == [4, 2]
    scored_df = loaded.transform(table)
    assert_tables_equal(scored_df, fitted.transform(table))
    assert_tables_equal(
        loaded.transform(table.where("id = 5")), scored_df.where("id = 5")
    )
    scored_pdf = scored_df.toPandas()
    assert (scored_pdf["speed"].min(), scored_pdf["speed"].max()) == (
        0,
        1,
    ) and "pace" not in scored_pdf
    train_pdf = scored_pdf[scored_pdf["race_date"] < TRAINING_PERIOD.end]
    assert pairwise_auc(train_pdf["target"], train_pdf["mean_pred"]) > 0.75
    for stage in (loaded, ensemble):
        with pytest.raises(ValueError, match="lack these features: speed"):
            stage.transform(table.drop("speed"))


def test_scaler_fits_bounds_on_training_period_and_does_not_clip(spark):
    race_dates = [TRAINING_PERIOD.start] * 3 + [TRAINING_PERIOD.end]
    df = spark.createDataFrame(
        zip(race_dates, [2.0, 4.0, float("inf"), 8.0], [None] * 4),
        "race_date date, x double, y double",
    )
    scaler = BoundsScaler(
        inputCols=["x", "y"],
        period=[str(TRAINING_PERIOD.start), str(TRAINING_PERIOD.end)],
    )
    assert values(scaler.fit(df).transform(df), "x", "y") == [
        (0, 0),
        (0, 0),
        (1, 0),
        (3, 0),
    ]


def test_selector_keeps_all_features_when_no_candidate_is_selected(table):
    selector = CollinearitySelector(inputCols=FEATURES, candidates=[])
    assert selector.fit(table).transform(table).columns == table.columns
