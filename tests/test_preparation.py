"""Tests for periods, scaling and feature importance, using hand-computed expected values."""

from datetime import date

import pytest

from furlong.operators import scaling, splits
from furlong.periods import TRAINING, Period
from tests import made_up
from tests.compare import values


def test_cutoffs_divide_period_into_quarters():
    assert TRAINING.cuts() == [date(2019, 10, 5), date(2020, 7, 3), date(2021, 4, 1)]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2020, 1, 2), date(2020, 1, 1))


def test_split_excludes_end_date_and_rejects_overlapping_periods(spark):
    days = [date(2019, 1, 5), date(2019, 1, 6), date(2021, 12, 31), date(2022, 1, 1)]
    df = spark.createDataFrame(zip(days), "race_date date")
    actual = values(splits.split_by_date_range(df), "race_date", "split")
    assert actual == [(days[1], "train"), (days[3], "test")]
    with pytest.raises(ValueError, match="overlaps"):
        splits.split_by_date_range(
            df, TRAINING, Period(date(2021, 1, 1), date(2023, 1, 1))
        )


def test_constant_and_null_values_scale_to_zero(spark):
    df = spark.createDataFrame(
        [(1, 2, 5, None), (2, 4, 5, None), (3, 6, 5, None), (4, None, 5, None)],
        "id int, a int, b int, c int",
    )
    scaled_df = scaling.min_max_scale(df, scaling.fit_bounds(df, ["a", "b", "c"]))
    expected = [(1, 0, 0, 0), (2, 0.5, 0, 0), (3, 1, 0, 0), (4, 0, 0, 0)]
    assert values(scaled_df, "id", "a", "b", "c") == expected


def model_with_splits(spark, split_counts):
    features = [
        feature for feature, count in split_counts.items() for _ in range(count)
    ]
    nodes = [
        {"stage": "normal", "model": 0, "tree": tree, "node": 1, "feature": feature}
        for tree, feature in enumerate(features)
    ]
    return made_up.table(spark, "tree_nodes", nodes)
