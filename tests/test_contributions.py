"""Test Shapley values against brute force over all feature subsets and background rows."""

import math
import random
from functools import cache
from itertools import combinations
from statistics import fmean

import pytest

from furlong.modelling.contributions import with_contributions
from furlong.modelling.trees import Node, used_features
from furlong.plans import backtests
from furlong.sources.store import Store
from tests import made_up
from tests.compare import run_reference_sql, reference_raw_score


def reference_shapley_values(
    models: list, row: dict, background: list[dict]
) -> tuple[float, float, dict]:
    @cache
    def score_coalition(coalition: frozenset) -> float:
        samples = [
            baseline | {name: row.get(name) for name in coalition}
            for baseline in background
        ]
        return fmean(
            reference_raw_score(model, sample) for model in models for sample in samples
        )

    features = frozenset(used_features(models))
    shapley_values = {
        name: sum(
            (
                score_coalition(frozenset({*coalition, name}))
                - score_coalition(frozenset(coalition))
            )
            / (len(features) * math.comb(len(features) - 1, size))
            for size in range(len(features))
            for coalition in combinations(features - {name}, size)
        )
        for name in features
    }
    return score_coalition(features), score_coalition(frozenset()), shapley_values


@pytest.mark.parametrize("depth", [0, 2, 4])
def test_contributions_match_reference_shapley_values(spark, odd_dir, depth):
    node_rows = made_up.generate_dirty_tree_nodes(random.Random(depth), depth)
    node_rows = [row for row in node_rows if row["stage"] == "best" and row["tree"] < 4]
    models = [
        [
            Node(*map(row.get, Node._fields))
            for row in node_rows
            if row["model"] == index
        ]
        for index in (0, 1, 5)
    ]
    starts_df = Store(spark, odd_dir).read("race_starts")
    background_df = starts_df.where("id % 50 = 1").repartition(3)
    background_rows = [row.asDict() for row in background_df.collect()]
    explained_rows = with_contributions(
        starts_df.where("id % 90 = 2"), background_df, models
    ).collect()
    assert explained_rows
    for row in explained_rows:
        score, base_score, shapley_values = reference_shapley_values(
            models, row.asDict(), background_rows
        )
        assert (row.score, row.base_score) == pytest.approx((score, base_score))
        assert row.contributions == pytest.approx(shapley_values)
    assert with_contributions(starts_df, background_df.limit(0), models).isEmpty()


def test_contributions_are_additive_and_picks_match_backtest(spark, sample_dir):
    contributions = backtests.score_contributions(spark, sample_dir).toPandas()
    starts = contributions.groupby("id").agg(
        {"contribution": "sum", "score": "min", "picked": "min"}
    )
    score_deltas = starts["score"] - contributions["base_score"].unique()
    assert list(starts["contribution"]) == pytest.approx(list(score_deltas))
    picks = run_reference_sql("winner_backtest", sample_dir).to_pandas().set_index("id")
    assert starts["picked"].to_dict() == picks["mean_pred_high_target"].to_dict()
    assert len(contributions) == len(starts) * contributions["feature"].nunique()
