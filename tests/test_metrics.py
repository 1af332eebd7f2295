"""Tests comparing AUC with a pairwise reference, and sketch estimates with exact values."""

import numpy as np
import pandas as pd
import pytest

from furlong.operators import metrics
from furlong.plans import backtests, summaries
from tests.compare import pairwise_auc, run_reference_sql, values

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])


@pytest.fixture
def data_dir(request, folder):
    return request.getfixturevalue(folder)


def is_near_quantile(
    value: float, series: pd.Series, quantile: float, tolerance: float
) -> bool:
    lower_rank = (series < value).mean()
    upper_rank = (series <= value).mean()
    return (
        lower_rank < upper_rank
        and lower_rank <= quantile + tolerance
        and upper_rank >= quantile - tolerance
    )


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(11)
    labels = (rng.random(800) < 0.2).astype(int)
    base_scores = (rng.random(800) + 0.4 * labels) / 1.4
    clustered_scores = 0.5 + base_scores / 1e6
    groups = {
        "spread": base_scores,
        "tied": base_scores.round(1),
        "crowded": clustered_scores,
        "flat": 0.5,
    }
    frames = [
        pd.DataFrame({"group": name, "target": labels, "p": p})
        for name, p in groups.items()
    ]
    return pd.concat(
        [*frames, pd.DataFrame({"group": "losers", "target": 0, "p": base_scores})]
    )


def exact_aucs(scores: pd.DataFrame) -> dict:
    return {
        name: pairwise_auc(group["target"], group["p"])
        for name, group in scores.groupby("group")
    }


@pytest.mark.usefixtures("many_partitions")
def test_exact_auc_gives_ties_half_credit(spark, scores):
    auc_df = metrics.roc_auc(spark.createDataFrame(scores), "p", ["group"])
    assert dict(values(auc_df, "group", "auc")) == pytest.approx(exact_aucs(scores))


def test_approx_auc_is_within_tolerance_for_clustered_scores(spark, scores):
    auc_df = metrics.approx_auc(
        spark.createDataFrame(scores), "p", ["group"], tolerance=0.005
    )
    assert dict(values(auc_df, "group", "auc")) == pytest.approx(
        exact_aucs(scores), abs=0.005
    )


@parametrize_data_dirs
def test_monthly_auc(spark, data_dir):
    scored = run_reference_sql("scored_starts", data_dir).to_pandas()
    by_month = scored.groupby(scored["current_day"].map(lambda day: day.replace(day=1)))
    expected = [
        (
            month,
            group["target"].sum(),
            pytest.approx(pairwise_auc(group["target"], group["mean_pred"]), abs=0.005),
        )
        for month, group in by_month
    ]
    auc_df = backtests.approx_monthly_auc(spark, data_dir)
    assert values(auc_df, "month", "n_winners", "auc") == expected


@parametrize_data_dirs
def test_stable_sizes(spark, data_dir):
    starts = pd.read_parquet(f"{data_dir}/race_starts.parquet")
    yearly = starts.assign(year=starts["current_day"].map(lambda day: day.year))
    with_overall = pd.concat([yearly, starts.assign(year=0)])
    stables = dict(list(with_overall.groupby(["teacher_name", "year"])))
    actual = summaries.approx_stable_sizes(spark, data_dir).collect()
    assert len(actual) == len(stables)
    for trainer, year, n_starts, n_horses, n_jockeys in actual:
        group = stables[trainer, year]
        assert n_starts == len(group)
        assert n_horses == pytest.approx(group["horse_name"].nunique(), rel=0.03)
        assert n_jockeys == pytest.approx(group["jockey_name"].nunique(), rel=0.03)


@parametrize_data_dirs
def test_finish_time_quantiles(spark, data_dir):
    starts = pd.read_parquet(f"{data_dir}/race_starts.parquet").query("humidity >= 0")
    time_parts = (
        starts["record"].str.extract(r"\A([0-9]+):([0-9]+)\.([0-9]+)\Z").astype(float)
    )
    timed_starts = starts.assign(
        seconds=60 * time_parts[0] + time_parts[1] + time_parts[2] / 10,
        condition=(starts["humidity"] // 5 + 1).clip(upper=5),
    )
    finish_times = dict(
        list(
            timed_starts.query("seconds > 0").groupby(["distance", "condition"])[
                "seconds"
            ]
        )
    )
    actual = summaries.approx_finish_time_quantiles(spark, data_dir).collect()
    assert len(actual) == len(finish_times)
    for distance, condition, n_starts, *estimates in actual:
        assert n_starts == len(finish_times[distance, condition])
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert is_near_quantile(
                estimate, finish_times[distance, condition], quantile, 0.01
            )
