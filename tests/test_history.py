"""Tests for history features: hand-computed expected values and target leakage checks."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from furlong.operators import extract, features
from furlong.operators.features import MODEL_FEATURES
from furlong.sources.store import Store
from tests import made_up
from tests.compare import assert_tables_equal

# Starts for two jockeys over 14 race days, formatted as "race day index:finish position".
RIDES = {
    "A": "0:1 1:4 2:2 2:1 4:5 5:3 7:6 9:1 10:2 12:1 12:7 13:4",
    "B": "3:1 6:1 8:1 11:1",
}
MEASURES = (
    "pre_cnt_cumsum",
    "pre_win_rate",
    "form_run_sum",
    "form_win_sum",
    "form_plc_sum",
    "form_win_rate",
    "form_win_rate_diff2",
)


def jockey_history(spark, **options):
    rows = []
    for jockey, rides in RIDES.items():
        for ride in rides.split():
            t, position = map(int, ride.split(":"))
            day = made_up.SATURDAY + timedelta(days=t * t)
            rows.append(
                made_up.start(len(rows), day, jockey_name=jockey, goal_number=position)
            )
    results_df = extract.as_results(made_up.table(spark, "race_starts", rows))
    history_rows = features.build_entity_history(results_df, **options).collect()
    return {(row.name, row.t): [row[name] for name in MEASURES] for row in history_rows}


def test_form_window_counts_all_race_days(spark):
    history = jockey_history(spark)
    assert history["A", 0] == [0, 0, 0, 0, 0, 0, 0]
    # Fewer than ten race days precede day 9.
    assert history["A", 9] == [7, 2 / 7, 0, 0, 0, 0, 0]
    # The rate on day 8 is undefined, so the difference is 0 rather than 3/8.
    assert history["A", 10] == [8, 3 / 8, 8, 3, 5, 3 / 8, 0]
    # The win on day 12 is excluded from that day's features.
    assert history["A", 12] == pytest.approx([9, 1 / 3, 7, 2, 5, 2 / 7, -5 / 56])
    # Day 13 is compared with day 11, on which A had no starts.
    assert history["A", 13] == pytest.approx([11, 4 / 11, 7, 2, 4, 2 / 7, 1 / 28])
    # B has fewer than ten starts.
    assert history["B", 11] == [3, 1, 0, 0, 0, 0, 0]


def test_zero_min_starts_computes_form_for_all_jockeys(spark):
    assert jockey_history(spark, min_starts=0)["B", 11] == [3, 1, 3, 3, 3, 1, 0]


def test_features_do_not_leak_same_day_or_future_results(spark, tiny_dir):
    tables = Store(spark, tiny_dir)
    df = extract.training_extract(tables.read("race_starts"), tables.snapshots())
    cutoff = (
        df.filter(F.col("race_date") > date(2022, 1, 1))
        .agg(F.min("race_date"))
        .first()[0]
    )
    modified_position = F.when(F.col("race_date") >= cutoff, 1).otherwise(
        F.col("position_at_finish")
    )
    baseline_df, modified_df = (
        features.start_features(input_df, only=MODEL_FEATURES).drop("target")
        for input_df in (
            df,
            df.withColumn("position_at_finish", modified_position).repartition(5),
        )
    )
    through_cutoff = F.col("race_date") <= cutoff
    assert_tables_equal(
        modified_df.filter(through_cutoff), baseline_df.filter(through_cutoff)
    )
    assert not modified_df.exceptAll(baseline_df).isEmpty()


def test_saved_models_reference_only_known_features(spark, tiny_dir):
    nodes_df = Store(spark, tiny_dir).read("tree_nodes").filter("stage = 'normal'")
    assert len(set(MODEL_FEATURES)) == 141
    assert nodes_df.filter(~F.col("feature").isin(*MODEL_FEATURES)).isEmpty()
