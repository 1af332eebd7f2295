"""Test that rates are shuffled as their underlying integer counts. All data is synthetic."""

from furlong.operators import features, history
from tests.compare import assert_tables_equal

RATE_COLUMNS = ("win_rate", "place_rate", "pre_win_rate", "pre_place_rate")


def test_lifetime_rates_are_joined_as_counts_and_recomputed_exactly(spark, monkeypatch):
    starts_df = spark.range(300, numPartitions=2).selectExpr(
        "id",
        "id div 5 AS round_detail",
        "date'2020-01-01' + int(id div 10) AS race_date",
        "nullif(pmod(hash(id), 7), 0) AS position_at_finish",
        "string(id % 41) AS horse",
        "string(nullif(id % 7, 0)) AS jockey",
        "string(id % 3) AS trainer",
    )
    join_results = []
    original_join = history.history_join_by_day

    def spy_join(*args, **kwargs):
        join_results.append(original_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(history, "history_join_by_day", spy_join)
    feature_names = [
        features.history_feature_names("jockey")[rate] for rate in RATE_COLUMNS
    ]
    features_df = features.start_features(starts_df, only=feature_names, stored=True)
    assert "double" not in dict(join_results[0].dtypes).values()

    daily_df = (
        history.entity_daily_counts(starts_df).filter("kind = 'jockey'").drop("id")
    )
    rates_df = history.previous_day_lag(history.cumulative_rates(daily_df))
    expected_df = starts_df.withColumnRenamed("jockey", "name").join(
        rates_df, ["name", "race_date"], "left"
    )
    expected_df = (
        expected_df.select("id", *RATE_COLUMNS).fillna(0).toDF("id", *feature_names)
    )
    assert_tables_equal(features_df.select("id", *feature_names), expected_df)
