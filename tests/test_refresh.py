"""Tests that a refresh shuffles stored rows only in packed blocks. Uses synthetic data."""

from pyspark.sql import functions as F

from furlong.operators import refresh
from furlong.operators.extract import as_results
from furlong.sources.store import Store
from tests.compare import assert_tables_equal, shuffle_column_counts


def test_incremental_refresh_matches_full_recompute(spark, odd_dir, store, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    results_df = as_results(Store(spark, odd_dir).read("race_starts"))
    # Insert group 0 and delete group 1. Starts with a null finish don't affect history, so they stay.
    group = F.when(F.isnull("position_at_finish"), 2).otherwise(F.pmod("id", F.lit(7)))
    history_df = store.write(
        "history", refresh.build_daily_history(results_df.filter(group != 0))
    )
    changes_df = refresh.compute_history_changes(
        history_df, results_df.filter(group == 1), results_df.filter(group == 0)
    )
    refreshed_df = refresh.apply_changes(history_df, store.write("changes", changes_df))
    assert shuffle_column_counts(refreshed_df) == [4]
    assert_tables_equal(
        refreshed_df, refresh.build_daily_history(results_df.filter(group != 1))
    )
