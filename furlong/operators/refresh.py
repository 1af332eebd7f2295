"""Incrementally refresh the stored daily history without re-aggregating all starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.groups import union_tables, union_with_label
from furlong.operators.history import (
    COUNTS,
    ENTITY,
    ENTITY_DAY,
    RECORD,
    cumulative_rates,
    entity_daily_counts,
)
from furlong.operators.joins import Lookup, join_by_period
from furlong.session import checkpoint, checkpoint_to_parquet

# ``run`` is stored so that a refresh can detect when a day has no starts left.
HISTORY_COLUMNS = (*ENTITY_DAY, "run", *RECORD)


def build_daily_history(results: DataFrame) -> DataFrame:
    """Build the history table of counts and cumulative statistics per entity and active day."""
    return cumulative_rates(entity_daily_counts(results)).select(*HISTORY_COLUMNS)


def compute_history_changes(
    history: DataFrame, removed_results: DataFrame, added_results: DataFrame
) -> DataFrame:
    """Compute the row-level changes to ``history`` caused by removed and added results.

    ``change`` is ``added``, ``changed`` or ``removed``, and the measures hold the new values. Only
    the affected entities are recomputed, from their stored daily counts.
    """
    signed_results = union_with_label({-1: removed_results, 1: added_results}, "sign")
    deltas = checkpoint(entity_daily_counts(signed_results, F.col("sign")))
    affected_history = history.join(
        checkpoint_to_parquet(deltas.select(*ENTITY).distinct()), list(ENTITY), "semi"
    )
    # Both inputs have one row per entity and day, so the sums and rates can share one shuffle.
    updated_counts = (
        union_tables([affected_history.withColumn("before", F.struct(*RECORD)), deltas])
        .repartition(*ENTITY)
        .groupBy(*ENTITY_DAY)
        .agg(
            *[F.sum(name).alias(name) for name in COUNTS],
            F.max("before").alias("before"),
        )
    )
    has_starts = F.col("run") > 0
    change_type = (
        F.when(~has_starts, "removed")
        .when(F.isnull("before"), "added")
        .when(F.struct(*RECORD) != F.col("before"), "changed")
    )
    return (
        cumulative_rates(updated_counts)
        .select(
            *ENTITY_DAY,
            change_type.alias("change"),
            *[F.when(has_starts, F.col(name)).alias(name) for name in ("run", *RECORD)],
        )
        .filter(F.isnotnull("change"))
    )


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``history``. Idempotent, as ``changes`` holds final values."""
    changed_keys = Lookup(
        changes.select(*ENTITY_DAY, F.lit(True).alias("_changed")), ENTITY_DAY
    )
    unchanged_rows = join_by_period(
        history, [changed_keys], "race_date", "name"
    ).filter(F.isnull("_changed"))
    return union_tables(
        [unchanged_rows, changes.filter(F.col("change") != "removed")]
    ).select(*HISTORY_COLUMNS)
