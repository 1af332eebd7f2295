"""Activity panels covering all race days, zero-filled on days when an entity was inactive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.history import (
    ENTITY,
    FORM_SUMS,
    MIN_STARTS,
    entity_window,
    has_min_starts,
    on_calendar,
    trailing_sum,
)

# Maps each panel measure to its daily count column.
MEASURES = {"run": "run", "win": "win_cnt", "place": "place_cnt"}


def dense_activity_grid(
    daily_counts: DataFrame, calendar: DataFrame, min_starts: int = MIN_STARTS
) -> DataFrame:
    """Return a row per race day for each entity with enough starts, including trailing totals.

    Each active day is exploded to cover the inactive days up to the next one, and the first also
    covers all earlier days. The grid is built within each entity's partition and never shuffled.
    """
    day_window = entity_window().orderBy("active_t")
    spans = (
        on_calendar(daily_counts, calendar)
        .withColumnRenamed("t", "active_t")
        .select(
            *ENTITY,
            *MEASURES.values(),
            "active_t",
            F.when(F.row_number().over(day_window) == 1, 0)
            .otherwise(F.col("active_t"))
            .alias("since"),
            (F.coalesce(F.lead("active_t").over(day_window), "n_days") - 1).alias(
                "until"
            ),
            has_min_starts(min_starts).alias("established"),
        )
        .filter("established")
    )
    is_active = F.col("t") == F.col("active_t")
    return (
        spans.withColumn("t", F.explode(F.sequence("since", "until")))
        .withColumns(
            {
                name: F.when(is_active, F.col(name)).otherwise(0)
                for name in MEASURES.values()
            }
        )
        .join(F.broadcast(calendar), "t")
        .select(
            *ENTITY,
            "race_date",
            "t",
            *[F.col(count_col).alias(name) for name, count_col in MEASURES.items()],
            *[
                trailing_sum(count_col).alias(name)
                for name, count_col in FORM_SUMS.items()
            ],
        )
    )


def top_entities_by_starts(daily_counts: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` entities by number of starts, breaking ties by first appearance."""
    top_entities = (
        daily_counts.groupBy(*ENTITY)
        .agg((-F.sum("run")).alias("fewer_starts"), F.min("id").alias("first_id"))
        .orderBy("fewer_starts", "first_id")
        .limit(top_n)
    )
    sorted_entities = F.sort_array(
        F.collect_list(F.struct("fewer_starts", "first_id", *ENTITY))
    )
    return (
        top_entities.agg(sorted_entities.alias("leaders"))
        .select(F.posexplode("leaders").alias("pos", "leader"))
        .select((F.col("pos") + 1).alias("rank"), "leader.kind", "leader.name")
    )


def activity_pivot(
    daily_counts: DataFrame, calendar: DataFrame, ranks: DataFrame, top_n: int
) -> DataFrame:
    """Pivot to one row per race day, with a column per measure for each of the top entities."""
    all_ranks = list(range(1, top_n + 1))
    pivoted = (
        daily_counts.join(F.broadcast(ranks), list(ENTITY))
        .groupBy("race_date")
        .pivot("rank", all_ranks)
        .agg(*[F.sum(count_col).alias(name) for name, count_col in MEASURES.items()])
    )
    return calendar.join(pivoted, "race_date", "left").select(
        "race_date",
        "t",
        *[
            F.coalesce(f"{rank}_{name}", F.lit(0)).alias(f"{name}_{rank}")
            for rank in all_ranks
            for name in MEASURES
        ],
    )
