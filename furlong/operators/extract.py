"""The training extract: valid starts joined to their week's horse, jockey and trainer snapshots."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import racing
from furlong.operators.groups import latest_per_key, union_tables
from furlong.operators.joins import Lookup, fits_broadcast, join_lookups, join_by_period
from furlong.schemas import (
    BIGINT,
    COUNTERS,
    DATE,
    DOUBLE,
    INT,
    KINDS,
    NAME_COLUMNS,
    STRING,
    schema,
)

Snapshots = Mapping[str, DataFrame]


def counter_names(kind: str) -> dict[str, str]:
    """Map each roster counter to its extract column name, such as ``total_horse_appearances``."""
    return {counter: counter.replace("_", f"_{kind}_", 1) for counter in COUNTERS}


_INTEGER_COLUMNS = (
    "position_at_finish",
    "distance",
    "start_number",
    "horse_age",
    "burden_weight",
    "horse_weight",
    "horse_weight_diff",
    *racing.CONDITION_FLAGS,
    *(name for kind in KINDS for name in counter_names(kind).values()),
    "horse_grade",
    "trainer_age",
    "trainer_career",
    "jockey_age",
    "jockey_career",
    "jockey_weight",
    "birth_korea",
    "birth_other",
    *racing.SEX_FLAGS,
    "birth_america",
    "age_day",
    "rating",
    "win",
)

EXTRACT = schema(
    id=BIGINT,
    round_detail=BIGINT,
    race_date=DATE,
    **dict.fromkeys(KINDS, STRING),
    **dict.fromkeys(_INTEGER_COLUMNS, INT),
    win_odd=DOUBLE,
    place_odd=DOUBLE,
    total_seconds=DOUBLE,
)

# Maps each derived extract column to its source column in the join output.
_DERIVED_FROM = {
    **dict.fromkeys(racing.CONDITION_FLAGS, "humidity"),
    "rating": "horse_rating",
    "win": "position_at_finish",
    "total_seconds": "record",
}


def as_results(starts: DataFrame) -> DataFrame:
    """Rename the date, finishing position and participant columns to match the extract."""
    participants = {column: kind for kind, column in NAME_COLUMNS.items()}
    return starts.withColumnsRenamed(
        {
            "current_day": "race_date",
            "goal_number": "position_at_finish",
            **participants,
        }
    )


def is_valid_snapshot(kind: str) -> Column:
    """Return the snapshot validity predicate: horses need a grade and jockeys need a weight."""
    if kind == "horse":
        return racing.is_graded(F.col("grade"))
    if kind == "jockey":
        return racing.has_riding_weight(F.col("weight_1"))
    return F.lit(True)


def _snapshot_attributes(kind: str) -> dict[str, Column]:
    """Return the snapshot columns to join to a start, keyed by output name."""
    attributes = {name: F.col(counter) for counter, name in counter_names(kind).items()}
    attributes[f"{kind}_snapshot_id"] = F.col("id")
    if kind == "horse":
        return attributes | {
            "horse_grade": racing.grade_digit(F.col("grade")),
            **racing.category_flags(F.col("birth_place"), racing.ORIGIN_FLAGS),
            **racing.category_flags(F.col("gender"), racing.SEX_FLAGS),
            "age_day": F.col("age_day"),
            "horse_rating": F.col("rating"),
        }
    if kind == "jockey":
        attributes["jockey_weight"] = F.col("weight_1")
    return attributes | {
        f"{kind}_age": F.col("age"),
        f"{kind}_career": F.col("carrer_day"),
    }


def join_snapshots(
    results: DataFrame,
    snapshots: Snapshots,
    by_week: bool = False,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Join valid snapshots to each start on name and week. Duplicate snapshots multiply rows.

    Starts without a valid horse or jockey snapshot are dropped; the trainer snapshot is optional.
    Joining ``by_week`` shuffles the starts once instead of three times, but cannot use bucketing.
    Spark cannot prune columns through that join, so ``only`` can list the non-key columns needed.
    """

    def prune_columns(rows: DataFrame, *keys: str) -> DataFrame:
        return rows if only is None else rows.drop(*set(rows.columns) - {*only, *keys})

    results = prune_columns(results, "id", "round", *KINDS)
    lookups = []
    for kind in KINDS:
        attributes = [
            value.alias(name) for name, value in _snapshot_attributes(kind).items()
        ]
        valid_snapshots = snapshots[kind].filter(is_valid_snapshot(kind))
        table = valid_snapshots.select(F.col("name").alias(kind), "round", *attributes)
        how = "left" if kind == "trainer" else "inner"
        row_id = f"{kind}_snapshot_id"
        table = prune_columns(table, kind, "round", row_id)
        lookups.append(
            Lookup(table, [kind, "round"], how, row_id, small=fits_broadcast(table))
        )
    return (
        join_by_period(results, lookups, "round")
        if by_week
        else join_lookups(results, lookups)
    )


def training_extract(
    starts: DataFrame,
    snapshots: Snapshots,
    by_week: bool = False,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per valid start and combination of its snapshots, in the ``EXTRACT`` schema.

    ``only`` restricts the output columns without changing which rows are returned.
    """
    names = [name for name in EXTRACT.names if only is None or name in only]
    condition = racing.course_condition(F.col("humidity"))
    derived = {
        **racing.category_flags(condition, racing.CONDITION_FLAGS),
        "rating": F.col("horse_rating"),
        "win": racing.target(F.col("position_at_finish")),
        "total_seconds": racing.record_seconds(F.col("record")),
    }
    results = as_results(starts).drop("grade", "horse_birth", "horse_sex", "rating")
    required_columns = {_DERIVED_FROM.get(name, name) for name in names}
    joined = join_snapshots(results, snapshots, by_week, required_columns)
    return joined.select(
        [derived[name].alias(name) if name in derived else name for name in names]
    )


def _get_snapshots_as_of(
    weeks: DataFrame, kind: str, snapshots: DataFrame
) -> DataFrame:
    """Return the latest snapshot at or before each ``(name, round)`` in ``weeks``.

    Both inputs are deduplicated by name and week, so each window partition holds at most two rows
    per calendar week.
    """
    keys = ["name", "round"]
    counters = snapshots.select(*keys, "id", "total_appearances", "total_first_place")
    timeline = union_tables(
        [
            latest_per_key(counters, keys).select(
                *keys, F.struct("*").alias("snapshot")
            ),
            weeks.distinct().withColumn("asked", F.lit(True)),
        ]
    ).filter(F.isnotnull("name"))
    as_of_window = Window.partitionBy("name").orderBy("round")
    return (
        timeline.withColumn(
            "snapshot", F.last("snapshot", ignorenulls=True).over(as_of_window)
        )
        .filter("asked")
        .select(
            F.col("name").alias(kind),
            "round",
            F.col("snapshot.id").alias(f"{kind}_snapshot_id"),
            (F.col("round") - F.col("snapshot.round")).alias(f"{kind}_weeks_old"),
            F.col("snapshot.total_appearances").alias(f"total_{kind}_appearances"),
            F.col("snapshot.total_first_place").alias(f"total_{kind}_first_place"),
        )
    )


def join_snapshots_as_of(starts: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return exactly one row per start with the latest snapshots as of its week, however stale."""
    results = as_results(starts).select("id", "round", *KINDS)
    lookups = []
    for kind in KINDS:
        weeks = results.select(F.col(kind).alias("name"), "round")
        lookups.append(
            Lookup(_get_snapshots_as_of(weeks, kind, snapshots[kind]), [kind, "round"])
        )
    joined = join_lookups(results, lookups)
    return joined.select("id", "round", *joined.drop(*results.columns).columns)
