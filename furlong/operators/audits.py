"""Data quality checks for missing, duplicate or inconsistent records and their impact."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions import dates
from furlong.operators.extract import Snapshots, as_results, is_valid_snapshot
from furlong.operators.groups import union_with_label
from furlong.operators.history import ENTITY, appearances
from furlong.operators.joins import Lookup, join_lookups
from furlong.operators.scaling import aggregate_per_feature

ENTITY_WEEK_KEYS = (*ENTITY, "round")


def weekday_calendar(
    spark: SparkSession,
    first_day: date = dates.FIRST_DAY,
    last_day: date = dates.LAST_DAY,
) -> DataFrame:
    """Return the ``kind`` and ``day`` of every report expected in an inclusive date range."""
    first_week, last_week = (
        (day - dates.FIRST_THURSDAY).days // 7 for day in (first_day, last_day)
    )
    return (
        spark.range(first_week, last_week + 1, numPartitions=1)
        .select(
            F.inline(dates.weekly_report_schedule(F.col("id").cast("int"))).alias(
                "kind", "day"
            )
        )
        .filter(F.col("day").between(first_day, last_day))
    )


def calendar_coverage(
    starts: DataFrame, snapshots: Snapshots, calendar: DataFrame
) -> DataFrame:
    """Count rows, names and wrong rounds per table for each day in ``calendar`` or in the data."""
    tables = {"race": starts.withColumnRenamed("horse_name", "name"), **snapshots}
    week = dates.week_round(F.col("day"))
    daily_counts = (
        union_with_label(
            {
                kind: rows.select("current_day", "name", "round")
                for kind, rows in tables.items()
            },
            "kind",
        )
        .withColumnRenamed("current_day", "day")
        .groupBy("kind", "day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("name").alias("n_names"),
            F.count_if(F.col("round") != week).alias("wrong_round"),
        )
    )
    return (
        calendar.withColumn("due", F.lit(True))
        .join(daily_counts, ["kind", "day"], "full")
        .select(
            "kind",
            "day",
            week.alias("round"),
            "due",
            "n_rows",
            "n_names",
            "wrong_round",
        )
        .fillna({"due": False, "n_rows": 0, "n_names": 0, "wrong_round": 0})
    )


def extract_funnel(starts: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Count each week's starts by their first reason for exclusion from the training extract.

    Snapshots are pre-aggregated by join key, so duplicates increase counts without join fan-out.
    """
    lookups = []
    for kind, rows in snapshots.items():
        valid_count = F.count_if(is_valid_snapshot(kind)).alias(f"{kind}s")
        counts = rows.groupBy(F.col("name").alias(kind), "round").agg(valid_count)
        lookups.append(Lookup(counts, [kind, "round"]))
    joined = join_lookups(as_results(starts), lookups)

    horses = F.col("horses")
    jockeys = F.col("jockeys")
    trainers = F.col("trainers")
    exclusions = {
        "no_horse": horses.isNull(),
        "bad_grade": horses == 0,
        "no_jockey": (horses > 0) & jockeys.isNull(),
        "bad_weight": (horses > 0) & (jockeys == 0),
    }
    is_included = (horses > 0) & (jockeys > 0)
    rows = F.when(
        is_included, horses * jockeys * F.coalesce(trainers, F.lit(1))
    ).otherwise(0)
    return joined.groupBy("round").agg(
        F.count("*").alias("n_starts"),
        *[F.count_if(condition).alias(name) for name, condition in exclusions.items()],
        F.count_if(is_included).alias("kept"),
        F.count_if(is_included & trainers.isNull()).alias("no_trainer"),
        F.sum(rows).alias("extract_rows"),
    )


def _aggregate_weekly_results(starts: DataFrame) -> DataFrame:
    return (
        appearances(as_results(starts), "round", "position_at_finish")
        .groupBy(*ENTITY_WEEK_KEYS)
        .agg(
            F.count("*").alias("stored_starts"),
            F.count_if(F.col("position_at_finish") == 1).alias("stored_wins"),
        )
    )


def _find_duplicate_keys(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.filter(F.isnotnull("name"))
        .groupBy(*snapshots.drop("id").columns)
        .agg(
            F.count("*").alias("n"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .groupBy("name", "round")
        .agg(
            F.sum("n").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
        .filter(F.col("copies") > 1)
    )


def find_snapshot_key_conflicts(starts: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Find names with multiple snapshots in a week and count the starts a join would duplicate.

    ``versions`` is 1 if the duplicates differ only in ``id``, and higher if their values conflict.
    """
    duplicates = {kind: _find_duplicate_keys(rows) for kind, rows in snapshots.items()}
    return (
        union_with_label(duplicates, "kind")
        .join(_aggregate_weekly_results(starts), list(ENTITY_WEEK_KEYS), "left")
        .withColumn("n_starts", F.coalesce("stored_starts", F.lit(0)))
        .drop("stored_starts", "stored_wins")
    )


def reconcile_counters(starts: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return the entity-weeks whose roster counter deltas do not match the stored starts."""
    counters = {
        "roster_starts": "total_appearances",
        "roster_wins": "total_first_place",
    }
    reported_counters = {
        kind: rows.select("name", "round", "id", *counters.values())
        for kind, rows in snapshots.items()
    }
    entity_window = Window.partitionBy("name", "kind").orderBy("round")
    deltas = {
        name: F.lead(column).over(entity_window).cast("bigint") - F.col(column)
        for name, column in {**counters, "weeks_later": "round"}.items()
    }
    return (
        union_with_label(reported_counters, "kind")
        .filter(F.isnotnull("name"))
        .groupBy(*ENTITY_WEEK_KEYS)
        .agg(*[F.max_by(column, "id").alias(column) for column in counters.values()])
        .withColumns(deltas)
        .filter(F.col("weeks_later") == 1)
        .select(*ENTITY_WEEK_KEYS, *counters)
        .dropna()
        .join(_aggregate_weekly_results(starts), list(ENTITY_WEEK_KEYS), "left")
        .fillna(0, ["stored_starts", "stored_wins"])
        .filter("roster_starts != stored_starts OR roster_wins != stored_wins")
    )


def audit_race_results(starts: DataFrame) -> DataFrame:
    """Find races with no winner, several winners, duplicate runners or more places than runners."""
    position = F.col("goal_number")
    gate = F.col("start_number")
    gate_stats = starts.groupBy("round_detail", "current_day", gate).agg(
        F.count("*").alias("n_rows"),
        F.bool_or(position == 1).alias("won"),
        F.count_if(position.isNull() | (position < 1)).alias("unfinished"),
        F.max(position).alias("last_position"),
    )
    n_runners = F.count(gate)
    n_winners = F.count_if(gate.isNotNull() & F.col("won"))
    return (
        gate_stats.groupBy("round_detail", F.col("current_day").alias("race_date"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            n_runners.alias("runners"),
            n_winners.alias("winners"),
            F.sum("unfinished").alias("unfinished"),
            F.max("last_position").alias("last_position"),
            (n_winners == 0).alias("no_winner"),
            (n_winners > 1).alias("dead_heat"),
            F.bool_or(gate.isNotNull() & (F.col("n_rows") > 1)).alias("reloaded"),
            F.coalesce(F.max("last_position") > n_runners, F.lit(False)).alias(
                "incomplete"
            ),
        )
        .filter("no_winner OR dead_heat OR reloaded OR incomplete")
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the missing count, zero count, range and mean of numeric columns in one pass."""
    value = F.col("value")
    profile = aggregate_per_feature(
        rows,
        columns,
        n_rows=F.count("*"),
        n_missing=F.count_if(value.isNull()),
        n_zero=F.count_if(value == 0),
        min_value=F.min(value),
        max_value=F.max(value),
        mean_value=F.avg(value),
    )
    return (
        profile.withColumnRenamed("feature", "column_name")
        .fillna(0, ["n_rows", "n_missing", "n_zero"])
        .withColumn("is_constant", F.col("min_value").eqNullSafe(F.col("max_value")))
    )
