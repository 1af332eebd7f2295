"""Compute horse, jockey and trainer history: lifetime record, recent form and momentum.

All metrics derive from ``entity_daily_counts``, which returns at most one row per entity and race
day. Window partitions are therefore bounded by the calendar, however many starts an entity has.

Recent form uses rolling windows over ``t``, the index of a day among all race days. Inactive days
add nothing to a sum, so range frames over an entity's active days give the same values as a dense
panel of every entity on every day would.
"""

from collections.abc import Iterator
from itertools import islice
from string import Template

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from furlong.functions.numeric import safe_divide
from furlong.functions.racing import is_place, is_win
from furlong.operators.blocks import (
    BATCH_ROWS,
    MOST_PERIOD_ROWS,
    cogroup_by_period,
    plan_partitions,
)
from furlong.operators.groups import union_tables
from furlong.operators.joins import Lookup, join_lookups
from furlong.operators.numbering import numbered, exclusive_running_sum
from furlong.schemas import KINDS

ENTITY = ("kind", "name")
ENTITY_DAY = (*ENTITY, "race_date")

# Form window length in race days, and the minimum starts an entity needs to get form metrics.
FORM_DAYS = 10
MIN_STARTS = 10
MOMENTUM_LAGS = range(2, 11)

COUNTS = ("run", "cnt", "win_cnt", "place_cnt")
RECORD = ("cnt", "win_cnt", "place_cnt", "cnt_cumsum", "win_rate", "place_rate")
FORM_SUMS = {"run_sum": "run", "win_sum": "win_cnt", "plc_sum": "place_cnt"}
FORM = ("run", "win", "place", *FORM_SUMS, "win_rate", "plc_rate")
MOMENTUM = tuple(
    f"{name}_rate_diff{lag}" for name in ("plc", "win") for lag in MOMENTUM_LAGS
)

# Number of Arrow batches that a task pre-aggregates at a time.
_SUMMED_BATCHES = 30


def entity_window() -> WindowSpec:
    """Return a window partitioned by entity. The name comes first as it is the better sort key."""
    return Window.partitionBy("name", "kind")


def appearances(results: DataFrame, *carried: str) -> DataFrame:
    """Unpivot starts to one row per non-null participant: ``carried``, ``kind`` and ``name``."""
    return results.unpivot(list(carried), list(KINDS), *ENTITY).filter(
        F.isnotnull("name")
    )


def _preaggregate_counts(counts: DataFrame) -> DataFrame:
    """Partially aggregate the counts and minimum ID per entity and day, without a shuffle."""
    aggregates = [*((name, "sum") for name in COUNTS), ("id", "min")]
    output_columns = counts.columns
    agg_columns = [*ENTITY_DAY, *map("_".join, aggregates)]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffer := list(islice(batches, _SUMMED_BATCHES)):
            grouped = pa.Table.from_batches(buffer).group_by(
                list(ENTITY_DAY), use_threads=False
            )
            table = (
                grouped.aggregate(aggregates)
                .select(agg_columns)
                .rename_columns(output_columns)
            )
            yield from table.to_batches(BATCH_ROWS)

    return counts.mapInArrow(aggregate_batches, counts.schema)


def entity_daily_counts(
    results: DataFrame, weight: Column | None = None, by_entity: bool = False
) -> DataFrame:
    """Aggregate starts (``run``), finishes (``cnt``), wins, places and minimum ID per entity-day.

    A ``weight`` of -1 retracts a start, which turns the counts into deltas. ``by_entity``
    partitions the counts by entity, so entity windows need no second shuffle. In that case each
    task pre-aggregates its starts first, to avoid skew from entities with many starts.
    """
    position = F.col("position_at_finish")
    conditions = (
        F.lit(True),
        position.isNotNull(),
        is_win(position),
        is_place(position),
    )
    weighted_counts = [
        F.when(condition, F.col("weight")).otherwise(0).cast("bigint").alias(name)
        for name, condition in zip(COUNTS, conditions, strict=True)
    ]
    counts = (
        results.withColumn("weight", F.lit(1) if weight is None else weight)
        .transform(appearances, "id", "race_date", "position_at_finish", "weight")
        .select(*ENTITY_DAY, *weighted_counts, "id")
    )
    if by_entity:
        counts = _preaggregate_counts(counts).repartition("name", "kind")
    totals = [F.sum(name).alias(name) for name in COUNTS]
    return counts.groupBy(*ENTITY_DAY).agg(*totals, F.min("id").alias("id"))


def race_day_calendar(rows: DataFrame) -> DataFrame:
    """Return the distinct race dates with their zero-based index ``t`` and total count ``n_days``.

    The result has at most one row per calendar day, so it can always be broadcast.
    """
    days_df = rows.agg(F.sort_array(F.collect_set("race_date")).alias("days"))
    return days_df.select(
        F.posexplode("days").alias("t", "race_date"), F.size("days").alias("n_days")
    )


def on_calendar(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Broadcast join the calendar to add ``t`` and ``n_days`` to the daily rows."""
    return daily.join(F.broadcast(calendar), "race_date")


def assign_first_seen_ids(entities_df: DataFrame) -> DataFrame:
    """Assign each name a sequential ``entity_id`` from 1 per kind, ordered by minimum ``id``."""
    first_ids_df = entities_df.groupBy(*ENTITY).agg(F.min("id").alias("first_id"))
    return numbered(first_ids_df, ["first_id"], "entity_id", within=["kind"]).drop(
        "first_id"
    )


def _day_ordered_window(daily: DataFrame) -> WindowSpec:
    # Ordering by t when available lets all entity windows share one sort.
    return entity_window().orderBy("t" if "t" in daily.columns else "race_date")


def cumulative_rates(daily: DataFrame) -> DataFrame:
    """Add the lifetime finishes, win rate and place rate at the end of each day."""
    running_window = _day_ordered_window(daily).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    finishes = F.sum("cnt").over(running_window)
    return daily.withColumns(
        {
            "cnt_cumsum": finishes,
            "win_rate": safe_divide(F.sum("win_cnt").over(running_window), finishes),
            "place_rate": safe_divide(
                F.sum("place_cnt").over(running_window), finishes
            ),
        }
    )


def previous_day_lag(record: DataFrame) -> DataFrame:
    """Add the date and the record of the entity's previous active day, prefixed ``pre_``."""
    window = _day_ordered_window(record)
    lagged = {f"pre_{name}": F.lag(name, default=0).over(window) for name in RECORD}
    return record.withColumns(
        {"pre_race_date": F.lag("race_date").over(window), **lagged}
    )


def with_earlier_totals(daily: DataFrame) -> DataFrame:
    """Add cumulative wins and places before the current day, as inputs to ``rate_formulas``."""
    window = _day_ordered_window(daily)
    totals = {
        f"_{name}s_before": exclusive_running_sum(f"{name}_cnt", window)
        for name in ("win", "place")
    }
    return daily.withColumns(totals)


def rate_formulas() -> dict[str, Template]:
    """Return SQL templates for the lifetime rates after and before a day, from integer counts."""
    operands = {}
    for name in ("win", "place"):
        operands[f"{name}_rate"] = f"$_{name}s_before + ${name}_cnt, $cnt_cumsum"
        operands[f"pre_{name}_rate"] = f"$_{name}s_before, $pre_cnt_cumsum"
    return {
        name: Template(f"coalesce(try_divide({args}), 0d)")
        for name, args in operands.items()
    }


def has_min_starts(min_starts: int = MIN_STARTS) -> Column:
    """Check whether an entity has at least ``min_starts`` starts, including future ones.

    This introduces look-ahead bias; use ``min_starts=0`` for point-in-time correct features.
    """
    return F.sum("run").over(entity_window()) >= min_starts


def _sum_before_day(count: Column | str, lag: int) -> Column:
    window = entity_window().orderBy("t").rangeBetween(-FORM_DAYS - lag, -1 - lag)
    return F.sum(count).over(window)


def trailing_sum(count: str) -> Column:
    """Sum ``count`` over the previous ``FORM_DAYS`` race days; null if there are too few days."""
    return F.when(
        F.col("t") >= FORM_DAYS, F.coalesce(_sum_before_day(count, 0), F.lit(0))
    )


def form_formulas() -> dict[str, Template]:
    """Return SQL templates for ``FORM`` and ``MOMENTUM`` metrics over ``with_form_sums`` columns.

    Momentum is a rate minus its lagged value. Nulls are filled only in the last step, so a
    difference with one null operand is 0 rather than the other operand.
    """

    def lagged_rate_sql(name: str, lag: int) -> str:
        return f"try_divide($_{name}_sum{lag}, $_run_sum{lag})"

    # Map each metric to its SQL expression and the number of prior race days it requires.
    metrics = {"run": ("$run", 0), "win": ("$win_cnt", 0), "place": ("$place_cnt", 0)}
    metrics |= {name: (f"bigint($_{name}0)", FORM_DAYS) for name in FORM_SUMS}
    for name in ("plc", "win"):
        metrics[f"{name}_rate"] = (lagged_rate_sql(name, 0), FORM_DAYS)
        for lag in MOMENTUM_LAGS:
            difference = f"{lagged_rate_sql(name, 0)} - {lagged_rate_sql(name, lag)}"
            metrics[f"{name}_rate_diff{lag}"] = (difference, FORM_DAYS + lag)
    return {
        name: Template(f"if($_usable_days >= {min_days}, coalesce({sql}, 0), 0)")
        for name, (sql, min_days) in metrics.items()
    }


def with_form_sums(daily: DataFrame, min_starts: int = MIN_STARTS) -> DataFrame:
    """Add the compact integer rolling sums and day count that ``form_formulas`` uses as inputs."""
    rolling_sums = {
        f"_{name}{lag}": _sum_before_day(F.col(count).cast("double"), lag).cast("int")
        for lag in (0, *MOMENTUM_LAGS)
        for name, count in FORM_SUMS.items()
    }
    usable_days = F.when(has_min_starts(min_starts), F.col("t")).otherwise(-1)
    return daily.withColumns({**rolling_sums, "_usable_days": usable_days})


def with_form(
    daily: DataFrame,
    min_starts: int = MIN_STARTS,
    prefix: str = "",
    keep_sums: bool = False,
) -> DataFrame:
    """Add the ``FORM`` and ``MOMENTUM`` metrics. ``daily`` must have a ``t`` column."""
    sums_df = with_form_sums(daily, min_starts)
    column_map = {name: name for name in sums_df.columns}
    form_df = sums_df.withColumns(
        {
            prefix + name: F.expr(sql.substitute(column_map))
            for name, sql in form_formulas().items()
        }
    )
    return form_df if keep_sums else form_df.drop(*column_map.keys() - daily.columns)


def form_rates() -> dict[str, Column]:
    """Return expressions for ``win_rate`` and ``plc_rate`` over the ``FORM_SUMS`` columns."""
    return {
        "win_rate": safe_divide("win_sum", "run_sum"),
        "plc_rate": safe_divide("plc_sum", "run_sum"),
    }


def entity_support(daily: DataFrame, min_starts: int = MIN_STARTS) -> DataFrame:
    """Report whether and when each entity reaches ``min_starts``, and its starts before that day."""
    threshold_reached = F.col("so_far") >= min_starts
    qualifies = F.sum("run") >= min_starts
    starts_before_threshold = F.sum(
        F.when(threshold_reached, 0).otherwise(F.col("run"))
    )
    return (
        daily.withColumn("so_far", F.sum("run").over(_day_ordered_window(daily)))
        .groupBy(*ENTITY)
        .agg(
            F.sum("run").alias("n_starts"),
            F.min("race_date").alias("first_day"),
            F.max("race_date").alias("last_day"),
            qualifies.alias("qualifies"),
            F.min(F.when(threshold_reached, F.col("race_date"))).alias("tenth_day"),
            F.when(qualifies, starts_before_threshold)
            .otherwise(0)
            .alias("lookahead_rows"),
        )
    )


def next_day_form(daily: DataFrame, min_starts: int = MIN_STARTS) -> DataFrame:
    """Compute each entity's prior record and form as of the next race day."""
    in_window = (F.col("n_days") >= FORM_DAYS) & (
        F.col("t") >= F.col("n_days") - FORM_DAYS
    )

    def sum_in_window(count: str) -> Column:
        total = F.sum(F.when(in_window, F.col(count)).otherwise(0))
        return F.when(F.sum("run") >= min_starts, total).otherwise(0)

    return (
        daily.groupBy(*ENTITY)
        .agg(
            F.max("race_date").alias("pre_race_date"),
            *[
                F.max_by(name, "t").alias(f"pre_{name}")
                for name in ("cnt", "win_cnt", "place_cnt")
            ],
            F.sum("cnt").alias("pre_cnt_cumsum"),
            safe_divide(F.sum("win_cnt"), F.sum("cnt")).alias("pre_win_rate"),
            safe_divide(F.sum("place_cnt"), F.sum("cnt")).alias("pre_place_rate"),
            *[sum_in_window(count).alias(name) for name, count in FORM_SUMS.items()],
        )
        .withColumns(form_rates())
    )


def join_history(
    results: DataFrame,
    history: DataFrame,
    columns: dict[str, dict[str, str]],
    row_id: str = "id",
) -> DataFrame:
    """Join each start to its participants' ``history``, without dropping or duplicating rows.

    ``history`` has one row per entity, or per entity and day. For each kind, ``columns`` maps the
    history columns to their output names. Numeric columns are 0 if the participant's name is null.

    The history is joined once, to the start keys only. Matches are then grouped by ``row_id``, so
    the full starts are shuffled once. Columns are packed into structs, which Spark copies whole.
    """
    date_keys = ["race_date"] if "race_date" in history.columns else []
    metrics = dict.fromkeys(
        column for aliases in columns.values() for column in aliases
    )
    packed_df = history.selectExpr(
        *ENTITY, *date_keys, f"struct({', '.join(metrics) or 0}) AS _past"
    )
    lookup = Lookup(packed_df, [*ENTITY, *date_keys], "inner")
    pivot_exprs = [
        F.any_value(F.when(F.col("kind") == kind, F.col("_past")), True)
        for kind in columns
    ]
    matched_df = (
        join_lookups(appearances(results, row_id, *date_keys), [lookup], row_id)
        .repartition(row_id)
        .groupBy(row_id)
        .agg(*pivot_exprs)
        .toDF(row_id, *[f"_{kind}" for kind in columns])
    )
    select_exprs = ["_start.*"]
    for kind, aliases in columns.items():
        for column, name in aliases.items():
            default = (
                0
                if isinstance(history.schema[column].dataType, NumericType)
                else "null"
            )
            select_exprs.append(f"coalesce(_{kind}.{column}, {default}) AS {name}")
    starts_df = results.select(row_id, F.struct("*").alias("_start"))
    return starts_df.join(matched_df, row_id, "left").selectExpr(*select_exprs)


def history_join_by_day(
    results: DataFrame,
    history: DataFrame,
    columns: dict[str, dict[str, str]],
    row_id: str = "id",
) -> DataFrame:
    """Join wide, materialized ``results`` to their own daily history, as ``join_history`` would.

    Starts and participant history are cogrouped by day, so each side is shuffled once, in blocks.
    Oversized days fall back to ``join_history``.
    """
    metrics = dict.fromkeys(
        column for aliases in columns.values() for column in aliases
    )
    numeric_columns = {
        name
        for name in metrics
        if isinstance(history.schema[name].dataType, NumericType)
    }
    output_schema = StructType(list(results.schema))
    for aliases in columns.values():
        for column, name in aliases.items():
            output_schema.add(
                name,
                history.schema[column].dataType,
                nullable=column not in numeric_columns,
            )
    output_columns = output_schema.names

    def join_group(
        starts_table: pa.Table, history_table: pa.Table
    ) -> Iterator[pa.Table]:
        unique_names = history_table["name"].unique()
        match_indices = {}

        def encode_join_key(rows: pa.Table, name_column: str) -> pa.ChunkedArray:
            name_index = pc.index_in(
                rows[name_column], unique_names, skip_nulls=True
            ).cast("int64")
            return pc.add(
                pc.shift_left(name_index, 32), rows["race_date"].cast("int32")
            )

        history_keys = encode_join_key(history_table, "name")
        for kind in columns:
            kind_keys = pc.if_else(
                pc.equal(history_table["kind"], kind), history_keys, None
            )
            match_indices[kind] = pc.index_in(
                encode_join_key(starts_table, kind), kind_keys, skip_nulls=True
            )
        for offset in range(0, len(starts_table), BATCH_ROWS):
            arrays = starts_table.slice(offset, BATCH_ROWS).columns
            for kind, aliases in columns.items():
                matched = history_table.take(
                    match_indices[kind].slice(offset, BATCH_ROWS)
                )
                arrays += [
                    (
                        matched[col].fill_null(0)
                        if col in numeric_columns
                        else matched[col]
                    )
                    for col in aliases
                ]
            yield pa.table(arrays, output_columns)

    # Each start matches at most one history row per kind.
    plan = plan_partitions(
        [results], F.unix_date("race_date"), MOST_PERIOD_ROWS // (1 + len(KINDS))
    )
    input_dfs = [results, history.select(*ENTITY_DAY, *metrics)]
    joined_df = cogroup_by_period(
        input_dfs, plan, join_group, output_schema, alike=["kind"]
    )
    if not plan.crowded:
        return joined_df
    fallback_df = join_history(plan.rest(results), plan.rest(history), columns, row_id)
    return union_tables([joined_df, fallback_df])
