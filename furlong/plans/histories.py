"""Jobs that compute historical features for horses, jockeys and trainers from the stored starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import history, panels
from furlong.operators.extract import as_results
from furlong.operators.history import ENTITY, ENTITY_DAY
from furlong.schemas import KINDS
from furlong.session import checkpoint
from furlong.sources.store import Store


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_results(Store(spark, data_dir).read("race_starts"))


def _build_entity_days(results: DataFrame) -> DataFrame:
    daily_counts = history.entity_daily_counts(results)
    return history.on_calendar(daily_counts, history.race_day_calendar(results))


def race_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the race days with the sequential index used for form windows."""
    return history.race_day_calendar(_read_results(spark, data_dir))


def first_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start's participant IDs, assigned by first appearance (0 for a missing name)."""
    results = _read_results(spark, data_dir)
    ids = history.assign_first_seen_ids(history.appearances(results, "id"))
    aliases = {kind: {"entity_id": f"{kind}_id"} for kind in KINDS}
    joined = history.join_history(results.select("id", *KINDS), ids, aliases)
    return joined.drop(*KINDS)


def entity_daily_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each entity's daily series, with its lifetime finishes, win rate and place rate."""
    daily_counts = history.entity_daily_counts(_read_results(spark, data_dir))
    return history.cumulative_rates(daily_counts).select(*ENTITY_DAY, *history.RECORD)


def prior_record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each start to its participants' cumulative statistics from before the race date."""
    results = _read_results(spark, data_dir)
    prior = history.previous_day_lag(
        history.cumulative_rates(history.entity_daily_counts(results))
    )
    aliases = {
        kind: {
            f"pre_{name}": f"pre_{kind}_{name}"
            for name in ("race_date", *history.RECORD)
        }
        for kind in KINDS
    }
    joined = history.join_history(
        results.select("id", "race_date", *KINDS), prior, aliases
    )
    return joined.drop("race_date", *KINDS)


def trailing_form(
    spark: SparkSession, data_dir: str, min_starts: int = history.MIN_STARTS
) -> DataFrame:
    """Count runs, wins and places per entity and day over the preceding ten race days."""
    form = history.with_form(
        _build_entity_days(_read_results(spark, data_dir)), min_starts
    )
    return form.select(*ENTITY_DAY, "t", *history.FORM)


def form_momentum(
    spark: SparkSession, data_dir: str, min_starts: int = history.MIN_STARTS
) -> DataFrame:
    """Compute the change in each entity's trailing rates at lags of two to ten race days."""
    form = history.with_form(
        _build_entity_days(_read_results(spark, data_dir)), min_starts
    )
    return form.select(*ENTITY_DAY, "t", *history.MOMENTUM)


def entity_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entities have enough starts for form, and how far that relies on look-ahead."""
    return history.entity_support(
        history.entity_daily_counts(_read_results(spark, data_dir))
    )


def dense_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled panel of established jockeys and trainers on every race day."""
    results = _read_results(spark, data_dir)
    daily_counts = history.entity_daily_counts(results).filter(F.col("kind") != "horse")
    return panels.dense_activity_grid(daily_counts, history.race_day_calendar(results))


def activity_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Pivot the most active jockeys' runs, wins and places by race day, and write a name lookup."""
    output = Store(spark, output_dir)
    results = _read_results(spark, data_dir)
    jockeys = checkpoint(
        history.entity_daily_counts(results).filter(F.col("kind") == "jockey")
    )
    ranks = output.write(
        "activity_pivot_ranks", panels.top_entities_by_starts(jockeys, top)
    )
    pivoted = panels.activity_pivot(
        jockeys, history.race_day_calendar(results), ranks, top
    )
    return output.write("activity_pivot", pivoted)


def next_day_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each entity's historical features as of the next race day.

    The table is sorted by kind and name, so a lookup skips all files but one.
    """
    form = history.next_day_form(_build_entity_days(_read_results(spark, data_dir)))
    return Store(spark, output_dir).write("next_day_form", form.orderBy(*ENTITY))
