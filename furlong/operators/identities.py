"""Entity resolution for horses, whose names vary in spelling and are not unique.

A horse is identified by ``name_key`` and birth date. Starts with the same name, week, day and age
share a lookup key, which is resolved once. To avoid a many-to-many join of starts and horses on
name alone, candidates are aggregated by week and age matching is blocked on birth year.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.groups import union_tables
from furlong.operators.joins import Lookup, join_lookups, join_by_period
from furlong.session import checkpoint_to_parquet

YEAR_DAYS = 365

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NAME_WEEK_KEYS = ["name_key", "round"]
_AGE_LOOKUP_KEYS = [*_NAME_WEEK_KEYS, "current_day", "horse_age"]


def name_key(name: Column) -> Column:
    """Normalize a name to NFC, trim whitespace and lowercase ASCII letters; null if it is blank.

    Spark has no Unicode normalization, so a UDF does this once per distinct name in each batch.
    """

    def normalize_name(raw_name: str) -> str | None:
        normalized = unicodedata.normalize("NFC", raw_name).strip(WHITE_SPACE)
        return normalized.encode().lower().decode() or None

    @F.arrow_udf("string")
    def normalize_batch(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        return pa.array(
            map(normalize_name, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the key.
    return normalize_batch.asNondeterministic()(name)


def build_horse_register(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per horse, with sorted arrays of its ``spellings`` and snapshot ``rounds``.

    ``horse_key`` is the horse's minimum snapshot ID. Snapshots are dropped if the name or birth
    date is missing, or if the birth date is after the snapshot date.
    """
    return (
        snapshots_df.filter(F.col("birth_date") <= F.col("current_day"))
        .select(
            "id",
            "name",
            "birth_date",
            "round",
            name_key(F.col("name")).alias("name_key"),
        )
        .filter(F.isnotnull("name_key"))
        .groupBy("name_key", "birth_date")
        .agg(
            F.min("id").alias("horse_key"),
            F.sort_array(F.collect_set("name")).alias("spellings"),
            F.sort_array(F.collect_set("round")).alias("rounds"),
        )
    )


def _listing_summary() -> Column:
    """Aggregate a week's listing to a count and one horse, meaningful only if the count is 1."""
    horse = F.min(F.struct("horse_key", "birth_date")).alias("horse")
    return F.struct(F.count("*").alias("n_horses"), horse)


def _find_candidates_by_week(
    name_weeks_df: DataFrame, register_df: DataFrame
) -> DataFrame:
    """Return the cumulative candidate count and the ``latest`` listing for each name and week.

    Each window partition has at most two rows per calendar week.
    """
    listings_df = (
        register_df.select("*", F.posexplode("rounds").alias("earlier", "round"))
        .groupBy(*_NAME_WEEK_KEYS)
        .agg(
            F.count_if(F.col("earlier") == 0).alias("newcomers"),
            _listing_summary().alias("listing"),
        )
    )
    running_window = Window.partitionBy("name_key").orderBy("round")
    return (
        union_tables([listings_df, name_weeks_df.withColumn("asked", F.lit(True))])
        .withColumn("n_candidates", F.sum("newcomers").over(running_window))
        .withColumn("latest", F.last("listing", ignorenulls=True).over(running_window))
        .filter("asked")
        .select(*_NAME_WEEK_KEYS, "n_candidates", "latest")
    )


def _find_candidates_by_age(keys_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Find each lookup key's latest listing of horses of that age, if any, as ``latest_of_age``.

    Matching birth dates span 365 days, hence at most two birth years. Join fan-out is bounded
    because a name has at most one horse per birth date.
    """

    def days_to_years(days: Column) -> Column:
        return F.floor(days / YEAR_DAYS)

    current_day = F.unix_date("current_day")
    max_birth_year = days_to_years(current_day) - F.col("horse_age")
    exploded_df = keys_df.withColumns(
        {
            "born": F.explode(F.array(max_birth_year - 1, max_birth_year)),
            "salt": F.xxhash64(*_AGE_LOOKUP_KEYS),
        }
    )
    horses_df = register_df.drop("spellings").withColumn(
        "born", days_to_years(F.unix_date("birth_date"))
    )
    last_listed_week = F.array_max(
        F.filter("rounds", lambda week: week <= F.col("round"))
    )
    return (
        join_lookups(
            exploded_df,
            [Lookup(horses_df, ["name_key", "born"], "inner", "horse_key")],
            "salt",
        )
        .filter(
            days_to_years(current_day - F.unix_date("birth_date")) == F.col("horse_age")
        )
        .filter(F.col("rounds")[0] <= F.col("round"))
        .groupBy(*_AGE_LOOKUP_KEYS, last_listed_week.alias("listed"))
        .agg(_listing_summary().alias("listing"))
        .groupBy(*_AGE_LOOKUP_KEYS)
        .agg(F.max_by("listing", "listed").alias("latest_of_age"))
    )


def identify_horses(starts_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Add ``name_key``, ``n_candidates``, ``status``, ``horse_key`` and ``birth_date`` to starts.

    ``register_df`` is the materialized output of ``build_horse_register``. Candidates are horses
    with the same name listed in or before the start's week. Those of the stated age are preferred,
    then those listed most recently. The status is ``resolved`` if exactly one remains; otherwise
    it is ``ambiguous`` or ``unknown`` and no horse is assigned.
    """
    keyed_df = checkpoint_to_parquet(
        starts_df.withColumn("name_key", name_key(F.col("horse_name")))
    )
    keys_df = checkpoint_to_parquet(
        keyed_df.select(*_AGE_LOOKUP_KEYS).filter(F.isnotnull("name_key")).distinct()
    )
    week_matches_df = checkpoint_to_parquet(
        _find_candidates_by_week(
            keys_df.select(*_NAME_WEEK_KEYS).distinct(), register_df
        )
    )
    # Age only affects the result when there are multiple candidates.
    ambiguous_df = keys_df.join(
        week_matches_df.filter(F.col("n_candidates") > 1), _NAME_WEEK_KEYS, "semi"
    )
    age_matches_df = _find_candidates_by_age(
        checkpoint_to_parquet(ambiguous_df.filter(F.isnotnull("horse_age"))),
        register_df,
    )

    best_listing = F.coalesce("latest_of_age", "latest")
    is_resolved = best_listing["n_horses"] == 1
    status = (
        F.when(is_resolved, "resolved")
        .when(~is_resolved, "ambiguous")
        .otherwise("unknown")
    )
    lookups = [
        Lookup(week_matches_df, _NAME_WEEK_KEYS),
        Lookup(checkpoint_to_parquet(age_matches_df), _AGE_LOOKUP_KEYS),
    ]
    return join_by_period(keyed_df, lookups, "round").select(
        *keyed_df.columns,
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        status.alias("status"),
        F.when(is_resolved, best_listing["horse"]["horse_key"]).alias("horse_key"),
        F.when(is_resolved, best_listing["horse"]["birth_date"]).alias("birth_date"),
    )
