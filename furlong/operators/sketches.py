"""Approximate summaries. Each task builds sketches of bounded size, and only those are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.racing import course_condition, record_seconds
from furlong.operators.scaling import aggregate_per_feature

# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000

# Distinct counts use 2 ** 13 HyperLogLog buckets, for a standard error of about 1%.
DISTINCT_PRECISION = 13

FINISH_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def feature_bins(
    rows: DataFrame, features: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Estimate the inner edges of equal-frequency bins over each feature's finite values."""
    quantiles = [edge / num_bins for edge in range(1, num_bins)]
    edges = F.percentile_approx("value", quantiles, QUANTILE_ACCURACY)
    return (
        aggregate_per_feature(rows, features, n_values=F.count("value"), edges=edges)
        .select("*", F.posexplode("edges").alias("pos", "edge"))
        .select("feature", (F.col("pos") + 1).alias("edge_number"), "n_values", "edge")
    )


def estimate_stable_sizes(results: DataFrame) -> DataFrame:
    """Estimate each trainer's distinct horse and jockey counts, per year and overall (year 0).

    The overall counts come from merging the yearly sketches, which avoids a second pass.
    """
    # Names are hashed first because a sketch would ignore an empty string.
    hashed_names = {
        f"{kind}s": F.when(F.isnotnull(kind), F.xxhash64(kind))
        for kind in ("horse", "jockey")
    }
    yearly_sketches = [
        F.hll_sketch_agg(hashed, DISTINCT_PRECISION).alias(name)
        for name, hashed in hashed_names.items()
    ]
    return (
        results.filter(F.isnotnull("trainer"))
        .groupBy("trainer", F.year("race_date").alias("year"))
        .agg(F.count("*").alias("n_starts"), *yearly_sketches)
        .withColumn("year", F.explode(F.array("year", F.lit(0))))
        .groupBy("trainer", "year")
        .agg(
            F.sum("n_starts").alias("n_starts"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_names
            ],
        )
    )


def finish_time_quantiles(starts: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 finishing times in seconds, per distance and course condition."""
    finish_times = starts.select(
        "distance",
        course_condition(F.col("humidity")).alias("course_condition"),
        record_seconds(F.col("record")).alias("seconds"),
    )
    quantiles = F.percentile_approx(
        "seconds", list(FINISH_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        finish_times.filter(
            "distance IS NOT NULL AND course_condition IS NOT NULL AND seconds > 0"
        )
        .groupBy("distance", "course_condition")
        .agg(
            F.count("*").alias("n_starts"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(FINISH_QUANTILES)
            ],
        )
    )
