"""Jobs that compute approximate aggregates over the full history in a single pass."""

from pyspark.sql import DataFrame, SparkSession

from furlong.operators import sketches
from furlong.operators.extract import as_results
from furlong.sources.store import Store


def approx_stable_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct horse and jockey counts for each trainer, per year and overall."""
    return sketches.estimate_stable_sizes(
        as_results(Store(spark, data_dir).read("race_starts"))
    )


def approx_finish_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate finish time quantiles per distance and course condition."""
    return sketches.finish_time_quantiles(Store(spark, data_dir).read("race_starts"))
