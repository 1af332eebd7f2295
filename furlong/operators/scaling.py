"""Min-max scaling, with separate fit and transform steps so that bounds can be stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.numeric import finite_or_null, rescaled
from furlong.schemas import DOUBLE, INT, STRING, schema
from furlong.session import create_local_df

BOUNDS_SCHEMA = schema(feature=STRING, min_value=DOUBLE, max_value=DOUBLE)


def aggregate_per_feature(
    rows: DataFrame, features: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Aggregate ``value`` to one row per ``feature``, treating non-finite values as null.

    The values are packed into an array and aggregated by position. This compiles to one short loop
    in generated code and is several times faster than a separate aggregate per column.
    """
    feature_names = create_local_df(
        rows.sparkSession, enumerate(features), schema(pos=INT, feature=STRING)
    )
    values = F.array(*[finite_or_null(rows.schema[name]) for name in features])
    feature_stats = (
        rows.select(values.alias("values"))
        .select(F.posexplode_outer("values").alias("pos", "value"))
        .groupBy("pos")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return feature_names.join(feature_stats, "pos", "left").drop("pos")


def fit_bounds(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the minimum and maximum finite value of each feature, or null if it has none."""
    return aggregate_per_feature(
        rows, features, min_value=F.min("value"), max_value=F.max("value")
    )


def min_max_scale(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Scale the features listed in ``bounds``. Missing values and constant features become 0."""
    collected_bounds = bounds.select("feature", "min_value", "max_value").collect()
    scaled_cols = {
        name: rescaled(rows.schema[name], low, high)
        for name, low, high in collected_bounds
    }
    return rows.withColumns(scaled_cols)
