"""Union helpers and skew-tolerant deduplication and aggregation by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.numeric import flag
from furlong.session import checkpoint, get_int_setting

GROUP_LIMIT_SETTING = "spark.furlong.groupLimit"
DEFAULT_GROUP_LIMIT = 20_000


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as ``label_column``."""
    return union_tables(
        df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("id",),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any ``aggregates`` over that key.

    Map-side partial aggregation limits the shuffle to one row per key per task.
    """
    values = F.struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(
            F.max_by(values, F.struct(*order_by)).alias("_latest"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select(*keys, "_latest.*", *aggregates)
        .select(*rows.columns, *aggregates)
    )


def flag_first(
    rows: DataFrame, keys: Sequence[str], order_by: Column, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: 1 for exactly one row per key, the first by ``order_by``, otherwise 0.

    Ties are broken by a row ID that the checkpoint keeps stable. The flag is joined back on that
    ID, so the rows of a skewed key are never shuffled into a single partition.
    """
    indexed_df = checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
    first_ids_df = (
        indexed_df.groupBy(*keys)
        .agg(F.min_by("_row", F.struct(order_by, "_row")).alias("_first"))
        .select("_first")
    )
    return indexed_df.join(
        first_ids_df, F.col("_row") == F.col("_first"), "left"
    ).select(*rows.columns, flag(F.col("_first").isNotNull()).alias(flag_column))


def get_max_values(rows: DataFrame, *columns: str) -> tuple[int, ...]:
    """Return the maximum of each column, or 0 for an empty DataFrame."""
    return tuple(value or 0 for value in rows.agg(*map(F.max, columns)).first())


def collect_distinct_periods(rows: DataFrame, column: str) -> list:
    """Collect a column's sorted distinct days or weeks. The calendar bounds the result size."""
    return sorted(rows.agg(F.collect_set(column)).first()[0])


def build_period_filter(rows: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches the days or weeks in ``column`` of ``rows``."""
    data_type = rows.schema[column].dataType.simpleString()
    literals = ", ".join(
        f"{data_type}('{value}')" for value in collect_distinct_periods(rows, column)
    )
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def group_limit(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return get_int_setting(spark, GROUP_LIMIT_SETTING, DEFAULT_GROUP_LIMIT)


def has_large_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key exceeds ``group_limit``. Only the key columns are computed."""
    counts_df = rows.groupBy(*keys).count()
    return not counts_df.filter(
        F.col("count") > group_limit(rows.sparkSession)
    ).isEmpty()
