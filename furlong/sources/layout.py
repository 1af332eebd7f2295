"""Storage layout of the starts and snapshots, for partition pruning and shuffle-free joins.

Starts are partitioned by the quarter of their race day, and snapshots by the quarter of their week.
A start may have been loaded under a later week than its date implies, so the snapshots needed for a
period are known only after reading its starts. Dynamic partition pruning handles this at runtime.

The tables can also be bucketed and sorted by name and week. This avoids a shuffle when joining
starts to horse snapshots, the largest of the three joins.
"""

import logging
import math
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.dates import week_start_date
from furlong.operators.blocks import repartition_in_blocks
from furlong.operators.groups import group_limit
from furlong.periods import Period
from furlong.schemas import KINDS, TABLE_SCHEMAS
from furlong.sources.filesystem import absolute_path
from furlong.sources.formats import create_writer

log = logging.getLogger(__name__)

QUARTER_COLUMN = "quarter"

# If set, the number of buckets used by every job that writes one of these tables.
BUCKETS_SETTING = "spark.furlong.buckets"
BUCKET_KEYS = {
    "race_starts": ("horse_name", "round"),
    **{f"{kind}_snapshots": ("name", "round") for kind in KINDS},
}

# Each bucket is read by a single task, so none may exceed this multiple of the mean bucket size.
MAX_SKEW_FACTOR = 2


def _week_quarter() -> Column:
    return F.trunc(week_start_date(F.col("round")), "quarter")


def with_quarter(name: str, rows: DataFrame) -> DataFrame:
    """Add ``QUARTER_COLUMN`` to starts or snapshots, unless partition discovery already did."""
    if QUARTER_COLUMN in rows.columns:
        return rows
    quarter = (
        F.trunc("current_day", "quarter") if name == "race_starts" else _week_quarter()
    )
    return rows.withColumn(QUARTER_COLUMN, quarter)


def filter_starts_by_period(starts: DataFrame, period: Period) -> DataFrame:
    """Filter starts from ``with_quarter`` to a period, pruning the other quarter partitions."""
    quarter = F.col(QUARTER_COLUMN)
    in_range = (quarter >= F.trunc(F.lit(period.start), "quarter")) & (
        quarter < F.lit(period.end)
    )
    return starts.filter(in_range & period.contains("current_day")).drop(QUARTER_COLUMN)


def prune_snapshot_partitions(snapshots: DataFrame, starts: DataFrame) -> DataFrame:
    """Filter snapshots from ``with_quarter`` to the quarters containing any week in ``starts``."""
    # One row per quarter is small enough to broadcast, and the broadcast prunes the snapshot scan.
    quarters = starts.select(_week_quarter().alias(QUARTER_COLUMN)).distinct()
    return snapshots.join(F.broadcast(quarters), QUARTER_COLUMN, "semi").drop(
        QUARTER_COLUMN
    )


def _bucket_id(name: str, buckets: int) -> Column:
    return F.pmod(F.hash(*BUCKET_KEYS[name]), F.lit(buckets))


def has_balanced_buckets(name: str, rows: DataFrame, buckets: int) -> bool:
    """Return whether a table can be bucketed without a skewed key overloading a single task."""
    bucket_sizes = rows.groupBy(_bucket_id(name, buckets)).count()
    max_size, total = bucket_sizes.agg(F.max("count"), F.sum("count")).first()
    if total and max_size > max(
        group_limit(rows.sparkSession), MAX_SKEW_FACTOR * total / buckets
    ):
        log.warning(
            "%s gets no buckets: one would hold %d of %d rows", name, max_size, total
        )
        return False
    return True


def repartition_for_write(name: str, rows: DataFrame, buckets: int = 1) -> DataFrame:
    """Add the quarter column and repartition to limit the files per partition or bucket.

    Rows are shuffled to their buckets in compressed blocks. If there are fewer buckets than the
    default parallelism, each is split further by quarter.
    """
    df = with_quarter(name, rows)
    if buckets == 1:
        return df.hint("rebalance", QUARTER_COLUMN)
    n_splits = math.ceil(rows.sparkSession.sparkContext.defaultParallelism / buckets)
    split_id = F.pmod(
        F.zeroifnull(4 * F.year(QUARTER_COLUMN) + F.quarter(QUARTER_COLUMN)),
        F.lit(n_splits),
    )
    return repartition_in_blocks(
        df, buckets * n_splits, _bucket_id(name, buckets) * n_splits + split_id
    )


def _catalog_table_name(spark: SparkSession, name: str, path: str) -> str:
    return (
        f"furlong_{name}_{sha256(absolute_path(spark, path).encode()).hexdigest()[:16]}"
    )


def write_bucketed(name: str, rows: DataFrame, path: str, buckets: int) -> None:
    """Write rows from ``repartition_for_write`` to a new folder as an external catalog table."""
    keys = BUCKET_KEYS[name]
    (
        create_writer(rows, "parquet", [QUARTER_COLUMN], path=path)
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .saveAsTable(_catalog_table_name(rows.sparkSession, name, path))
    )


def read_bucketed(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """Read a table written by ``write_bucketed``, adding it to the session catalog if missing."""
    table = _catalog_table_name(spark, name, path)
    keys = ", ".join(BUCKET_KEYS[name])
    location = absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({TABLE_SCHEMAS[name].toDDL()}, {QUARTER_COLUMN} DATE) USING parquet"
        f" PARTITIONED BY ({QUARTER_COLUMN}) CLUSTERED BY ({keys}) SORTED BY ({keys})"
        f" INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    if spark.sql(f"SHOW PARTITIONS {table}").isEmpty():
        spark.catalog.recoverPartitions(table)
    return spark.table(table)
