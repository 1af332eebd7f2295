"""Tables partitioned by day, where a new version writes only the partitions that changed.

Data is stored in ``<table>/rows/write=<attempt>/current_day=<day>``. A table version is just an
index that maps each day to the write containing it. All days in a version are therefore committed
atomically, and a day can be overwritten with zero rows. Spark's dynamic partition overwrite
supports neither, and deletes files that a reader may have open.

Sequence numbers are stored relative to their day. Readers add the cumulative counts of earlier days
as an offset, so a late-arriving report renumbers all later days without rewriting their files.
"""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.functions.dates import week_round
from furlong.schemas import BIGINT, DATE, STRING, schema
from furlong.session import configured, create_local_df
from furlong.sources.formats import read_files, write_files

# Suffix of table versions that are stored as a day index.
FORMAT = "days"

DAY_COLUMN = "current_day"
INDEX_SCHEMA = schema(day=DATE, n_rows=BIGINT, n_races=BIGINT, write=STRING)

# Maps each sequence number column to the per-day count used to compute its offset.
SERIAL_COUNT_COLUMNS = {"id": "n_rows", "round_detail": "n_races"}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class DayIndexEntry(NamedTuple):
    """The index entry for one day. A race consumes a sequence number even if it has no rows."""

    day: date
    n_rows: int
    n_races: int
    write: str | None = None


def get_data_folder(table_path: str, write_id: str) -> str:
    """Return the folder that holds the day partitions of one write."""
    return f"{table_path}/rows/write={write_id}"


def read_index(spark: SparkSession, path: str) -> list[DayIndexEntry]:
    """Read a version's index, sorted by day. With one entry per day, it is safe to collect."""
    return sorted(
        DayIndexEntry(*row)
        for row in read_files(spark, path, "json", INDEX_SCHEMA).collect()
    )


def write_index(
    spark: SparkSession, path: str, index: Collection[DayIndexEntry]
) -> None:
    """Commit a version by writing its index, which makes it visible to readers."""
    write_files(
        create_local_df(spark, sorted(index), INDEX_SCHEMA).coalesce(1), path, "json"
    )


def read_days(
    spark: SparkSession,
    table_path: str,
    index: Sequence[DayIndexEntry],
    table_schema: StructType,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read all partitions, or only those for ``days``. Filters on day or week prune partitions."""
    partition_paths = [
        f"{get_data_folder(table_path, entry.write)}/{DAY_COLUMN}={entry.day}"
        for entry in index
        if entry.n_rows and (days is None or entry.day in days)
    ]
    if not partition_paths:
        return create_local_df(spark, [], table_schema)
    # Cap the listing parallelism; Spark would otherwise launch one task per folder.
    with configured(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        df = (
            spark.read.schema(table_schema)
            .option("basePath", f"{table_path}/rows")
            .parquet(*partition_paths)
        )
    if serial_columns := [
        name for name in SERIAL_COUNT_COLUMNS if name in table_schema.names
    ]:
        daily_counts = [
            [getattr(entry, SERIAL_COUNT_COLUMNS[name]) for entry in index]
            for name in serial_columns
        ]
        offsets = create_local_df(
            spark,
            zip(
                [entry.day for entry in index],
                *(accumulate(counts, initial=0) for counts in daily_counts),
            ),
            schema(
                **{DAY_COLUMN: DATE}, **{f"_{name}": BIGINT for name in serial_columns}
            ),
        )
        df = df.join(F.broadcast(offsets), DAY_COLUMN, "left").withColumns(
            {name: F.col(name) + F.col(f"_{name}") for name in serial_columns}
        )
    return df.withColumn("round", week_round(F.col(DAY_COLUMN))).select(
        *table_schema.names
    )
