"""Jobs that rewrite input tables and exports into storage layouts optimised for reads and joins."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from furlong.operators import extract
from furlong.periods import HELD_OUT, Period
from furlong.plans.ingest import export_extract, write_loaded_tables
from furlong.session import run_concurrently
from furlong.sources.layout import BUCKET_KEYS
from furlong.sources.store import Store

# Each bucket is joined by a single task, so size it roughly like a shuffle partition.
STARTS_PER_BUCKET = 500_000
MIN_BUCKETS = 4


def _copy_tables(source: Store, output: Store, buckets: int | None = None) -> Store:
    write_table = partial(output.write, buckets=buckets)
    run_concurrently(
        source.spark,
        [partial(write_table, name, source.read(name)) for name in BUCKET_KEYS],
    )
    return output


def period_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HELD_OUT,
) -> DataFrame:
    """Build the training extract for one period, reading only the partitions it needs.

    Tables not written by a job are plain files, so they are first copied to the output,
    partitioned by quarter. Use that folder as the input for other periods.
    """
    source, output = Store(spark, data_dir), Store(spark, output_dir)
    if not all(next(source.versions(name), None) for name in BUCKET_KEYS):
        source = _copy_tables(source, output)
    return output.write(
        "period_extract", extract.training_extract(*source.in_period(period))
    )


def bucketed_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Write the four tables bucketed by name and week, and build the training extract from them.

    Downstream jobs then avoid shuffling the snapshots, and the starts in the horse join. By
    default, the number of ``buckets`` is derived from the number of starts.
    """
    source = Store(spark, data_dir)
    output = Store(spark, output_dir)
    if not buckets:
        buckets = max(
            math.ceil(source.read("race_starts").count() / STARTS_PER_BUCKET),
            MIN_BUCKETS,
        )
    _copy_tables(source, output, buckets)
    extract_df = extract.training_extract(
        output.read("race_starts"), output.snapshots()
    )
    return output.write("training_extract", extract_df)


def extract_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV training extract of any size into Parquet and quarantine malformed lines.

    Uses the extract in ``data_dir`` if it exists; otherwise exports one first.
    """
    source = Store(spark, data_dir)
    output = Store(spark, output_dir)
    if not source.has("training_extract"):
        export_extract(source, output)
        source = output
    valid_df, rejects_df = source.scan("training_extract", extract.EXTRACT)
    tables = {"training_extract": valid_df, "extract_line_rejects": rejects_df}
    return write_loaded_tables(output, tables)["training_extract"]
