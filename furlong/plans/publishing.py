"""Incremental jobs that update the four tables by rewriting only the report dates that changed.

Run them repeatedly against the same ``output_dir``, which downstream jobs can use as their input.
"""

from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators.downloads import (
    RECENCY_COLUMNS,
    ROSTER_FILE_KEYS,
    union_downloads,
)
from furlong.periods import HELD_OUT
from furlong.plans.ingest import ensure_report_folder
from furlong.plans.publisher import DOWNLOAD_KEYS, Publisher, filter_known_kinds
from furlong.session import checkpoint_to_parquet
from furlong.sources.report_files import CHARSETS, list_report_files, read_listed
from furlong.sources.store import Store


def _read_downloads(source: Store) -> DataFrame:
    return filter_known_kinds(
        union_downloads(source.read("race_reports"), source.read("roster_reports"))
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    charsets: tuple[str, ...] = CHARSETS,
) -> DataFrame:
    """Ingest the report files added since the last run and publish the affected dates.

    If the input stores downloads in tables, they are first exported to files. Returns the starts.
    """
    output = Store(spark, output_dir)
    folder = ensure_report_folder(Store(spark, data_dir), output)
    files = filter_known_kinds(list_report_files(spark, folder))
    Publisher(output).publish(
        files, partial(read_listed, folder=folder, charsets=charsets)
    )
    return output.read("race_starts")


def new_downloads_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dates that have new downloads in the report tables, and return the ledger."""
    publisher = Publisher(Store(spark, output_dir))
    publisher.publish_downloads(_read_downloads(Store(spark, data_dir)))
    return publisher.ledger()


def report_date_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = HELD_OUT.start,
) -> DataFrame:
    """Backfill the history in three runs and return the ledger of row and reject counts per date.

    Run 1 publishes each file's first download if it was fetched before ``until`` (UTC), run 2 the
    remaining first downloads, and run 3 the re-downloads. This lets the ledger distinguish
    corrections from new reports.
    """
    downloads = _read_downloads(Store(spark, data_dir))
    publisher = Publisher(Store(spark, output_dir))
    earliest = F.min(F.struct(*RECENCY_COLUMNS)).alias("earliest")
    first_downloads = checkpoint_to_parquet(
        downloads.groupBy(*ROSTER_FILE_KEYS).agg(earliest).select("kind", "earliest.*")
    )
    before_cutoff = first_downloads.filter(
        F.col("fetched_at") < F.lit(datetime.combine(until, time(), UTC))
    )
    publisher.publish_downloads(
        downloads.join(before_cutoff, DOWNLOAD_KEYS, "semi"), least_run=1
    )
    publisher.publish_downloads(
        downloads.join(first_downloads, DOWNLOAD_KEYS, "semi"), least_run=2
    )
    publisher.publish_downloads(downloads, least_run=3)
    return publisher.ledger()
