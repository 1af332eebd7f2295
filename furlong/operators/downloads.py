"""Deduplicate and audit report downloads. A file may be fetched many times, or never arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.dates import weekly_report_schedule, week_round
from furlong.functions.text import is_blank, report_text
from furlong.operators.groups import latest_per_key, union_with_label

RACE_FILE_KEYS = ("report_date", "meet")
ROSTER_FILE_KEYS = ("report_date", "meet", "kind")
RECENCY_COLUMNS = ("fetched_at", "report_id")


def get_latest_downloads(reports: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return the latest download with a non-null body for each file."""
    return latest_per_key(
        reports.filter(F.col("body").isNotNull()), file_keys, RECENCY_COLUMNS
    )


def union_downloads(race_reports: DataFrame, roster_reports: DataFrame) -> DataFrame:
    """Union the race and roster downloads, with a ``source`` and a ``kind`` on every row."""
    races = race_reports.withColumn("kind", F.lit("race"))
    return union_with_label(
        {"race_reports": races, "roster_reports": roster_reports}, "source"
    )


def find_missing_reports(
    race_reports: DataFrame, roster_reports: DataFrame
) -> DataFrame:
    """Find the files to refetch, considering only weeks in which a racecourse has any download.

    ``status`` is ``absent`` (never fetched), ``failed`` (no fetch returned a body) or ``empty``
    (the latest body is blank or an error page). Bodies are checked before the shuffle.
    """
    text = report_text(F.col("body"))
    download_stats = (
        union_downloads(race_reports, roster_reports)
        .select(
            "source",
            *ROSTER_FILE_KEYS,
            *RECENCY_COLUMNS,
            (is_blank(text) | text.startswith("<html")).alias("empty"),
        )
        .groupBy("source", *ROSTER_FILE_KEYS)
        .agg(
            F.count_distinct("report_id").alias("attempts"),
            F.max_by(
                "empty", F.when(F.isnotnull("empty"), F.struct(*RECENCY_COLUMNS))
            ).alias("empty"),
        )
        .filter((F.col("kind") == "race") == (F.col("source") == "race_reports"))
    )
    expected_reports = (
        union_downloads(race_reports, roster_reports)
        .select("meet", week_round(F.col("report_date")).alias("round"))
        .distinct()
        .select("*", F.inline(weekly_report_schedule(F.col("round"))))
    )
    status = (
        F.when(F.isnull("attempts"), "absent")
        .when(F.isnull("empty"), "failed")
        .when(F.col("empty"), "empty")
    )
    return (
        expected_reports.join(download_stats, list(ROSTER_FILE_KEYS), "left")
        .select(
            "meet", "kind", "report_date", "round", status.alias("status"), "attempts"
        )
        .filter(F.isnotnull("status"))
        .fillna({"attempts": 0})
    )
