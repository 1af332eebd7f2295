"""Detect changes between successive downloads of a race report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.downloads import RACE_FILE_KEYS, RECENCY_COLUMNS
from furlong.operators.numbering import rank_within_groups
from furlong.operators.race_reports import (
    START_VALUES,
    parse_and_validate_lines,
    select_valid_starts,
)
from furlong.session import checkpoint


def pair_with_previous_download(downloads: DataFrame) -> DataFrame:
    """Pair each download with its ``previous_report_id``, excluding each file's first download."""
    distinct_downloads = downloads.select(*RACE_FILE_KEYS, *RECENCY_COLUMNS).distinct()
    versions = rank_within_groups(
        checkpoint(distinct_downloads),
        RECENCY_COLUMNS,
        "version",
        within=RACE_FILE_KEYS,
    )
    previous_versions = versions.select(
        *RACE_FILE_KEYS,
        (F.col("version") + 1).alias("version"),
        F.col("report_id").alias("previous_report_id"),
    )
    return versions.join(previous_versions, [*RACE_FILE_KEYS, "version"]).select(
        "report_id", "previous_report_id"
    )


def find_report_revisions(race_reports: DataFrame) -> DataFrame:
    """Find the starts ``added``, ``removed`` or ``amended`` between consecutive downloads.

    Only files with multiple downloads are parsed. Each download is parsed once, even if it is the
    new version in one comparison and the old version in the next.
    """
    downloads = race_reports.filter(F.isnotnull("body"))
    pair = F.struct("report_id", "previous_report_id").alias("pair")
    exploded_report_id = F.explode(F.array("report_id", "previous_report_id")).alias(
        "report_id"
    )
    comparisons = checkpoint(
        pair_with_previous_download(downloads).select(pair, exploded_report_id)
    )

    paired_downloads = downloads.dropDuplicates(["report_id"]).join(
        comparisons, "report_id", "semi"
    )
    values = F.struct(*START_VALUES)
    is_new = F.col("report_id") == F.col("pair.report_id")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("amended")
    )
    return (
        select_valid_starts(parse_and_validate_lines(paired_downloads))
        .join(comparisons, "report_id")
        .groupBy("pair", "block", "start_number", *RACE_FILE_KEYS)
        .agg(
            F.max(F.when(~is_new, values)).alias("old"),
            F.max(F.when(is_new, values)).alias("new"),
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "pair.report_id",
            "block",
            "start_number",
            "pair.previous_report_id",
            "meet",
            "report_date",
            change_type.alias("change"),
            *[
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in ("goal_number", "win_odd")
                for side in ("old", "new")
            ],
        )
    )
