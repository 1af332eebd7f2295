"""Jobs that ingest downloaded reports into tables."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.text import report_text
from furlong.operators import downloads, extract, race_reports, revisions, rosters
from furlong.operators.blocks import sort_by_integer_key
from furlong.operators.groups import union_tables
from furlong.schemas import BIGINT, KINDS, STRING, schema
from furlong.session import (
    checkpoint,
    run_concurrently,
    shuffle_cleanup,
    checkpoint_to_parquet,
    create_local_df,
)
from furlong.sources import csv_scan, filesystem, report_files
from furlong.sources.counts import RowCounts
from furlong.sources.store import Store

LOAD_COUNTS_SCHEMA = schema(table_name=STRING, outcome=STRING, n_rows=BIGINT)

# Rejection reasons for each quarantine table.
QUARANTINE_REASONS = {
    "race_line_rejects": race_reports.REASONS,
    **{f"{kind}_line_rejects": rosters.REASONS for kind in KINDS},
    "extract_line_rejects": csv_scan.REASONS,
    "file_rejects": ("undecodable",),
}


def read_latest_race_reports(source: Store) -> DataFrame:
    """Read the latest download of each race report."""
    return downloads.get_latest_downloads(
        source.read("race_reports"), downloads.RACE_FILE_KEYS
    )


def read_latest_rosters(source: Store, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Read the latest download of each roster of the given ``kinds``."""
    reports = source.read("roster_reports").filter(F.col("kind").isin(*kinds))
    return downloads.get_latest_downloads(reports, downloads.ROSTER_FILE_KEYS)


def parse_races(source: Store) -> dict[str, DataFrame]:
    """Parse the race reports into the starts and quarantine tables in a single pass."""
    return build_race_tables(
        checkpoint(
            race_reports.parse_and_validate_lines(read_latest_race_reports(source))
        )
    )


def build_race_tables(validated_lines: DataFrame) -> dict[str, DataFrame]:
    """Build ``race_starts`` and ``race_line_rejects`` from validated report lines."""
    starts = race_reports.select_valid_starts(validated_lines)
    report_counts = race_reports.count_blocks_and_starts(validated_lines)
    return {
        "race_starts": race_reports.assign_start_ids(starts, report_counts),
        "race_line_rejects": race_reports.rejected_lines(validated_lines),
    }


def parse_rosters(source: Store, kinds: Sequence[str] = KINDS) -> dict[str, DataFrame]:
    """Parse the rosters into snapshot and quarantine tables in a single pass."""
    return build_roster_tables(
        checkpoint(rosters.judge_lines(read_latest_rosters(source, kinds))), kinds
    )


def build_roster_tables(
    validated_lines: DataFrame, kinds: Sequence[str] = KINDS
) -> dict[str, DataFrame]:
    """Build the snapshot and quarantine tables for each kind from validated roster lines."""
    tables = {}
    for kind in kinds:
        snapshots = rosters.select_valid_snapshots(validated_lines, kind)
        tables[f"{kind}_snapshots"] = rosters.assign_snapshot_ids(snapshots, kind)
        tables[f"{kind}_line_rejects"] = rosters.rejected_lines(validated_lines).filter(
            F.col("kind") == kind
        )
    return tables


def parse_reports(source: Store) -> dict[str, DataFrame]:
    """Run ``parse_races`` and ``parse_rosters`` concurrently and return all their tables."""
    parsers = [partial(parse_races, source), partial(parse_rosters, source)]
    race_tables, roster_tables = run_concurrently(source.spark, parsers)
    return race_tables | roster_tables


def report_load_counts(
    output: Store, counts: Mapping[str, Mapping[str, int]], run: int | None = None
) -> None:
    """Write the row counts per table and outcome to ``load_counts``."""
    rows = [
        (table, *count)
        for table, outcomes in counts.items()
        for count in outcomes.items()
    ]
    output.report(
        "load_counts",
        create_local_df(output.spark, rows, LOAD_COUNTS_SCHEMA).coalesce(1),
        run,
    )


def write_loaded_tables(
    output: Store, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the data and quarantine tables, and report the row counts collected while writing."""
    counts = {
        name: (
            RowCounts.by_reason(QUARANTINE_REASONS[name])
            if name in QUARANTINE_REASONS
            else RowCounts(loaded=F.lit(True))
        )
        for name in tables
    }
    written = output.write_all(tables, counts)
    report_load_counts(
        output, {name: row_counts.get() for name, row_counts in counts.items()}
    )
    return written


def build_joined_extract(
    source: Store, columns: Collection[str] | None = None
) -> DataFrame:
    """Join the four stored tables into the extract, using bucketed joins where available."""
    starts = source.read("race_starts")
    bucketed = source.latest("race_starts").buckets
    return extract.training_extract(
        starts, source.snapshots(), by_week=not bucketed, only=columns
    )


def export_extract(source: Store, output: Store) -> DataFrame:
    """Join the four tables of ``source`` and write the result as CSV, ordered by id."""
    # The sort makes an extra pass over its input, so checkpoint to avoid running the join twice.
    rows = checkpoint_to_parquet(build_joined_extract(source))
    with shuffle_cleanup(source.spark):
        output.write("training_extract", sort_by_integer_key(rows, "id"), "csv")
    return rows


def race_report_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest race reports into ``race_starts`` and quarantine invalid lines.

    Start IDs are sequential across reports, so all report dates are committed together. A rerun
    overwrites the table. See ``furlong.plans.publishing`` for incremental loads by date.
    """
    return write_loaded_tables(
        Store(spark, output_dir), parse_races(Store(spark, data_dir))
    )["race_starts"]


def _load_roster(kind: str, source: Store, output: Store) -> DataFrame:
    return write_loaded_tables(output, parse_rosters(source, [kind]))[
        f"{kind}_snapshots"
    ]


def horse_roster_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the weekly horse rosters, including unrated horses, and quarantine invalid lines."""
    return _load_roster("horse", Store(spark, data_dir), Store(spark, output_dir))


def jockey_roster_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the weekly jockey rosters and quarantine invalid lines."""
    return _load_roster("jockey", Store(spark, data_dir), Store(spark, output_dir))


def trainer_roster_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the weekly trainer rosters and quarantine invalid lines."""
    return _load_roster("trainer", Store(spark, data_dir), Store(spark, output_dir))


def reports_to_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four tables from the raw reports and export the training extract."""
    output = Store(spark, output_dir)
    write_loaded_tables(output, parse_reports(Store(spark, data_dir)))
    return export_extract(output, output)


def load_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four tables and return the counts of loaded rows and of rejected rows by reason.

    The write tasks collect the counts, which avoids a second scan.
    """
    output = Store(spark, output_dir)
    write_loaded_tables(output, parse_reports(Store(spark, data_dir)))
    return output.read("load_counts", LOAD_COUNTS_SCHEMA)


def ensure_report_folder(source: Store, output: Store) -> str:
    """Return the input's ``report_files`` folder, or create one in ``output`` from its tables."""
    if filesystem.exists(source.spark, f"{source.path}/report_files"):
        return f"{source.path}/report_files"
    folder = f"{output.path}/saved_report_files"
    all_downloads = downloads.union_downloads(
        source.read("race_reports"), source.read("roster_reports")
    )
    report_files.save_report_files(all_downloads, folder)
    return folder


def report_file_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    charsets: tuple[str, ...] = report_files.CHARSETS,
) -> DataFrame:
    """Read a folder of plain-text or HTML report files into a table of report dates and text.

    Downloads stored as tables are first saved as files. The text is null for files that none of
    the ``charsets`` can decode. The file listing is written to ``file_manifest``.
    """
    output = Store(spark, output_dir)
    folder = ensure_report_folder(Store(spark, data_dir), output)
    manifest = output.write(
        "file_manifest", report_files.list_report_files(spark, folder)
    )
    files = report_files.read_listed(manifest, folder, charsets)
    return output.write("report_texts", report_files.report_texts(files))


def archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    charsets: tuple[str, ...] = report_files.CHARSETS,
) -> DataFrame:
    """Load the four tables from report files in mixed charsets, and quarantine undecodable ones.

    Returns each file with the first of ``charsets`` that decodes it, its text and loaded row count.
    """
    output = Store(spark, output_dir)
    folder = ensure_report_folder(Store(spark, data_dir), output)
    with report_files.small_arrow_batches(spark):
        files = checkpoint_to_parquet(
            report_files.read_report_files(spark, folder, charsets)
        )
    latest_files = downloads.get_latest_downloads(
        files, ["source", *downloads.ROSTER_FILE_KEYS]
    )
    is_race = F.col("source") == "race_reports"
    race_lines = checkpoint(
        race_reports.parse_and_validate_lines(latest_files.filter(is_race).drop("kind"))
    )
    roster_lines = checkpoint(rosters.judge_lines(latest_files.filter(~is_race)))
    rejects = {"file_rejects": report_files.undecodable_files(files)}
    write_loaded_tables(
        output,
        build_race_tables(race_lines) | build_roster_tables(roster_lines) | rejects,
    )

    loaded_lines = [
        race_lines.filter("loaded"),
        roster_lines.filter(F.isnull("reason")),
    ]
    counts = union_tables(
        rows.groupBy("report_id").agg(
            F.lit(source).alias("source"), F.count("*").alias("n_rows")
        )
        for source, rows in zip(report_files.SOURCES, loaded_lines, strict=True)
    )
    files_with_text = files.withColumn("text", report_text(F.col("body"))).drop(
        "fetched_at", "body"
    )
    return files_with_text.join(counts, ["source", "report_id"], "left").fillna(
        {"n_rows": 0}
    )


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected report files that are missing, failed to download or are empty."""
    source = Store(spark, data_dir)
    return downloads.find_missing_reports(
        source.read("race_reports"), source.read("roster_reports")
    )


def race_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all reported races, regular or not, with their serial numbers and conditions."""
    return race_reports.race_headers(read_latest_race_reports(Store(spark, data_dir)))


def runner_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the entry, weight and odds lines of each runner, including incomplete records."""
    return race_reports.parse_runner_sections(
        read_latest_race_reports(Store(spark, data_dir))
    )


def race_line_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines of regular races that produce no start, with position and reason."""
    validated_lines = race_reports.parse_and_validate_lines(
        read_latest_race_reports(Store(spark, data_dir))
    )
    rejected = race_reports.rejected_lines(validated_lines)
    return (
        Store(spark, output_dir).write("race_line_rejects", rejected).drop("report_id")
    )


def roster_line_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the roster lines that cannot be loaded, with position and reason."""
    rejected = rosters.rejected_lines(
        rosters.judge_lines(read_latest_rosters(Store(spark, data_dir)))
    )
    return (
        Store(spark, output_dir)
        .write("roster_line_rejects", rejected)
        .drop("report_id")
    )


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runners added, removed or amended between downloads of the same race report."""
    return revisions.find_report_revisions(Store(spark, data_dir).read("race_reports"))
