"""Parallel reader for CSV files of any size that quarantines malformed lines.

Spark's built-in reader forces a trade-off: with ``multiLine`` it reads each file in a single task,
and without it values containing line breaks are corrupted. This reader splits files on line
boundaries and parses each line independently. Only lines that fail get a second pass: those that
form a multiline record are merged, even across input splits, and the rest are rejected.
"""

import csv
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.operators.numbering import exclusive_running_sum
from furlong.schemas import BIGINT, STRING, schema
from furlong.session import checkpoint_to_parquet, create_local_df
from furlong.sources.formats import CSV_VALUE_OPTIONS

MAX_RECORD_LINES = 32

REASONS = ("bad_quotes", "bad_fields")
REJECTS_SCHEMA = schema(file=STRING, line_number=BIGINT, line=STRING, reason=STRING)

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_LINE_KEYS = ["file", "line_number"]

# An RFC 4180 field: either quoted, with embedded quotes doubled, or containing no quotes.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


class CsvScan(NamedTuple):
    """The parsed records and rejected lines of a CSV scan. Blank lines are not rejects."""

    rows: DataFrame
    rejects: DataFrame

    def strictly(self) -> DataFrame:
        """Return the parsed rows, raising ``ValueError`` if any line was rejected."""
        if reject := self.rejects.orderBy(*_LINE_KEYS).first():
            raise ValueError(
                f"line {reject.line_number} of {reject.file} has {reject.reason}"
            )
        return self.rows


def scan_csv(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    max_record_lines: int = MAX_RECORD_LINES,
) -> CsvScan:
    """Read the columns of ``read_schema`` by name from UTF-8 files that share the same header.

    Lines may end in LF or CRLF, and extra columns are ignored. A line is rejected as ``bad_quotes``
    for invalid quoting, or as ``bad_fields`` for a wrong field count or a type mismatch. The lines
    of a record that spans more than ``max_record_lines`` are also rejected; without that limit, an
    unbalanced quote could consume the rest of a file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )
    header = lines.filter(F.col("split") == 0).first()
    if header is None:
        return CsvScan(
            create_local_df(spark, [], read_schema),
            create_local_df(spark, [], REJECTS_SCHEMA),
        )
    header_names = next(csv.reader([header.line]))
    if missing_columns := [
        name for name in read_schema.names if name not in header_names
    ]:
        raise ValueError(f"{header.file} has no column {', '.join(missing_columns)}")
    parse = _make_parser(header_names, read_schema, crlf=header.line.endswith("\r"))
    columns = [
        F.col(f"record.c{header_names.index(name)}").alias(name)
        for name in read_schema.names
    ]

    is_malformed_or_header = F.isnotnull("reason") | (F.col("line") == header.line)
    parsed = checkpoint_to_parquet(
        parse(lines, F.col("line")).withColumns(
            {
                "line": F.when(is_malformed_or_header, F.col("line")),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    rows = parsed.filter(F.isnull("line")).select(*columns)
    unparsed = _drop_headers(_number_unparsed_lines(parsed), parsed, header.line)
    if not unparsed.filter(_has_odd_quotes(F.col("line"))).isEmpty():
        merged = parse(
            _merge_multiline_records(unparsed, max_record_lines), F.col("text")
        )
        merged = checkpoint_to_parquet(merged.filter(F.isnull("reason")))
        recovered_lines = merged.select(
            "file", F.explode(F.sequence("first", "last")).alias("line_number")
        )
        rows = rows.union(merged.select(*columns))
        unparsed = unparsed.join(recovered_lines, _LINE_KEYS, "anti")
    return CsvScan(
        rows,
        unparsed.filter(~F.col("line").isin("", "\r")).select(*REJECTS_SCHEMA.names),
    )


def _make_parser(
    header_names: list[str], read_schema: StructType, crlf: bool
) -> Callable[[DataFrame, Column], DataFrame]:
    """Build a function that parses a text column into ``record`` and sets ``reason`` on failure."""
    types = {field.name: field.dataType for field in read_schema}
    fields = {
        f"c{index}": types.get(name, STRING) for index, name in enumerate(header_names)
    }
    schema_ddl = schema(**fields, **{_CORRUPT_RECORD_COLUMN: STRING}).toDDL()
    options = {
        **CSV_VALUE_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }

    def parse(df: DataFrame, text: Column) -> DataFrame:
        if crlf:
            text = F.left(text, F.length(text) - text.endswith("\r").cast("int"))
        has_bad_quotes = text.contains('"') & ~text.rlike(
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
        )
        has_bad_fields = F.isnotnull(f"record.{_CORRUPT_RECORD_COLUMN}") | (text == "")
        reason = F.when(has_bad_quotes, "bad_quotes").when(has_bad_fields, "bad_fields")
        record = F.from_csv(text, schema_ddl, options)
        return df.withColumn("record", record).withColumn("reason", reason)

    return parse


def _number_unparsed_lines(parsed: DataFrame) -> DataFrame:
    """Return the unparsed lines with their per-file line numbers. Only the splits are sorted."""
    file_window = Window.partitionBy("file").orderBy("split")
    split_offsets = (
        parsed.groupBy("file", "split")
        .agg(F.min("serial").alias("least"), F.count("*").alias("n_lines"))
        .withColumn(
            "shift", exclusive_running_sum("n_lines", file_window) + 1 - F.col("least")
        )
    )
    return checkpoint_to_parquet(
        parsed.filter(F.isnotnull("line"))
        .join(split_offsets, ["file", "split"])
        .withColumn("line_number", F.col("serial") + F.col("shift"))
        .select(*REJECTS_SCHEMA.names)
    )


def _drop_headers(unparsed: DataFrame, parsed: DataFrame, header: str) -> DataFrame:
    matching_headers = unparsed.filter(
        (F.col("line_number") == 1) & (F.col("line") == header)
    )
    files = parsed.filter(F.col("split") == 0).select("file").distinct()
    if mismatch := files.join(matching_headers, "file", "anti").first():
        raise ValueError(
            f"{mismatch.file} does not begin with the header of the other files"
        )
    return unparsed.filter(F.col("line_number") > 1)


def _has_odd_quotes(line: Column) -> Column:
    return F.regexp_count(line, F.lit('"')) % 2 == 1


def _merge_multiline_records(unparsed: DataFrame, max_lines: int) -> DataFrame:
    """Concatenate lines from each unbalanced quote to the next into a candidate record ``text``."""
    first_line = F.col("first")
    line_number = F.col("line_number")
    flagged = unparsed.withColumn("odd", _has_odd_quotes(F.col("line")))
    candidates = (
        flagged.filter("odd")
        .select("file", line_number.alias("first"))
        .withColumn(
            "line_number", F.explode(F.sequence(first_line, first_line + max_lines - 1))
        )
        .join(flagged, _LINE_KEYS)
        .groupBy("file", "first")
        .agg(
            F.min(F.when(F.col("odd") & (line_number > first_line), line_number)).alias(
                "last"
            ),
            F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias(
                "lines"
            ),
        )
    )
    record_lines = F.filter("lines", lambda line: line.line_number <= F.col("last"))
    return candidates.filter(
        F.size(record_lines) == F.col("last") - first_line + 1
    ).select(
        "file", "first", "last", F.array_join(record_lines["line"], "\n").alias("text")
    )
