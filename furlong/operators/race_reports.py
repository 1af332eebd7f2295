"""Parse race-day reports into starts.

A report is split into blocks, one per race. A block lists its runners three times: in the entry,
weight and odds sections. A runner produces a start only if all three contain a well-formed line
with its start number.

Every grouping key here includes the download's key. Spark therefore reuses the partitioning from
selecting the current downloads, without another shuffle, and no group is larger than one report.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import text
from furlong.functions.dates import week_round
from furlong.operators.downloads import RACE_FILE_KEYS
from furlong.operators.numbering import with_offsets
from furlong.schemas import RACE_STARTS_SCHEMA
from furlong.session import checkpoint

# Report layout: segments are delimited by lines of dashes, with 14 segments per race.
NARROW_RULE = "-" * 94
WIDE_RULE = "-" * 97
WIDE_RULE_SINCE = date(2019, 7, 1)
SEGMENTS_PER_BLOCK = 14
SEGMENT_OFFSETS = {"header": 0, "entry": 2, "weight": 4, "odds": 6}

# Header patterns: going (주로), race name (경주명), grade (등급), distance in metres and humidity.
GOING = r"(?U)주로:(\S{2})"
RACE_KIND = r"(?U)경주명 : (\S{2})"
GRADE = r"([0-9])등급"
DISTANCE = r"([0-9]{4})M"
HUMIDITY = r"([0-9]{1,2})%"

# Weight line: position, (start number), name, (body weight), (weight change), (finishing time).
WEIGHT_LINE = (
    r"\s[0-9]+\s+([0-9]+)\s+(?:\S+|\S+\s\S+)\s+"
    r"(-?[0-9]+)\(\s*([+-]?[0-9]+)\)\s+([0-9]+:[0-9]+\.[0-9]+)\s"
)

# The label for a regular race, and the going and assumed humidity of a waterlogged track.
REGULAR_KIND = "일반"
BAD_GOING = "불량"
BAD_GOING_HUMIDITY = 20

SECTIONS = ("entry", "weight", "odds")
REASONS = ("malformed", "superseded", "unmatched")
BLOCK = ("report_id", *RACE_FILE_KEYS, "block")
CONDITIONS = ("distance", "humidity", "grade")

# Start columns derived from a single report. The two sequence numbers depend on all reports.
START_VALUES = tuple(
    name for name in RACE_STARTS_SCHEMA.names if name not in ("id", "round_detail")
)


def split_report_blocks(downloads: DataFrame) -> DataFrame:
    """Split each download into one row per race, with the text of its header and three sections."""
    report = text.report_text(F.col("body"))
    segments = F.when(
        F.col("report_date") < F.lit(WIDE_RULE_SINCE), F.split(report, NARROW_RULE)
    ).otherwise(F.split(report, WIDE_RULE))
    # Text after the last delimiter never starts a new block.
    num_blocks = F.ceil((F.size("segments") - 1) / SEGMENTS_PER_BLOCK).cast("int")
    first_segment = F.col("pos") * SEGMENTS_PER_BLOCK
    return (
        downloads.select("report_id", *RACE_FILE_KEYS, segments.alias("segments"))
        .select("*", F.posexplode(F.array_repeat(F.lit(0), num_blocks)))
        .select(
            "report_id",
            *RACE_FILE_KEYS,
            (F.col("pos") + 1).alias("block"),
            *[
                F.coalesce(F.get("segments", first_segment + offset), F.lit("")).alias(
                    name
                )
                for name, offset in SEGMENT_OFFSETS.items()
            ],
        )
    )


def humidity_override(going: Column, humidity: Column) -> Column:
    """Return ``BAD_GOING_HUMIDITY`` when the going is bad, and the reported humidity otherwise."""
    return F.when(going == BAD_GOING, BAD_GOING_HUMIDITY).otherwise(humidity)


def parse_race_headers(blocks: DataFrame) -> DataFrame:
    """Replace each block's header with the parsed race conditions. Missing values are null."""
    header = F.col("header")
    reported_humidity = text.first_match(header, HUMIDITY).cast("int")
    return (
        blocks.withColumns(
            {
                "going": text.first_match(header, GOING),
                "race_kind": text.first_match(header, RACE_KIND),
                "grade": text.first_match(header, GRADE).cast("int"),
                "distance": text.first_match(header, DISTANCE).cast("int"),
            }
        )
        .withColumn("humidity", humidity_override(F.col("going"), reported_humidity))
        .withColumn("regular", F.col("race_kind").eqNullSafe(REGULAR_KIND))
        .drop("header")
    )


def _entry_fields(tokens: Column) -> dict[str, Column]:
    position, start_number, horse, origin, sex, age, burden_weight, jockey, trainer = (
        text.token_at(tokens, index) for index in range(9)
    )
    return {
        "start_number": text.to_integer(start_number),
        "goal_number": text.to_integer(position),
        "horse_name": horse,
        "horse_birth": origin,
        "horse_sex": sex,
        "horse_age": text.to_integer(age),
        # Keep as a string so that it can be rounded to whole kilograms exactly.
        "burden_weight": text.to_decimal(burden_weight, "string"),
        "jockey_name": jockey,
        "teacher_name": trainer,
        "rating": F.when(F.size(tokens) == 10, 0).otherwise(
            text.to_integer(text.token_at(tokens, 10))
        ),
    }


def _weight_fields(groups: Column) -> dict[str, Column]:
    start_number, weight, weight_change, finish_time = (
        text.token_at(groups, index) for index in range(4)
    )
    return {
        "start_number": text.to_integer(start_number),
        "horse_weight": text.to_integer(weight),
        "horse_weight_diff": text.to_integer(weight_change),
        "record": finish_time,
    }


def _odds_fields(tokens: Column) -> dict[str, Column]:
    return {
        "start_number": text.to_integer(text.token_at(tokens, 1)),
        "win_odd": text.to_decimal(text.token_at(tokens, -2)),
        "place_odd": text.to_decimal(text.token_at(tokens, -1)),
    }


def parse_section_lines(blocks: DataFrame) -> DataFrame:
    """Parse each section into one row per line, with fields in a struct named after the section.

    A line is well-formed if none of its fields is null. ``start_number`` is null for other lines.
    """
    passthrough_cols = [name for name in blocks.columns if name not in SECTIONS]
    line = F.col("line")
    section = F.col("section")
    tokens = F.col("tokens")
    # Extract all four capture groups in one regex pass. Non-matching lines yield no tokens.
    weight_groups = F.regexp_replace(
        line, rf"(?sU)\A(?:.*?{WEIGHT_LINE})?.*", "$1 $2 $3 $4"
    )
    line_tokens = text.tokens(
        F.when(section == "weight", weight_groups).otherwise(line)
    )
    fields_by_section = {
        "entry": _entry_fields(tokens),
        "weight": _weight_fields(tokens),
        "odds": _odds_fields(tokens),
    }
    parsed_cols, start_numbers = [], []
    for name, fields in fields_by_section.items():
        values = [value.alias(field) for field, value in fields.items()]
        parsed_cols.append(
            F.when(section == name, F.struct("line_number", *values)).alias(name)
        )
        well_formed_sql = " AND ".join(
            f"{name}.{field} IS NOT NULL" for field in fields
        )
        start_numbers.append(
            F.when(F.expr(well_formed_sql), F.col(f"{name}.start_number"))
        )
    # Use a generator because it preserves the input partitioning, whereas ``unpivot`` does not.
    section_structs = [
        F.struct(F.lit(name), F.col(name).alias("text")) for name in SECTIONS
    ]
    return (
        blocks.select(
            *passthrough_cols,
            F.inline(F.array(*section_structs)).alias("section", "segment"),
        )
        .select(
            *passthrough_cols,
            "section",
            F.posexplode(F.split("segment", "\n")).alias("pos", "line"),
        )
        .withColumn("line_number", F.col("pos") + 1)
        .withColumn("tokens", text.prevent_inlining(line_tokens))
        .select(*passthrough_cols, "section", "line_number", "line", *parsed_cols)
        .withColumn("start_number", text.prevent_inlining(F.coalesce(*start_numbers)))
    )


def join_sections(lines: DataFrame) -> DataFrame:
    """Attach the runner's last well-formed line from each section to every line; null if absent."""
    runner_window = Window.partitionBy(*BLOCK, "start_number")
    return lines.withColumns(
        {
            name: F.when(F.isnotnull("start_number"), F.max(name).over(runner_window))
            for name in SECTIONS
        }
    )


def _runner_fields(lines: DataFrame) -> list[str]:
    return [
        f"{name}.{field}"
        for name in SECTIONS
        for field in lines.schema[name].dataType.names
        if field not in ("line_number", "start_number")
    ]


def _is_counted() -> Column:
    selected_line_numbers = [
        F.when(F.col("section") == name, F.col(f"{name}.line_number"))
        for name in SECTIONS
    ]
    return F.col("line_number") == F.coalesce(*selected_line_numbers)


def parse_runner_sections(downloads: DataFrame) -> DataFrame:
    """Return one row per runner listed in any section of a race, with its values as reported."""
    lines = join_sections(
        parse_section_lines(split_report_blocks(downloads).drop("header"))
    )
    first_section = F.coalesce(*[F.when(F.isnotnull(name), name) for name in SECTIONS])
    return (
        lines.filter(_is_counted() & (F.col("section") == first_section))
        .select(
            "meet",
            "report_date",
            "block",
            "start_number",
            *[F.col(f"{name}.line_number").alias(f"{name}_line") for name in SECTIONS],
            *_runner_fields(lines),
        )
        .withColumn("burden_weight", F.col("burden_weight").cast("double"))
    )


def parse_and_validate_lines(downloads: DataFrame) -> DataFrame:
    """Parse and validate report lines in a single pass.

    The result contains the entry line of each start (``loaded``), each rejected line of a regular
    race (with a ``reason``), and the first line of every block, since a block is assigned a race
    number even if it has no valid starts. It is the shared input of ``select_valid_starts``,
    ``rejected_lines`` and ``count_blocks_and_starts``.
    """
    blocks = parse_race_headers(split_report_blocks(downloads))
    regular_sections = [
        F.when(F.col("regular"), F.col(name)).otherwise("").alias(name)
        for name in SECTIONS
    ]
    is_entry = F.col("section") == "entry"
    is_first_line = is_entry & (F.col("line_number") == 1)
    is_blank = text.is_blank(F.col("line"))
    lines = parse_section_lines(blocks.select(*BLOCK, *CONDITIONS, *regular_sections))
    rejection_reason = (
        F.when(F.isnull("start_number"), F.when(~is_blank, "malformed"))
        .when(~_is_counted(), "superseded")
        .when(F.isnull("entry") | F.isnull("weight") | F.isnull("odds"), "unmatched")
    )
    return (
        join_sections(lines.filter(is_first_line | ~is_blank))
        .withColumn("reason", rejection_reason)
        .withColumn(
            "loaded", is_entry & F.isnotnull("start_number") & F.isnull("reason")
        )
        .filter(F.col("loaded") | F.isnotnull("reason") | is_first_line)
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines rejected as ``malformed``, ``superseded`` or ``unmatched``."""
    return parsed_lines.filter(F.isnotnull("reason")).select(
        "report_id",
        "meet",
        "report_date",
        "block",
        "section",
        "line_number",
        "line",
        "reason",
    )


def select_valid_starts(parsed_lines: DataFrame) -> DataFrame:
    """Return valid starts as typed columns, with their source download, block and entry line."""
    return (
        parsed_lines.filter("loaded")
        .select(
            *BLOCK,
            "line_number",
            "start_number",
            *CONDITIONS,
            *_runner_fields(parsed_lines),
        )
        .withColumns(
            {
                "round": week_round(F.col("report_date")),
                "current_day": F.col("report_date"),
                "burden_weight": F.col("burden_weight")
                .cast("decimal(10,0)")
                .cast("int"),
            }
        )
        .select(*BLOCK, "line_number", *START_VALUES)
    )


def count_blocks_and_starts(parsed_lines: DataFrame) -> DataFrame:
    """Count the ``blocks`` and valid ``starts`` in each download."""
    return parsed_lines.groupBy("report_id", *RACE_FILE_KEYS).agg(
        F.max("block").alias("blocks"), F.count_if("loaded").alias("starts")
    )


def with_race_sequence(rows: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Add ``round_detail``, a global race number ordered by date, racecourse and block.

    Only ``file_counts``, which has one row per file, is sorted. Each of its measures is also added
    as ``<measure>_before``, the total over all earlier files.
    """
    measure_cols = file_counts.drop("report_id", *RACE_FILE_KEYS).columns
    measures = {f"{name}_before": F.col(name) for name in measure_cols}
    offsets = with_offsets(file_counts, RACE_FILE_KEYS, measures).select(
        *RACE_FILE_KEYS, *measures
    )
    race_number = F.col("blocks_before") + F.col("block")
    return rows.join(offsets, list(RACE_FILE_KEYS)).withColumn(
        "round_detail", race_number
    )


def assign_start_ids(loaded: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Add sequential IDs to ``select_valid_starts`` rows, using ``count_blocks_and_starts`` output."""
    file_window = Window.partitionBy(*RACE_FILE_KEYS).orderBy("block", "line_number")
    return (
        with_race_sequence(loaded, file_counts)
        .withColumn("id", F.col("starts_before") + F.row_number().over(file_window))
        .to(RACE_STARTS_SCHEMA)
    )


def race_headers(downloads: DataFrame) -> DataFrame:
    """Return all reported races, regular or not, with their sequence numbers and conditions."""
    races = checkpoint(
        parse_race_headers(split_report_blocks(downloads)).drop(*SECTIONS)
    )
    file_counts = races.groupBy(*RACE_FILE_KEYS).agg(F.max("block").alias("blocks"))
    return with_race_sequence(races, file_counts).select(
        "round_detail",
        "meet",
        "report_date",
        "block",
        week_round(F.col("report_date")).alias("round"),
        *races.drop(*BLOCK).columns,
    )
