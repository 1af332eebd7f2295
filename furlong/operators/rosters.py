"""Parse weekly rosters into horse, jockey and trainer snapshots in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import text
from furlong.functions.dates import age_days, career_days, week_round
from furlong.operators.downloads import ROSTER_FILE_KEYS
from furlong.operators.numbering import with_offsets
from furlong.schemas import COUNTERS, KINDS, SNAPSHOT_SCHEMAS

# Token indices of the text and date fields in a line.
TEXT_TOKENS = {"name": 0, "birth_place": 1, "gender": 2, "grade": 5}
BIRTH_TOKENS = {"horse": 3, "jockey": 2, "trainer": 2}
DEBUT_TOKENS = {"jockey": 4, "trainer": 4}

# Numeric fields, in the order they appear in a line.
NUMBERS = {
    "horse": (*COUNTERS, "rating"),
    "jockey": ("age", "weight_1", "weight_2", *COUNTERS),
    "trainer": ("age", *COUNTERS),
}

FEWEST_TOKENS = {"horse": 10, "jockey": 15, "trainer": 13}
UNRATED_HORSE_TOKENS = 21

# Keywords that identify a header line: "jockey name" and "trainer name".
TITLE_WORDS = {"jockey": "기수명", "trainer": "조교사명"}

LINE = ("report_id", "kind", "meet", "report_date", "line_number")
REASONS = ("short", "bad_date", "bad_number")


def _case_by_kind(values: Mapping[str, object]) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == kind, value) for kind, value in values.items()]
    )


def _parse_horse_numbers(tokens: Column) -> Column:
    """Extract the counters and rating, indexing from the end as a line's middle varies in length.

    A rating shifts the counters one token to the left. The rating defaults to 0 for unrated horses.
    """
    has_rating = (F.size(tokens) != UNRATED_HORSE_TOKENS) & text.matches_fully(
        text.token_at(tokens, -11), text.INTEGER_PATTERN
    )
    with_rating = F.array_append(
        F.slice(tokens, -11, len(COUNTERS)), text.token_at(tokens, -2)
    )
    without_rating = F.array_append(F.slice(tokens, -10, len(COUNTERS)), "0")
    return F.when(has_rating, with_rating).otherwise(without_rating)


def _parse_person_numbers(tokens: Column) -> Column:
    """Extract the age (between the two dates) and the numeric fields after the debut date."""
    num_trailing_fields = _case_by_kind(
        {kind: len(NUMBERS[kind]) - 1 for kind in DEBUT_TOKENS}
    )
    return F.concat(
        F.array(text.token_at(tokens, 3)), F.slice(tokens, 6, num_trailing_fields)
    )


def judge_lines(downloads: DataFrame) -> DataFrame:
    """Parse and validate roster lines, skipping blanks and headers. Rejects get a ``reason``."""
    line = F.col("line")
    tokens = F.col("tokens")
    is_horse = F.col("kind") == "horse"
    lines = F.split(text.report_text(F.col("body")), "\n")
    is_header = F.coalesce(line.contains(_case_by_kind(TITLE_WORDS)), F.lit(False))
    numbers = F.when(is_horse, _parse_horse_numbers(tokens)).otherwise(
        _parse_person_numbers(tokens)
    )
    values = F.struct(
        F.slice(tokens, 1, max(TEXT_TOKENS.values()) + 1).alias("texts"),
        text.to_date(F.get(tokens, _case_by_kind(BIRTH_TOKENS))).alias("birth_date"),
        text.to_date(F.get(tokens, _case_by_kind(DEBUT_TOKENS))).alias("debut_date"),
        numbers.alias("numbers"),
    )
    has_invalid_date = F.isnull("values.birth_date") | (
        ~is_horse & F.isnull("values.debut_date")
    )
    rejection_reason = (
        F.when(F.size(tokens) < _case_by_kind(FEWEST_TOKENS), "short")
        .when(has_invalid_date, "bad_date")
        .when(~text.all_integers(F.col("values.numbers")), "bad_number")
    )
    return (
        downloads.filter(F.col("kind").isin(*KINDS))
        .select(
            "report_id", *ROSTER_FILE_KEYS, F.posexplode(lines).alias("pos", "line")
        )
        .filter(~text.is_blank(line) & ~is_header)
        .withColumn("line_number", F.col("pos") + 1)
        .withColumn("tokens", text.prevent_inlining(text.tokens(line)))
        .withColumn("values", text.prevent_inlining(values))
        .select(*LINE, "line", "values.*", rejection_reason.alias("reason"))
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines rejected as ``short``, ``bad_date`` or ``bad_number``."""
    return parsed_lines.filter(F.isnotnull("reason")).select(*LINE, "line", "reason")


def select_valid_snapshots(parsed_lines: DataFrame, kind: str) -> DataFrame:
    """Return valid snapshots of ``kind`` as typed columns, with their source download and line."""
    report_date = F.col("report_date")
    fields = {
        **{name: F.get("texts", index) for name, index in TEXT_TOKENS.items()},
        **{
            name: F.get("numbers", index).try_cast("int")
            for index, name in enumerate(NUMBERS[kind])
        },
        "round": week_round(report_date),
        "current_day": report_date,
        "age_day": age_days(report_date, F.col("birth_date")),
        "carrer_day": career_days(report_date, F.col("debut_date")),
    }
    return (
        parsed_lines.filter(F.isnull("reason") & (F.col("kind") == kind))
        .withColumns(fields)
        .select(*LINE, *[name for name in SNAPSHOT_SCHEMAS[kind].names if name != "id"])
    )


def assign_snapshot_ids(loaded: DataFrame, kind: str) -> DataFrame:
    """Add sequential IDs to ``select_valid_snapshots`` rows, by date, racecourse and line."""
    file_keys = ["report_date", "meet"]
    file_counts = loaded.groupBy(*file_keys).count()
    offsets = with_offsets(file_counts, file_keys, {"rows_before": F.col("count")})
    file_window = Window.partitionBy(*file_keys).orderBy("line_number")
    return (
        loaded.join(offsets, file_keys)
        .withColumn("id", F.col("rows_before") + F.row_number().over(file_window))
        .to(SNAPSHOT_SCHEMAS[kind])
    )
