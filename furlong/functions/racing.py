"""Column expressions that derive outcomes, times, grades and categories from race report fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.functions.numeric import flag
from furlong.functions.text import matches_fully

# One-hot column names mapped to the raw report values for a horse's origin and sex.
ORIGIN_FLAGS = {"birth_korea": "한", "birth_america": "미", "birth_other": "한(포)"}
SEX_FLAGS = {"male": "수", "female": "암", "castration": "거"}

# Race distances, in metres.
DISTANCES = (1000, 1200, 1300, 1400, 1600, 1700, 1800, 1900, 2000, 2300)
DISTANCE_FLAGS = {f"distance_{metres}": metres for metres in DISTANCES}

# Lower bound of track moisture, in per cent, for each course condition bucket.
HUMIDITY_EDGES = (0, 5, 10, 15, 20)
CONDITION_FLAGS = {
    f"course_condition_{bucket}": bucket for bucket in range(1, len(HUMIDITY_EDGES) + 1)
}

# Odds outside these limits are placeholders or data errors, not real prices.
MIN_ODDS = 1
MAX_ODDS = 10_000


def target(position: Column) -> Column:
    """Return the model label: 1 for finishing first, otherwise 0."""
    return flag(position == 1)


def is_win(position: Column) -> Column:
    """Check whether a finish is a win in an entity's history. Position 0 counts; null does not."""
    return position < 2


def is_place(position: Column) -> Column:
    """Check whether a finish counts as a top-three place in an entity's history."""
    return position < 4


def outcome_labels(position: Column) -> dict[str, Column]:
    """Return the binary label columns ``target``, ``win`` and ``place``."""
    return {
        "target": target(position),
        "win": flag(is_win(position)),
        "place": flag(is_place(position)),
    }


def category_flags(
    value: Column, categories: Mapping[str, object]
) -> dict[str, Column]:
    """One-hot encode ``value``. Null and unknown categories produce all zeros."""
    return {name: flag(value == category) for name, category in categories.items()}


def course_condition(
    humidity: Column, edges: tuple[int, ...] = HUMIDITY_EDGES
) -> Column:
    """Bucket track moisture, starting at 1 for the driest; null below the first edge."""
    return F.when(humidity >= edges[0], sum(flag(humidity >= edge) for edge in edges))


def record_seconds(record: Column) -> Column:
    """Parse a finish time ``m:s.t`` into seconds. ``t`` is tenths, even with multiple digits."""
    parts = F.split(F.replace(record, F.lit("."), F.lit(":")), ":")
    minutes, seconds, tenths = (
        F.get(parts, index).try_cast("double") for index in range(3)
    )
    well_formed = matches_fully(record, r"[0-9]+:[0-9]+\.[0-9]+")
    return F.when(well_formed, minutes * 60 + seconds + tenths / 10)


def is_graded(grade: Column) -> Column:
    """Check whether a horse's grade is one character followed by digits, e.g. 국5 but not 국미."""
    return matches_fully(grade, ".[0-9]+")


def grade_digit(grade: Column) -> Column:
    """Parse the last character of a horse's grade as an integer."""
    return F.right(grade, F.lit(1)).try_cast("int")


def has_riding_weight(weight: Column) -> Column:
    """Check whether a jockey's weight is present; rosters use 0 for a missing weight."""
    return weight != 0


def is_bettable(odds: Column) -> Column:
    """Check whether the odds are within the valid betting range."""
    return odds.between(MIN_ODDS, MAX_ODDS)
