"""Tokenise report text and parse typed values. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value formats used in reports. Digits must be ASCII, and year 0 is invalid.
INTEGER_PATTERN = r"[+-]?[0-9]{1,9}"
DECIMAL_PATTERN = r"[0-9]{1,9}(?:\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"

# (?U) makes \s match all Unicode whitespace, such as the ideographic space.
TOKEN_PATTERN = r"(?U)\S+"
PRE_TAG_PATTERN = r"(?sU)<pre(?:\s[^>]*)?>(.*?)</pre>"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text``, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def first_match(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def tokens(line: Column) -> Column:
    """Split a line into whitespace-delimited tokens."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def token_at(line_tokens: Column, index: int) -> Column:
    """Return the token at ``index`` (0-based, negative from the end), or null if out of range."""
    return F.try_element_at(line_tokens, F.lit(index + 1 if index >= 0 else index))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(TOKEN_PATTERN)


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer of at most nine digits."""
    return F.when(matches_fully(text, INTEGER_PATTERN), text.try_cast("int"))


def all_integers(texts: Column) -> Column:
    """Check whether an array contains only tokens that ``to_integer`` accepts."""
    return matches_fully(
        F.concat_ws(" ", texts), f"{INTEGER_PATTERN}(?: {INTEGER_PATTERN})*"
    )


def to_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse an unsigned number with an optional fractional part."""
    return F.when(matches_fully(text, DECIMAL_PATTERN), text.try_cast(data_type))


def to_date(text: Column) -> Column:
    """Parse a valid year/month/day date, with or without zero padding."""
    return F.when(
        matches_fully(text, DATE_PATTERN), F.translate(text, "/", "-").try_cast("date")
    )


def preformatted_text(body: Column) -> Column:
    """Extract the raw, undecoded content of the first ``<pre>`` element, or null if absent."""
    return F.when(body.contains("<pre"), first_match(body, PRE_TAG_PATTERN))


def report_text(body: Column) -> Column:
    """Extract the report from a plain-text or HTML response body."""
    return F.coalesce(preformatted_text(body), body)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it.

    Catalyst inlines a projected expression into every predicate it pushes down, which would
    parse a line once per field. A generator blocks that predicate pushdown.
    """
    return F.explode(F.array(value))
