"""Rule-based PII detection using regular expressions and check digits."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furlong.llm import arrays


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


class _Rule(NamedTuple):
    """A detection rule. ``hint`` is a prefilter regex that every ``pattern`` match must satisfy."""

    hint: str
    pattern: str
    accepts: Callable[[str], bool]


# The email and IP patterns consume their leading run of characters even if the rest fails to match.
# The regex engine then scans that run once instead of retrying from each character.
_RULES = {
    "email": _Rule(
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda found: "@" in found,
    ),
    "ip": _Rule(r"[0-9]\.[0-9]+\.[0-9]", r"[0-9]+(?:(?:\.[0-9]+){3})?", _is_ip),
    "card": _Rule(r"[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": _Rule(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}

KINDS = tuple(_RULES)


def find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
    """Yield (row, kind, start, end) for each match, in code points, ordered by kind, row and start.

    Matches of one kind are leftmost and non-overlapping. Invalid matches are discarded entirely.
    """
    for kind, (prefilter, pattern, is_valid) in _RULES.items():
        for row in np.flatnonzero(
            arrays.numbers(pc.match_substring_regex(texts, prefilter))
        ).tolist():
            for match in re.finditer(pattern, texts[row].as_py()):
                if is_valid(match[0]):
                    yield row, kind, *match.span()
