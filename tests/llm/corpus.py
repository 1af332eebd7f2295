"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furlong.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "kar vik sten holm ska gr rud ath fjo bjor".split(),
    "south": "la mio ne ció pe ra lu za qui ño".split(),
    "east": "жи ва но сть ко ра ми ль про де".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  two",
    "\0",
    "𝒳 é\u0301\u3000漢字 \x1c\x85",
    "12 .. !",
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, n_partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema)).repartition(
        n_partitions
    )


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return table(spark, texts.items(), "doc_id long, text string")


def collect_by_id(rows: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    collected = rows.select(key, *columns).collect()
    result = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(result) == len(collected)
    return result


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    edited_words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(edited_words))
        edited_words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(edited_words)


def with_shuffled_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    ids = rng.sample(range(-len(texts), 3 * len(texts)), len(texts) - 1)
    return dict(zip([2**62, *ids], texts, strict=True))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def similar(sets: dict, min_jaccard_pct: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= min_jaccard_pct * len(sets[a] | sets[b])
    ]


def least_connected(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
