"""Tests for exact deduplication."""

import hashlib
import random
from collections import Counter

import pytest

from furlong.llm import exact_dedup
from tests.llm import corpus


def test_misra_gries_counts_are_within_error_bound():
    rng = random.Random(0)
    items = [bytes([min(int(rng.paretovariate(0.6)), 255)]) for _ in range(5000)]
    summary = exact_dedup.misra_gries(
        (items[i : i + 70] for i in range(0, 5000, 70)), 9
    )
    assert len(summary) <= 9
    for item, count in Counter(items).items():
        assert count - 500 <= summary.get(item, 0) <= count


@pytest.mark.parametrize("counters", [2, 4096])
def test_duplicate_groups_do_not_depend_on_heavy_hitters(
    spark, small_batches, counters
):
    rng = random.Random(3)
    duplicates = [rng.choice(["a b", "ab", "a\x0b\x0cb", "a \nb"]) for _ in range(150)]
    others = [corpus.generate_text(rng, 1) for _ in range(250)]
    texts = corpus.with_shuffled_ids(
        rng, [*duplicates, *others, *corpus.EDGE_CASE_TEXTS, "a\xa0b", "Ab"]
    )
    normalised = {doc_id: "".join(corpus.words(text)) for doc_id, text in texts.items()}
    expected = {}
    for doc_id, text in normalised.items():
        group = [other_id for other_id in normalised if normalised[other_id] == text]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected[doc_id] = (keep_id, len(group), keep_id == doc_id, digest)
    result_df = exact_dedup.find_exact_duplicates(
        corpus.documents(spark, texts), counters=counters
    )
    assert (
        corpus.collect_by_id(result_df, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_length_is_counted_in_code_points(spark):
    docs = corpus.documents(spark, {1: "𝒳y", 2: "𝒳 y", 3: " 𝒳y"})
    assert corpus.collect_by_id(exact_dedup.drop_exact_duplicates(docs), "text") == {
        2: "𝒳 y"
    }


def test_dropping_few_duplicates_does_not_shuffle_text(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "256k"})
    docs = spark.range(250_000).selectExpr(
        "id AS doc_id", "string(id % 230000) AS text"
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert deduplicated_df.count() == 230_000
