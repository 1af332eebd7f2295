"""Tests for paragraph deduplication."""

import random

import numpy as np
import pytest

from furlong.llm import paragraph_dedup
from tests.llm import corpus


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.99), (0.5, 0.9), (0.05, 0.99), (1, 0.9)]
)
def test_uses_fewest_bands_that_meet_target_recall(threshold, recall):
    bands, rows = paragraph_dedup.tune_bands(threshold, recall)
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )


def test_collision_rate_at_threshold_meets_target_recall():
    tokens = np.arange(3000 * 100).reshape(3000, 100)
    band_shape = paragraph_dedup.tune_bands(0.8, 0.99)
    offsets = 90 * np.arange(3001)
    left = paragraph_dedup.band_keys(tokens[:, :90].ravel(), offsets, *band_shape)
    right = paragraph_dedup.band_keys(tokens[:, 10:].ravel(), offsets, *band_shape)
    assert (left == right).any(axis=1).mean() > 0.985
    assert not (left[1:] == right[:-1]).any()


def test_line_clusters_match_brute_force(spark, small_batches):
    rng = random.Random(7)
    lines = [corpus.generate_text(rng, 60) for _ in range(30)]
    lines += [
        corpus.apply_random_edits(rng, line, rng.randint(0, 14))
        for line in lines[:10] * 9
    ]
    # Shuffle the words to break up shared sequences, so only whole lines count as paragraphs.
    lines = [" ".join(rng.sample(line.split(), len(line.split()))) for line in lines]
    rng.shuffle(lines)
    texts = {
        doc_id: "\n".join(lines[3 * doc_id : 3 * doc_id + 3]) for doc_id in range(40)
    }
    shingles = {i: corpus.shingles(line, 1) for i, line in enumerate(lines)}
    components = corpus.least_connected(shingles, corpus.similar(shingles, 80))
    expected_lines = [
        line if components[i] == i else "" for i, line in enumerate(lines)
    ]
    assert 40 < expected_lines.count("") < 90
    docs = corpus.documents(spark, texts)
    result_df = paragraph_dedup.remove_repeated_paragraphs(
        docs, width=1, recall=0.99999
    )
    assert corpus.collect_by_id(result_df, "kept_text") == {
        doc_id: "\n".join(expected_lines[3 * doc_id : 3 * doc_id + 3])
        for doc_id in texts
    }


def test_removes_duplicate_passages_at_any_position(spark, small_batches):
    rng = random.Random(8)

    def add_context(passage: str) -> str:
        return (
            f"{corpus.generate_text(rng, 70)} {passage} {corpus.generate_text(rng, 70)}"
        )

    passages = [corpus.generate_text(rng, 50, "south") for _ in range(20)]
    short_line = corpus.generate_text(rng, 25)
    long_line = corpus.generate_text(rng, 150)
    texts = {i: add_context(passage) for i, passage in enumerate(passages)}
    texts |= {
        100 + i: add_context(passage.replace(" ", "\n", 3 * i))
        for i, passage in enumerate(passages)
    }
    texts |= {200 + i: add_context(f"\n{short_line}\n") for i in range(10)}
    texts |= {
        300: long_line,
        301: f"Heading\n{corpus.apply_random_edits(rng, long_line, 2)}\nFooter",
    }
    result_df = paragraph_dedup.remove_repeated_paragraphs(
        corpus.documents(spark, texts)
    )
    results = corpus.collect_by_id(result_df, "kept_text", "removed", "first_doc_ids")
    for i, passage in enumerate(passages):
        _, [(start, end)], first_doc_ids = results.pop(100 + i)
        removed = texts[100 + i][start:end].split()
        assert (
            " ".join(removed) in passage and len(removed) >= 40 and first_doc_ids == [i]
        )
    assert results.pop(301)[0] == "Heading\n\nFooter"
    assert results == {doc_id: (texts[doc_id], [], []) for doc_id in results}


def embed_passage(rng: random.Random, passage: str) -> str:
    return f"{corpus.generate_text(rng, 70)} {passage} {corpus.generate_text(rng, 70)}"


def deduplicate_texts(spark, texts: dict[int, str]) -> dict[int, str]:
    result_df = paragraph_dedup.remove_repeated_paragraphs(
        corpus.documents(spark, texts)
    )
    return corpus.collect_by_id(result_df, "kept_text")


def is_passage_removed(original: str, deduplicated: str) -> bool:
    """Return whether the surrounding text is intact and at most ten passage words remain."""
    before = original.split()
    after = deduplicated.split()
    return (after[:70], after[-70:]) == (before[:70], before[-70:]) and len(
        after
    ) <= 150


def test_removes_passages_when_surrounding_text_is_also_duplicated(
    spark, small_batches
):
    rng = random.Random(9)
    a, b, c, inner = (corpus.generate_text(rng, 60, "south") for _ in range(4))
    head, middle, tail = (
        corpus.generate_text(rng, n_words, "south") for n_words in (35, 20, 18)
    )
    outer = " ".join(
        [
            corpus.generate_text(rng, 30, "east"),
            inner,
            corpus.generate_text(rng, 30, "east"),
        ]
    )
    passages = {1: a, 2: a, 11: b, 12: b, 21: c, 22: c, 31: outer, 32: outer, 33: inner}
    passages |= {40: f"{middle} {tail}", 41: f"{head} {middle}", 42: f"{head} {middle}"}
    texts = {
        doc_id: embed_passage(rng, passage) for doc_id, passage in passages.items()
    }
    texts |= {
        3: texts[1],
        13: corpus.apply_random_edits(rng, texts[11], 1),
        23: texts[22],
        43: texts[41],
    }
    deduplicated = deduplicate_texts(spark, texts)
    assert [
        n
        for n in (2, 12, 22, 32, 33, 42)
        if not is_passage_removed(texts[n], deduplicated[n])
    ] == []
    assert all(deduplicated[n] == texts[n] for n in (1, 11, 21, 31, 40, 41))
    assert all(deduplicated[n] == "" for n in (3, 13, 23, 43))


def changed(text: str, *positions: int) -> str:
    return " ".join(
        f"{word}x" if n in positions else word for n, word in enumerate(text.split())
    )


def test_removes_edited_passages_within_lines_and_across_short_lines(
    spark, small_batches
):
    rng = random.Random(10)

    def wrap_passage(passage: str) -> str:
        words = passage.split()
        lines = [
            " ".join(words[start : start + 9]) for start in range(0, len(words), 9)
        ]
        return "\n".join(
            [
                corpus.generate_text(rng, 6),
                "",
                *lines,
                " \r",
                corpus.generate_text(rng, 6),
            ]
        )

    a, b, c, d, e = (corpus.generate_text(rng, 70, "south") for _ in range(5))
    long_text = corpus.generate_text(rng, 300, "south")
    passages = {
        1: a,
        2: changed(a, 35),
        11: b,
        12: changed(b, 35),
        21: c,
        22: changed(c, 35),
    }
    passages |= {
        31: long_text,
        32: changed(long_text, 30, 60, 68, 270),
        41: d,
        42: changed(d, 17, 35, 52),
    }
    texts = {
        doc_id: embed_passage(rng, passage) for doc_id, passage in passages.items()
    }
    texts |= {
        13: texts[11],
        23: texts[22],
        51: wrap_passage(e),
        52: wrap_passage(changed(e, 35)),
    }
    deduplicated = deduplicate_texts(spark, texts)
    assert [
        n for n in (2, 12, 22, 32) if not is_passage_removed(texts[n], deduplicated[n])
    ] == []
    assert deduplicated[52].split() == texts[52].split()[:6] + texts[52].split()[-6:]
    assert all(deduplicated[n] == texts[n] for n in (1, 11, 21, 31, 41, 42, 51))


def test_removes_overlapping_quotes_and_preserves_original(spark, monkeypatch):
    monkeypatch.setattr(paragraph_dedup, "_LEAST_PASS_BYTES", 400_000)
    monkeypatch.setattr(paragraph_dedup, "_LOT", 50)
    rng = random.Random(11)
    words = corpus.generate_text(rng, 400, "south").split()
    quotes = {n: changed(" ".join(words[n : n + 120]), 60) for n in range(1, 280, 3)}
    texts = {0: " ".join(words)} | {
        n: embed_passage(rng, quote) for n, quote in quotes.items()
    }
    deduplicated = deduplicate_texts(spark, texts)
    assert deduplicated[0] == texts[0]
    assert all(is_passage_removed(texts[n], deduplicated[n]) for n in quotes)


def test_keeps_one_copy_of_consecutively_repeated_passage(spark):
    passage = corpus.generate_text(random.Random(12), 60, "south")
    deduplicated = deduplicate_texts(spark, {1: " ".join([passage] * 4)})[1]
    assert deduplicated.startswith(passage) and len(deduplicated.split()) <= 70


def test_line_deduplication_with_defaults_matches_brute_force(spark, small_batches):
    """Lines have the minimum paragraph length, so no partial line counts as a paragraph."""
    rng = random.Random(13)
    originals = [corpus.generate_text(rng, 40) for _ in range(40)]
    lines = originals.copy()
    lines += [
        changed(line, *rng.sample([0, 1, 38, 39], 2)) for line in originals[:12] * 4
    ]
    lines += [changed(line, 13, 26) for line in originals[:8] * 2]
    rng.shuffle(lines)
    shingles = {i: corpus.shingles(line, 5) for i, line in enumerate(lines)}
    components = corpus.least_connected(shingles, corpus.similar(shingles, 80))
    expected = {i: line * (components[i] == i) for i, line in enumerate(lines)}
    assert deduplicate_texts(spark, dict(enumerate(lines))) == expected
    assert sum(map(bool, expected.values())) == 48
