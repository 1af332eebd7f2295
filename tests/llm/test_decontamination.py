"""Tests for the FM-index and decontamination against brute-force scans. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furlong.llm import arrays, decontamination
from furlong.llm.fm_index import FmIndex, WaveletTree
from tests.llm import corpus

BENCHMARK_SCHEMA = "item_id long, text string"


@given(st.lists(st.integers(0, 20), min_size=1, max_size=200))
@settings(deadline=None, database=None)
def test_wavelet_tree_access_and_rank_match_brute_force(symbols):
    tree = WaveletTree(np.array(symbols), 21)
    positions = np.arange(len(symbols))
    actual_symbols, ranks = tree.access(positions)
    assert actual_symbols.tolist() == symbols
    assert ranks.tolist() == [
        symbols[:pos].count(symbol) for pos, symbol in enumerate(symbols)
    ]
    last_symbol = np.full(len(symbols), symbols[-1])
    assert (
        tree.rank(last_symbol, positions + 1).tolist()
        == np.cumsum(last_symbol == symbols).tolist()
    )


@given(st.lists(st.text("abc", max_size=70), min_size=1, max_size=6), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_fm_index_locates_all_matches_within_sequence_boundaries(
    texts, sample_distance
):
    texts = [*texts, "abc", texts[0]]
    concatenated = "".join(texts)
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    symbols = np.frombuffer(concatenated.encode(), np.uint8) - ord("a") + 1
    index = FmIndex(symbols, offsets, sample_distance)
    starts = np.arange(len(concatenated))
    lengths = np.minimum(starts % 12 + 1, len(concatenated) - starts)
    match_ranges = index.search(symbols, starts, lengths)
    for start, length, first, count in zip(starts, lengths, *match_ranges, strict=True):
        pattern = re.compile(f"(?={concatenated[start : start + length]})")
        expected = [
            offset + match.start()
            for offset, text in zip(offsets, texts)
            for match in pattern.finditer(text)
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple[int, list, list]:
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = words(item)
        size = min(width, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(doc_words) if item else 0):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add("" if item_id is None else str(item_id))
    starts = [pos for pos in sorted(hit_positions) if pos - 1 not in hit_positions]
    ends = [pos + 1 for pos in sorted(hit_positions) if pos + 1 not in hit_positions]
    return len(doc_words), list(zip(starts, ends, strict=True)), sorted(item_ids)


@pytest.mark.parametrize(("width", "block_bytes"), [(10, 2**20), (3, 900)])
def test_find_contamination_matches_brute_force(
    spark, small_batches, width, block_bytes
):
    rng = random.Random(31)
    passages = [
        corpus.generate_text(rng, rng.randint(3, 30), language)
        for language in [*corpus.SYLLABLES] * 5
    ]
    items = [
        *enumerate(passages),
        (100, passages[3]),
        (100, passages[4]),
        (None, "ONE, two"),
    ]
    items += [
        (7, None),
        (8, ""),
        (9, "?!"),
        (20, "la " * 15),
        (21, "kar"),
        (22, "É_𝒳"),
        items[0],
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "la " * 400,
        "é 𝒳",
        "É-𝒳",
        *passages,
        *passages[:3],
    ]
    for passage in passages * 4:
        edited = (
            corpus.apply_random_edits(rng, passage, rng.randint(0, 2))
            .title()
            .replace(" ", ",\n", 2)
        )
        texts.append(
            f"{corpus.generate_text(rng, rng.randint(0, 40))} {edited} {edited[:25]}"
        )
    texts = corpus.with_shuffled_ids(rng, texts)
    docs = corpus.documents(spark, texts)
    benchmark = corpus.table(spark, items, BENCHMARK_SCHEMA)
    actual = decontamination.find_contamination(docs, benchmark, width, block_bytes)
    expected = {
        doc_id: reference_contamination(text, items, width)
        for doc_id, text in texts.items()
    }
    assert corpus.collect_by_id(actual, "n_words", "hit_spans", "item_ids") == expected
    assert 10 < sum(bool(spans) for _, spans, _ in expected.values()) < len(texts) - 5


def test_removes_only_contaminated_spans(spark):
    docs = corpus.documents(
        spark, {1: "é: What, is 2+2? Say. what is", 2: "what is", 3: None}
    )
    benchmark = corpus.table(
        spark, [(10, "What is 2 + 2?"), (9, "say")], BENCHMARK_SCHEMA
    )
    actual = decontamination.remove_contamination(docs, benchmark, width=3)
    assert corpus.collect_by_id(actual, "kept_text", "removed", "item_ids") == {
        1: ("é: . what is", [(3, 20)], ["10", "9"]),
        2: ("what is", [], []),
        3: ("", [], []),
    }
    empty_benchmark_result = decontamination.find_contamination(
        docs, benchmark.limit(0)
    )
    assert corpus.collect_by_id(empty_benchmark_result, "n_words", "hit_spans") == {
        1: (8, []),
        2: (2, []),
        3: (0, []),
    }
