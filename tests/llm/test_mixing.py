"""Tests for weighted source mixing."""

import random
from collections import Counter
from itertools import combinations

import pytest

from furlong.llm import mixing
from tests.llm import corpus

SCHEMA = "doc_id long, text string, source string"


def make_documents(words_per_source: dict) -> list[tuple]:
    """Generate 100-word documents that add up to each source's word count."""
    rng = random.Random(11)
    sources = [
        source for source, size in words_per_source.items() for _ in range(size // 100)
    ]
    return [
        (doc_id, corpus.generate_text(rng, 100), source)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, many_partitions):
    # In code point order the weights are B 5, a 2, é 1 and null 5. B is capped immediately, and
    # redistributing its excess pushes the null source over its cap as well.
    rows = make_documents({"a": 7000, "B": 100, "é": 4100, None: 1800}) + [
        (900, None, "a")
    ]
    mix = mixing.mix_sources(
        corpus.table(spark, rows, SCHEMA), mixing.cyclic_weights([5, 2, 1])
    )
    usage = mixing.summarise_document_usage(mix).collect()
    targets = {"B": 300, None: 5400, "a": 7300 * 2 / 3, "é": 7300 / 3}
    sampled_words = Counter()
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert len(usage) == len(rows)
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_targets_and_slots_match_reference_implementation(spark):
    rng = random.Random(12)
    sizes = {f"s{i:02}": 100 * rng.choice([1, 1, 2, 5, 40]) for i in range(14)}
    weights, capped = dict(zip(sizes, [5, 2, 1] * 5)), set()
    while True:
        remaining_words = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        scale = remaining_words / sum(weights[name] for name in sizes.keys() - capped)
        if not (
            over_cap := {
                n for n in sizes.keys() - capped if scale * weights[n] > 3 * sizes[n]
            }
        ):
            break
        capped |= over_cap
    targets = {name: min(scale * weights[name], 3 * sizes[name]) for name in sizes}
    blocks = [
        name for name, target in targets.items() for _ in range(0, round(target), 100)
    ]
    n_bits = (len(blocks) - 1).bit_length()
    bit_reversed = [int(f"{slot:0{n_bits}b}"[::-1], 2) for slot in range(2**n_bits)]

    docs = corpus.table(spark, make_documents(sizes), SCHEMA)
    mix = mixing.mix_sources(docs, mixing.cyclic_weights([5, 2, 1]), block_words=100)
    usage = mixing.summarise_document_usage(mix).collect()
    assert capped and {row.source: row.target for row in usage} == pytest.approx(
        targets
    )
    assert sorted((slot, row.source) for row in usage for slot in row.slots) == [
        (slot, blocks[index])
        for slot, index in enumerate(bit_reversed)
        if index < len(blocks)
    ]


def test_every_schedule_window_approximates_source_weights(spark):
    rows = make_documents({"a": 6000, "b": 3000, "c": 3000, "unwanted": 3000})
    docs = corpus.table(spark, rows, SCHEMA)
    weights = {"a": 0.3, "b": 0.1, "c": 0.6}
    mix = mixing.mix_sources(docs, mixing.named_weights(weights), block_words=12)
    chunks = sorted(
        mix.pieces.collect(), key=lambda chunk: (chunk.slot, chunk.position)
    )
    blocks = {chunk.slot: [] for chunk in chunks}
    for chunk in chunks:
        chunk_words = rows[chunk.doc_id][1].split()[chunk.first_word :][: chunk.n_words]
        blocks[chunk.slot].append(" ".join(chunk_words))
    texts = corpus.collect_by_id(mixing.block_texts(mix, docs), "text", key="slot")
    assert texts == {slot: "\n".join(parts) for slot, parts in blocks.items()}
    assert {len(text.split()) for text in texts.values()} == {12}

    block_counts = Counter()
    for source in {chunk.slot: rows[chunk.doc_id][2] for chunk in chunks}.values():
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weights[name] * block_counts.total()) < 6
            for name in weights
        )
    assert block_counts == {"a": 375, "b": 125, "c": 750}

    doc_sources = [
        row.source
        for row in mixing.mixed_documents(mix, docs).orderBy("slot").collect()
    ]
    assert Counter(doc_sources) == {"a": 45, "b": 15, "c": 90}
    for start, end in combinations(range(151), 2):
        window = doc_sources[start:end]
        assert all(
            abs(window.count(n) - weights[n] * len(window)) < 2.5 for n in weights
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_chunks(n_partitions: int, seed: int) -> list:
        docs = corpus.table(
            spark, make_documents({"a": 900, "b": 4000}), SCHEMA, n_partitions
        )
        mix = mixing.mix_sources(docs, mixing.cyclic_weights([1]), seed=seed)
        return sorted(mix.pieces.collect())

    assert collect_chunks(1, 0) == collect_chunks(5, 0) != collect_chunks(5, 1)
