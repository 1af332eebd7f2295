"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from furlong.llm import candidates, jaccard_join
from furlong.session import Scratch
from tests.llm import corpus


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(4)
    samples = [
        *corpus.EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    for n_words, n_copies in [(30, 12), (60, 25), (150, 40), (12, 6)]:
        base = corpus.generate_text(rng, n_words)
        samples += [
            corpus.apply_random_edits(rng, base, rng.randint(0, 4))
            for _ in range(n_copies)
        ]
    words = corpus.generate_text(rng, 400).split()
    samples += [
        " ".join(words[i : i + rng.randint(70, 90)]) for i in rng.sample(range(300), 60)
    ]
    footer = corpus.generate_text(rng, 40)
    samples += [
        f"{corpus.generate_text(rng, rng.randint(1, 12))}\n{footer}" for _ in range(40)
    ]
    return corpus.with_shuffled_ids(rng, samples)


@pytest.mark.parametrize(
    ("width", "percent", "orders"), [(4, 85, 3), (5, 80, 1), (2, 50, 4)]
)
def test_groups_match_brute_force(
    spark, small_batches, monkeypatch, texts, width, percent, orders
):
    monkeypatch.setattr(candidates, "TILE", 7)
    shingles = {doc_id: corpus.shingles(text, width) for doc_id, text in texts.items()}
    components = corpus.least_connected(shingles, corpus.similar(shingles, percent))
    docs = corpus.documents(spark, texts)
    result_df = jaccard_join.find_similarity_groups(docs, width, percent / 100, orders)
    assert corpus.collect_by_id(result_df, "n_shingles", "component_id", "kept") == {
        doc_id: (
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in texts
    }


def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch, texts):
    monkeypatch.setattr(candidates, "TILE", 7)
    shingles = {doc_id: corpus.shingles(text, 5) for doc_id, text in texts.items()}
    set_ids = corpus.least_connected(shingles, corpus.similar(shingles, 100))
    links, members = jaccard_join.find_similar_pairs(corpus.documents(spark, texts))
    assert corpus.collect_by_id(members, "set_id") == set_ids
    assert sorted(map(tuple, links.collect())) == [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in corpus.similar(
            {set_id: shingles[set_id] for set_id in set_ids.values()}, 80
        )
    ]


def test_templated_texts_store_only_pairs_passing_all_prefix_filters(
    spark, monkeypatch
):
    rng = random.Random(5)
    calls = []
    original_verify = jaccard_join._Index.verify

    def verify_spy(index, pairs):
        prefixes = corpus.collect_by_id(index.sets, "prefixes", key="id")
        calls.append(
            [zip(prefixes[a], prefixes[b], strict=True) for a, b in pairs.collect()]
        )
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard_join._Index, "verify", verify_spy)
    texts = {
        doc_id: " ".join(f"w{n}{rng.choice('ab') * (n % 10 == 5)}" for n in range(200))
        for doc_id in range(300)
    }
    shingles = {doc_id: corpus.shingles(text, 4) for doc_id, text in texts.items()}
    links = corpus.similar(shingles, 85)
    result_df = jaccard_join.find_similarity_groups(
        corpus.documents(spark, texts), 4, 0.85
    )
    assert corpus.collect_by_id(result_df, "component_id") == corpus.least_connected(
        shingles, links
    )
    _, cross_list_pairs = calls
    assert links and len(cross_list_pairs) < 0.02 * 300 * 299 / 2
    assert all(
        set(a) & set(b) for pair_prefixes in cross_list_pairs for a, b in pair_prefixes
    )


def test_links_pair_exactly_at_threshold(spark):
    def make_numbered_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = {
        1: make_numbered_text("a", 23),
        2: make_numbered_text("a", 20),
        3: make_numbered_text("b", 22),
        4: make_numbered_text("b", 19),
    }
    deduplicated_df = jaccard_join.drop_near_duplicates(
        corpus.documents(spark, texts), 4, 0.85
    )
    assert set(corpus.collect_by_id(deduplicated_df, "text")) == {1, 3, 4}


def test_near_duplicate_group_needs_one_comparison_per_duplicate(spark):
    rows = [(key, item, 100, 110) for key in range(3) for item in range(2000)]
    comparison_counts = []

    def verify(pairs):
        comparison_counts.append(pairs.count())
        return pairs

    input_df = corpus.table(spark, rows, "key long, id long, size long, reach long")
    entries = candidates.filter_viable_entries(input_df)
    with Scratch(spark) as scratch:
        groups = candidates.find_linked_components(entries, verify, scratch)
        assert corpus.collect_by_id(groups, "component", key="id") == dict.fromkeys(
            range(2000), 0
        )
    assert comparison_counts == [1999]


def test_token_orderings_are_distinct_and_consistent_across_sets():
    tokens = np.arange(200)
    counts = np.arange(200) % 5 + 2
    orderings = [jaccard_join.sort_tokens(tokens, counts, i).tolist() for i in range(3)]
    assert len({tuple(ordering[:30]) for ordering in orderings}) == 3
    for i, ordering in enumerate(orderings):
        odd_tokens = jaccard_join.sort_tokens(tokens[::-2].copy(), counts[::-2], i)
        assert odd_tokens.tolist() == [token for token in ordering if token % 2]
