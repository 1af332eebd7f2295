"""Tests for connected components and duplicate key detection."""

import random
from collections import Counter

import numpy as np

from furlong.llm import arrays
from furlong.llm.components import connected_components
from furlong.llm.repeats import _partition_into_buckets, find_repeated_keys
from furlong.session import Scratch
from tests.llm import corpus


def test_connects_long_chains_and_star_graphs_across_batches(spark, small_batches):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 300), 400)
    edges = [*zip(chain, chain[1:]), *[(9999, leaf) for leaf in range(1000, 1300)]]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)] * 2
    with Scratch(spark) as scratch:
        components = connected_components(
            corpus.table(spark, edges, "a long, b long"), scratch
        )
        labels = corpus.collect_by_id(components, "component", key="id")
    assert labels == corpus.least_connected(
        {node for edge in edges for node in edge}, edges
    )


def test_returns_each_occurrence_of_repeated_key_once(spark, small_batches):
    rng = random.Random(2)
    texts = {doc_id: "always " + corpus.generate_text(rng, 60) for doc_id in range(200)}

    def extract_word_keys(doc_ids, batch):
        starts, ends, offsets = batch.words()
        return {
            "key": batch.hashes(starts, ends).view(np.int64),
            "doc_id": np.repeat(doc_ids, np.diff(offsets)),
            "place": arrays.ranges(0, np.diff(offsets)),
        }

    docs = corpus.documents(spark, texts)
    actual = find_repeated_keys(
        docs, extract_word_keys, "key long, doc_id long, place int"
    ).collect()
    counts = Counter(" ".join(texts.values()).split())
    assert sorted((row.doc_id, row.place) for row in actual) == [
        (doc_id, pos)
        for doc_id, text in texts.items()
        for pos, word in enumerate(text.split())
        if counts[word] > 1
    ]


def test_distributes_hot_key_across_buckets():
    records = np.rec.fromarrays(
        [np.full(100_000, 7), np.arange(100_000)], names="key,doc_id"
    )
    bytes_per_bucket = Counter()
    for blocks in _partition_into_buckets(records, 40):
        for bucket, block in zip(
            blocks["bucket"], blocks["block"].to_pylist(), strict=True
        ):
            bytes_per_bucket[bucket] += len(block)
    assert bytes_per_bucket.total() == records.nbytes
    assert max(bytes_per_bucket.values()) < records.nbytes / 15
