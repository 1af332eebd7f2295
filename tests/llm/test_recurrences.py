"""Tests for counts and first occurrences shuffled in blocks, against an in-memory reference."""

import random
from collections import defaultdict

import numpy as np

from furlong.llm import arrays
from furlong.llm.recurrences import map_recurrences
from tests.llm import corpus


def test_reports_count_and_first_occurrence_of_each_repeated_word(spark, small_batches):
    def extract_words(doc_ids, texts):
        starts, ends, offsets = texts.words()
        return {
            "key": texts.hashes(starts, ends).view(np.int64),
            "doc_id": doc_ids[arrays.parent_indices(offsets)],
            "place": arrays.ranges(0, np.diff(offsets)),
            "note": ends - starts,
        }

    rng = random.Random(51)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "la " * 9_000,
        *(corpus.generate_text(rng, 60) for _ in range(150)),
    ]
    texts, occurrences_by_word = corpus.with_shuffled_ids(rng, texts), defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        for position, word in enumerate(corpus.words(text)):
            occurrences_by_word[word].append((doc_id, position))
    schema = "doc_id long, place int, note int, count long, first_doc_id long, first_place int"
    docs = corpus.documents(spark, texts)
    result_df = map_recurrences(
        docs, 200_000, extract_words, lambda batch: [batch], schema
    )
    assert sorted(result_df.collect()) == sorted(
        (*occurrence, len(word.encode()), len(occurrences), *occurrences[0])
        for word, occurrences in occurrences_by_word.items()
        for occurrence in occurrences
        if len(occurrences) > 1
    )
