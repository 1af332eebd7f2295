"""Tests for linear-chain CRF inference against brute-force path enumeration."""

from itertools import product

import numpy as np
import pytest

from furlong.llm import crf
from furlong.llm.optimise import minimise


@pytest.mark.parametrize("piece_tokens", [1, 2, 3, 512])
def test_forward_backward_and_viterbi_match_brute_force(piece_tokens):
    rng = np.random.default_rng(12)
    line_offsets = np.array([0, 2, 7, 8, 12, 14])
    scores = rng.normal(size=(3, 14))
    transitions = rng.normal(size=(4, 3))
    sequences = crf.Sequences(np.arange(14), 14, line_offsets, piece_tokens)
    packed = scores[:, sequences.tokens]

    marginals = np.zeros((3, 14))
    counts = np.zeros((4, 3))
    best_labels = []
    log_normaliser = 0
    for start, end in zip(line_offsets, line_offsets[1:]):
        paths, positions = list(product(range(3), repeat=end - start)), np.arange(
            start, end
        )
        weights = np.exp(
            [
                (scores[path, positions] + transitions[(3, *path[:-1]), path]).sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, positions] += probability
            np.add.at(counts, ((3, *path[:-1]), path), probability)
        best_labels += paths[weights.argmax()]
        log_normaliser += np.log(weights.sum())

    actual = crf.forward_backward(packed, transitions, sequences)
    assert np.allclose(sequences.in_text_order(actual[0]), marginals)
    assert np.allclose(actual[1], counts)
    assert actual[2] == pytest.approx(log_normaliser)
    assert (
        sequences.in_text_order(crf.viterbi(packed, transitions, sequences)).tolist()
        == best_labels
    )


def test_chunked_inference_matches_unchunked_on_long_lines():
    rng = np.random.default_rng(13)
    line_offsets = np.array([0, 3, 5_003, 5_516, 6_540])
    word_ids = np.arange(6_540)
    scores = rng.normal(scale=0.1, size=(4, 6_540))
    transitions = rng.normal(size=(5, 4)) / 99 + 9 * np.eye(5, 4)
    results = []
    for piece_tokens in (crf.PIECE_TOKENS, 10**6):
        sequences = crf.Sequences(word_ids, 6_540, line_offsets, piece_tokens)
        packed = scores[:, sequences.tokens]
        marginals, counts, log_normaliser = crf.forward_backward(
            packed, transitions, sequences
        )
        token_outputs = [
            marginals,
            crf.viterbi(packed, transitions, sequences),
            sequences.words_at(-2),
        ]
        results.append(
            [*map(sequences.in_text_order, token_outputs), counts, log_normaliser]
        )
    assert all(
        np.allclose(chunked, unchunked)
        for chunked, unchunked in zip(*results, strict=True)
    )
    assert results[0][2][[1, 2, 4, 515]].tolist() == [6_540, 0, 6_540, 513]


def test_viterbi_breaks_ties_by_lowest_label():
    sequences = crf.Sequences(np.arange(7), 7, np.array([0, 7]), 3)
    assert not crf.viterbi(np.zeros((3, 7)), np.zeros((4, 3)), sequences).any()


def test_transitions_determine_labels_of_ambiguous_words():
    features = [crf.Feature(np.arange(3))]
    sequences = crf.Sequences(
        np.array([0, 2, 2, 1, 2, 2] * 20), 3, np.arange(0, 121, 3)
    )
    model = crf.Crf(features, sequences, np.array([0, 0, 0, 1, 1, 1] * 20), 2, 0.1, 50)
    held_out = crf.Sequences(np.array([1, 2, 2, 2, 2, 0, 2]), 3, np.array([0, 5, 7]))
    assert model.best_labels(features, held_out).tolist() == [1, 1, 1, 1, 1, 0, 0]


def test_minimises_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 1000.0])
    solution = minimise(
        lambda x: (curvature @ (x - 2) ** 2, 2 * curvature * (x - 2)), np.zeros(3), 60
    )
    assert np.allclose(solution, 2, atol=1e-4)
