"""A linear-chain conditional random field, vectorised over batches of sequences.

Features are defined on the distinct words of a batch, so each word is featurised and scored once
however often it occurs. Sequences are processed in parallel, one array operation per time step.

Long sequences are split into chunks, also processed in parallel. Each chunk is first reduced to a
transfer matrix from the preceding label to its last label. These matrices pass exact messages
across chunk boundaries, so chunking does not change the result.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd

from furlong.llm import arrays
from furlong.llm.optimise import minimise

PIECE_TOKENS = 512


class Feature(NamedTuple):
    """A feature with one integer per distinct word, or a list per word if ``offsets`` is set.

    It describes the token ``shift`` positions after the one being labelled.
    """

    values: np.ndarray
    offsets: np.ndarray | None = None
    shift: int = 0


class Sequences:
    """Token sequences packed in time-major order: all first tokens, then all second tokens, etc.

    ``words`` holds each token's id in a vocabulary of size ``n_words``, and ``offsets`` delimits
    the sequences, which must be non-empty. Sequences are split into chunks, sorted longest first,
    so the chunks active at each step are a prefix of those active at the previous step. ``seams``
    holds the chunk boundaries: it pairs the indices of first chunks with those of second chunks,
    then second with third, and so on.
    """

    def __init__(
        self,
        words: np.ndarray,
        n_words: int,
        offsets: np.ndarray,
        chunk_size: int = PIECE_TOKENS,
    ) -> None:
        n_chunks = -(-np.diff(offsets) // chunk_size)
        ordinals = arrays.ranges(0, n_chunks)
        starts = np.repeat(offsets[:-1], n_chunks) + chunk_size * ordinals
        lengths = np.diff(starts, append=len(words))
        by_length = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        bounds, chunk_ids = arrays.lengths_to_offsets(batch_sizes), np.argsort(
            by_length
        )
        self._words = words
        self._lines = offsets
        self.n_words = n_words
        self.tokens = starts[by_length][
            arrays.ranges(0, batch_sizes)
        ] + arrays.parent_indices(bounds)
        self.firsts = slice(0, len(lengths))
        self.lasts = bounds[lengths[by_length] - 1] + np.arange(len(lengths))
        bounds = bounds.tolist()
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
        ]
        self.linked = np.sort(chunk_ids[np.repeat(n_chunks > 1, n_chunks)])
        by_ordinal = np.split(
            np.argsort(ordinals, kind="stable"), np.cumsum(np.bincount(ordinals))
        )
        self.openings = chunk_ids[by_ordinal[0]]
        self.seams = [
            (chunk_ids[chunks - 1], chunk_ids[chunks]) for chunks in by_ordinal[1:-1]
        ]

    def words_at(self, shift: int) -> np.ndarray:
        """Return the word id ``shift`` positions after each token, or ``n_words`` out of bounds."""
        shifted = np.roll(self._words, -shift)
        pad_lengths = np.minimum(abs(shift), np.diff(self._lines))
        pad_starts = self._lines[1:] - pad_lengths if shift > 0 else self._lines[:-1]
        shifted[arrays.ranges(pad_starts, pad_lengths)] = self.n_words
        return shifted[self.tokens]

    def across(
        self,
        initialise: Callable[[np.ndarray], np.ndarray],
        extend: Callable[..., np.ndarray],
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a transfer matrix lookup for the chunks of multi-chunk sequences.

        ``initialise`` builds the matrices from the first tokens, and ``extend`` adds each later
        token. The axes are (label before the chunk, latest label, chunk).
        """
        matrices = initialise(self.linked)
        for _, curr in self.steps if self.seams else ():
            active = self.linked[: np.searchsorted(self.linked, curr.stop - curr.start)]
            acc = matrices[..., : len(active)]
            acc[:] = extend(acc, curr.start + active)
        return lambda chunk_ids: matrices[..., np.searchsorted(self.linked, chunk_ids)]

    def in_text_order(self, values: np.ndarray) -> np.ndarray:
        """Restore the original token order along the last axis."""
        inverse = np.empty_like(self.tokens)
        inverse[self.tokens] = np.arange(len(inverse))
        return values.take(inverse, axis=-1)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, sequences: Sequences
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the label marginals, expected transition counts and log partition function.

    ``scores`` and ``transitions`` have one row per label. ``transitions`` has an extra last row for
    the start state.
    """
    max_scores = scores.max(axis=0)
    emissions, exp_transitions = np.exp(scores - max_scores), np.exp(transitions)
    label_transitions = exp_transitions[:-1]
    first = sequences.firsts
    forward, scales = np.empty_like(emissions), np.empty_like(max_scores)

    def forward_step(curr: slice, incoming: np.ndarray) -> None:
        mass = incoming * emissions[:, curr]
        scales[curr] = mass.sum(axis=0)
        np.divide(mass, scales[curr], out=forward[:, curr])

    def apply_emissions(incoming: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        mass = incoming * emissions.take(tokens, axis=1)
        return mass / mass.sum(axis=(0, 1))

    get_transfer = sequences.across(
        partial(apply_emissions, exp_transitions[..., None]),
        lambda acc, tokens: apply_emissions(label_transitions.T @ acc, tokens),
    )
    entry_probs = np.zeros((len(exp_transitions), first.stop), exp_transitions.dtype)
    entry_probs[-1, sequences.openings] = 1
    for left, right in sequences.seams:
        mass = np.einsum("in,ijn->jn", entry_probs[:, left], get_transfer(left))
        entry_probs[:-1, right] = mass / mass.sum(axis=0)
    forward_step(first, exp_transitions.T @ entry_probs)
    for prev, curr in sequences.steps:
        forward_step(curr, label_transitions.T @ forward[:, prev])

    emissions /= scales
    backward = np.ones_like(emissions)
    pair_sums = np.zeros_like(exp_transitions)
    for left, right in reversed(sequences.seams):
        mass = np.einsum(
            "ijn,jn->in", get_transfer(right)[:-1], backward[:, sequences.lasts[right]]
        )
        last = sequences.lasts[left]
        backward[:, last] = mass / (mass * forward[:, last]).sum(axis=0)
    for prev, curr in reversed(sequences.steps):
        message = emissions[:, curr] * backward[:, curr]
        backward[:, prev] = label_transitions @ message
        pair_sums[:-1] += forward[:, prev] @ message.T
    pair_sums += entry_probs @ (emissions[:, first] * backward[:, first]).T
    forward *= backward
    return (
        forward,
        pair_sums * exp_transitions,
        float((np.log(scales) + max_scores).sum(dtype=np.float64)),
    )


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, sequences: Sequences
) -> np.ndarray:
    """Decode the best label path for each sequence. Backtracking picks the lower label on ties."""
    # Scores accumulate along a sequence, and float32 would lose their differences on long ones.
    best = scores.astype(np.float64)
    transitions = transitions.astype(np.float64)
    label_transitions = transitions[:-1]
    prev_labels = _boundary_labels(best, transitions, sequences)
    for left, right in sequences.seams:
        off_path = np.arange(len(label_transitions))[:, None] != prev_labels[right]
        best[:, sequences.lasts[left]] += np.where(off_path, -np.inf, 0)
    best[:, sequences.firsts] += transitions[prev_labels].T
    for prev, curr in sequences.steps:
        best[:, curr] += (best[:, None, prev] + label_transitions[:, :, None]).max(
            axis=0
        )
    labels = np.empty(scores.shape[1], np.int64)
    last = sequences.steps[-1][1] if sequences.steps else sequences.firsts
    labels[last] = best[:, last].argmax(axis=0)
    for prev, curr in reversed(sequences.steps):
        best[:, prev] += label_transitions[:, labels[curr]]
        step = slice(prev.start, curr.start)
        labels[step] = best[:, step].argmax(axis=0)
    return labels


def _boundary_labels(
    scores: np.ndarray, transitions: np.ndarray, sequences: Sequences
) -> np.ndarray:
    """Return the best path's label before each chunk, or the start state for a first chunk."""
    transition_scores = transitions[..., None]
    start_state = len(scores)

    def extend(acc: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        best = acc[:, :1] + transition_scores[0]
        for label in range(1, start_state):
            np.maximum(best, acc[:, label, None] + transition_scores[label], out=best)
        return best + scores.take(tokens, axis=1)

    get_transfer = sequences.across(
        lambda tokens: transition_scores + scores.take(tokens, axis=1), extend
    )
    end_scores = np.zeros((len(scores), sequences.firsts.stop))
    end_scores[:, sequences.linked] = get_transfer(sequences.linked)[start_state]
    for left, right in sequences.seams:
        end_scores[:, right] = (
            end_scores[:, left][:, None] + get_transfer(right)[:start_state]
        ).max(axis=0)
    prev_labels = np.full(sequences.firsts.stop, start_state)
    end_labels = end_scores.argmax(axis=0)
    for left, right in reversed(sequences.seams):
        right_scores = get_transfer(right)[
            :start_state, end_labels[right], np.arange(len(right))
        ]
        prev_labels[right] = end_labels[left] = (
            end_scores[:, left] + right_scores
        ).argmax(axis=0)
    return prev_labels


def _scores(
    weights: np.ndarray, features: Sequence[Feature], sequences: Sequences
) -> np.ndarray:
    """Compute emission scores per label and token. Feature values index the rows of ``weights``."""
    shape = sequences.n_words + 1, weights.shape[1]
    by_shift = defaultdict(lambda: np.zeros(shape, weights.dtype))
    for rows, offsets, shift in features:
        selected = weights.take(rows, axis=0)
        by_shift[shift][:-1] += (
            selected if offsets is None else arrays.segment_sums(selected, offsets)
        )
    scores = np.zeros((len(sequences.tokens), weights.shape[1]), weights.dtype)
    for shift, word_scores in by_shift.items():
        scores += word_scores.take(sequences.words_at(shift), axis=0)
    return np.ascontiguousarray(scores.T)


class Crf:
    """A CRF fitted to token ``labels`` by maximum likelihood with an L2 ``penalty``.

    It has one weight per label for each feature value seen in training.
    """

    def __init__(
        self,
        features: Sequence[Feature],
        sequences: Sequences,
        labels: np.ndarray,
        n_labels: int,
        penalty: float,
        iterations: int,
    ) -> None:
        self._seen = [pd.Index(np.unique(feature.values)) for feature in features]
        self._bases = (
            arrays.lengths_to_offsets(np.array([len(seen) for seen in self._seen])) + 1
        )
        features, labels = self._as_rows(features), labels[sequences.tokens]
        n_rows = self._bases[-1]
        gold_idx = (labels, np.arange(len(labels)))
        prev_labels = np.full(len(labels), n_labels)
        for prev, curr in sequences.steps:
            prev_labels[curr] = labels[prev]
        for left, right in sequences.seams:
            prev_labels[right] = labels[sequences.lasts[left]]
        observed = np.zeros((n_labels + 1, n_labels))
        np.add.at(observed, (prev_labels, labels), 1)

        # For each feature occurrence, record its weight row and flattened (shift, word) index.
        shifts = sorted({feature.shift for feature in features})
        stride = sequences.n_words + 1
        weight_rows = np.concatenate([feature.values for feature in features])
        word_idx = np.concatenate(
            [
                shifts.index(shift) * stride
                + (
                    np.arange(len(rows))
                    if offsets is None
                    else arrays.parent_indices(offsets)
                )
                for rows, offsets, shift in features
            ]
        )
        context_words = [sequences.words_at(shift) for shift in shifts]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = np.split(params.reshape(-1, n_labels), [n_rows])
            scores = _scores(weights, features, sequences)
            errors, expected, log_z = forward_backward(scores, transitions, sequences)
            errors[gold_idx] -= 1
            gradient = penalty * params.reshape(-1, n_labels)
            gradient[n_rows:] += expected - observed
            for label, error in enumerate(errors):
                word_errors = np.concatenate(
                    [np.bincount(ids, error, stride) for ids in context_words]
                )
                gradient[:n_rows, label] += np.bincount(
                    weight_rows, word_errors[word_idx], n_rows
                )
            gold_score = (
                scores[gold_idx].sum(dtype=np.float64) + (observed * transitions).sum()
            )
            return (
                log_z - gold_score + penalty / 2 * float(params @ params),
                gradient.ravel(),
            )

        initial_params = np.zeros((n_rows + n_labels + 1) * n_labels, np.float32)
        fitted = minimise(objective, initial_params, iterations).reshape(-1, n_labels)
        self._weights, self.transitions = np.split(fitted, [n_rows])

    def _as_rows(self, features: Sequence[Feature]) -> list[Feature]:
        """Map feature values to weight rows. Unseen values map to row 0, which is all zeros."""
        indices = [
            seen.get_indexer(feature.values)
            for seen, feature in zip(self._seen, features)
        ]
        return [
            feature._replace(values=(rows + base) * (rows >= 0))
            for feature, rows, base in zip(
                features, indices, self._bases[:-1], strict=True
            )
        ]

    def probabilities(
        self, features: Sequence[Feature], sequences: Sequences
    ) -> np.ndarray:
        """Return each token's label marginals given its whole sequence, with one row per label."""
        scores = _scores(self._weights, self._as_rows(features), sequences)
        return sequences.in_text_order(
            forward_backward(scores, self.transitions, sequences)[0]
        )

    def best_labels(
        self, features: Sequence[Feature], sequences: Sequences
    ) -> np.ndarray:
        """Return each token's label on the Viterbi path through its sequence."""
        scores = _scores(self._weights, self._as_rows(features), sequences)
        return sequences.in_text_order(viterbi(scores, self.transitions, sequences))
