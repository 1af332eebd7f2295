"""Suffix sorting for repetitive texts using prefix-free parsing.

A *trigger* is a short window whose rolling hash falls below a threshold. A *phrase* runs from one
trigger to the end of the next, so identical text is split into identical phrases. No phrase suffix
longer than a trigger is a proper prefix of another. Two text suffixes can therefore be compared by
the remainder of their current phrases, with ties broken by the phrases that follow. The first
comparison uses the suffix array of the *dictionary* of distinct phrases, and the second uses that
of the *parse*, the sequence of phrases. Both are small when the texts are repetitive.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

from typing import NamedTuple

import numpy as np

from furlong.llm import arrays
from furlong.llm.texts import Texts

TRIGGER_BYTES = 4
TRIGGER_SPACING = 12


class PrefixFreeParse(NamedTuple):
    """Phrases in text order: their ``starts``, their ``dictionary`` indices (``numbers``), and the
    ``offsets`` that group them by text."""

    dictionary: Texts
    numbers: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def prefix_free_parse(texts: Texts, window: int, spacing: int) -> PrefixFreeParse:
    """Split texts into phrases at triggers of ``window`` bytes, on average ``spacing`` apart."""
    triggers = np.flatnonzero(
        arrays.rolling_hashes(texts.data, window) <= (2**64 - 1) // spacing
    )
    text_ends = np.repeat(
        texts.offsets[1:], np.diff(np.searchsorted(triggers, texts.offsets))
    )
    is_start = np.zeros(len(texts.data) + 1, bool)
    is_start[triggers[triggers + window <= text_ends]] = is_start[texts.offsets] = True
    bounds = np.flatnonzero(is_start)
    offsets = np.searchsorted(bounds, texts.offsets)
    ends = np.minimum(
        bounds[1:] + window, np.repeat(texts.offsets[1:], np.diff(offsets))
    )
    dictionary, phrase_ids = texts.cut(bounds[:-1], ends).distinct()
    return PrefixFreeParse(Texts.of(dictionary), phrase_ids, bounds[:-1], offsets)


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the length of the suffix starting at each element of each list."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def suffix_ranks(keys: np.ndarray, lengths: np.ndarray, prefix_len: int) -> np.ndarray:
    """Rank all suffixes of several strings by prefix doubling. Equal suffixes share a rank.

    ``keys`` must order the suffixes by their first ``prefix_len`` symbols. Only suffixes with
    unresolved ties are re-sorted.
    """
    pending = np.argsort(keys)
    is_start = arrays.changes(keys[pending])
    ranks = np.empty(len(keys), np.int64)
    ranks[pending] = arrays.run_start_indices(is_start)
    while True:
        is_tied = ~(is_start & np.roll(is_start, -1))
        pending = pending[is_tied & (lengths[pending] >= prefix_len)]
        if not len(pending):
            return ranks
        prefix_ranks = ranks[pending]
        next_ranks = (ranks.take(pending + prefix_len, mode="clip") + 1) * (
            lengths[pending] > prefix_len
        )
        keys = prefix_ranks * (len(ranks) + 1) + next_ranks
        order = np.argsort(keys)
        pending = pending[order]
        is_start = arrays.changes(keys[order])
        rank_offsets = arrays.run_start_indices(is_start) - arrays.run_start_indices(
            arrays.changes(prefix_ranks)
        )
        ranks[pending] = prefix_ranks + rank_offsets
        prefix_len *= 2


def _dictionary_ranks(dictionary: Texts) -> np.ndarray:
    """Rank dictionary suffixes. The initial key is up to seven leading bytes, then their count."""
    lengths = _suffix_lengths(dictionary.offsets)
    n_key_bytes = np.minimum(lengths, 7).view(np.uint64)
    unused_bits = np.uint64(64) - np.uint64(8) * n_key_bytes
    keys = dictionary.eight_bytes(">")[:-1] >> unused_bits << unused_bits | n_key_bytes
    return suffix_ranks(keys, lengths, 7)


def suffix_order(
    texts: Texts,
    positions: np.ndarray,
    window: int = TRIGGER_BYTES,
    spacing: int = TRIGGER_SPACING,
) -> np.ndarray:
    """Return the permutation that sorts ``positions`` by the text suffix starting at each one."""
    dictionary, phrase_ids, starts, offsets = prefix_free_parse(texts, window, spacing)
    dict_ranks = _dictionary_ranks(dictionary)
    dict_starts = dictionary.offsets[phrase_ids]
    phrases_left = _suffix_lengths(offsets)
    parse_ranks = suffix_ranks(dict_ranks[dict_starts], phrases_left, 1)
    next_ranks = (np.roll(parse_ranks, -1) + 1) * (phrases_left > 1)
    phrase_idx = arrays.parent_indices(np.append(starts, len(texts.data)))[positions]
    phrase_suffix_ranks = dict_ranks[(dict_starts - starts)[phrase_idx] + positions]
    return np.argsort(
        phrase_suffix_ranks * (len(phrase_ids) + 1) + next_ranks[phrase_idx]
    )
