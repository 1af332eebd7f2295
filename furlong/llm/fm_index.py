"""An FM-index over multiple symbol sequences, with batched pattern search.

The index's *rows* are the sorted suffixes of all sequences. It stores only the symbol preceding
each row (the Burrows-Wheeler transform) and a sampled suffix array. Rows that start with a pattern
are found by backward search, using rank queries on a wavelet tree. A row is located by applying the
LF mapping until it reaches a sampled position.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and for the
layout of the tree Claude and Navarro, "The wavelet matrix" (2012).
"""

import numpy as np

from furlong.llm import arrays
from furlong.llm.suffix_array import suffix_ranks

# Sentinel that terminates every sequence. It sorts before all other symbols.
END = 0

SAMPLE_DISTANCE = 16


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, each partitioning on the next bit.

    All left children of a level precede its right children, so descending takes one rank query.
    In the leaves, equal symbols are contiguous and in their original order.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_right = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        run_starts = np.flatnonzero(arrays.changes(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    @staticmethod
    def _down(
        level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        n_ones = level.rank(positions)
        return np.where(is_right, level.n_zeros + n_ones, positions - n_ones)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for bit, level in enumerate(self._levels):
            positions = self._down(level, positions, symbols & (1 << bit) != 0)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its ``rank`` at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_right = level.at(positions)
            symbols |= is_right.astype(np.int64) << bit
            positions = self._down(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """An index of the sequences in ``symbols``, delimited by ``offsets``. Symbols start at 1.

    Every ``sample_distance``-th position of each sequence is sampled, starting with the first.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        sample_distance: int = SAMPLE_DISTANCE,
    ) -> None:
        text = np.insert(symbols.astype(np.int32), offsets[1:], END)
        lengths = np.diff(offsets) + 1
        local_positions = arrays.ranges(0, lengths)
        counts = np.bincount(text)
        suffixes = _suffix_array(
            text, np.repeat(lengths, lengths) - local_positions, len(counts)
        )
        self._first_rows = arrays.lengths_to_offsets(counts)
        self._preceding = WaveletTree(text[suffixes - 1], len(counts))
        is_sampled = (local_positions % sample_distance == 0)[suffixes]
        self._sampled = BitVector(is_sampled)
        samples = suffixes[is_sampled]
        self._samples = samples - np.searchsorted(
            np.cumsum(lengths), samples, side="right"
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count per pattern (a range of ``symbols``)."""
        bounds = np.tile([[0], [self._first_rows[-1]]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - n_matched]
            ranks = self._preceding.rank(symbol, bounds.take(active, axis=1))
            bounds[:, active] = self._first_rows[symbol] + ranks
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the indexed symbols."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_rows[symbols] + ranks
            steps = steps + 1
        return positions


def _suffix_array(
    text: np.ndarray, suffix_lengths: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Return all positions sorted by suffix up to ``END``, with ties broken by sequence order."""
    symbol_bits = max((alphabet_size - 1).bit_length(), 8)
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(text)] * (suffix_lengths > offset)
    packed_ranks = suffix_ranks(keys, suffix_lengths, prefix_length) << 32 | np.arange(
        len(text)
    )
    return np.sort(packed_ranks) & 0xFFFFFFFF
