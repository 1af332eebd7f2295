"""Vectorised extraction of words, shingles and anchors from the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from furlong.llm import arrays

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Half-open ranges in a batch. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Byte strings stored in one contiguous buffer, delimited by offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert the strings to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges, which may overlap, as separate strings."""
        bounds = np.column_stack([starts, ends]).astype(np.int64, copy=False).ravel()
        if len(bounds) and (starts[1:] >= ends[:-1]).all():
            with_gaps = Texts(self.data, bounds).to_arrow()
            return Texts.of(with_gaps.take(np.arange(0, len(bounds), 2)))
        lengths = ends - starts
        return Texts(
            self.data[arrays.ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def lowered(self) -> "Texts":
        """Return the strings with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data - np.uint8(0x09)) <= 0x0D - 0x09)

    def runs(self, mask: np.ndarray, singleton_mask: np.ndarray | None = None) -> Spans:
        """Find each text's maximal runs in ``mask``. A ``singleton_mask`` byte is its own run."""
        can_merge = mask if singleton_mask is None else mask & ~singleton_mask
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = ~(can_merge[:-1] & can_merge[1:])
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(mask & is_boundary[:-1])
        ends = np.flatnonzero(mask & is_boundary[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.is_space())

    def line_offsets(self, starts: np.ndarray) -> np.ndarray:
        """Return offsets that group word ``starts`` by line, skipping lines without words."""
        breaks = np.concatenate([np.flatnonzero(self.data == 0x0A), self.offsets])
        return np.unique(np.searchsorted(starts, breaks))

    def eight_bytes(self, byte_order: str = "<") -> np.ndarray:
        """Read a 64-bit integer at every byte position, zero-padding past the end of the batch."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, f"{byte_order}u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        chunks = self.eight_bytes()
        lengths = ends - starts
        hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * arrays.HASH_MULTIPLIER
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        byte_offsets = 8 * arrays.ranges(1, n_tail_chunks)
        span_idx = np.repeat(long_idx, n_tail_chunks)
        tail = (
            chunks[starts[span_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
        )
        tail += byte_offsets.view(np.uint64) * arrays.HASH_MULTIPLIER
        hashes[long_idx] += arrays.segment_sums(
            arrays.mix64(tail), arrays.lengths_to_offsets(n_tail_chunks)
        )
        return arrays.mix64(hashes)

    def in_code_points(self, spans: Spans) -> Spans:
        """Convert byte spans in the batch to code point positions relative to each text."""
        continuation_idx = np.flatnonzero((self.data & 0xC0) == 0x80)

        def to_code_points(positions: np.ndarray) -> np.ndarray:
            return positions - np.searchsorted(continuation_idx, positions)

        text_starts = np.repeat(
            to_code_points(self.offsets[:-1]), np.diff(spans.offsets)
        )
        return Spans(
            to_code_points(spans.starts) - text_starts,
            to_code_points(spans.ends) - text_starts,
            spans.offsets,
        )

    def covered(self, spans: pa.Array) -> Spans:
        """Merge each text's list of ``start`` and ``end`` byte ranges into maximal spans."""
        values, offsets = arrays.flat(spans)
        # Leave a one-position gap between texts so that spans do not merge across them.
        padded_offsets = self.offsets + np.arange(len(self.offsets))
        text_starts = padded_offsets[arrays.parent_indices(offsets)]
        starts, ends = arrays.merge_intervals(
            *[
                arrays.numbers(values.field(name)) + text_starts
                for name in ("start", "end")
            ]
        )
        offsets = np.searchsorted(starts, padded_offsets)
        text_idx = arrays.parent_indices(offsets)
        return Spans(starts - text_idx, ends - text_idx, offsets)

    def without(self, spans: Spans) -> "Texts":
        """Return the texts with ``spans`` removed. The spans must be sorted and disjoint."""
        remaining = self.cut(
            np.append(0, spans.ends), np.append(spans.starts, len(self.data))
        )
        removed_bytes = arrays.lengths_to_offsets(spans.ends - spans.starts)[
            spans.offsets
        ]
        return Texts(remaining.data, self.offsets - removed_bytes)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's distinct ``width``-word shingles, and their offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle
    containing all of them, and a text without words yields none.
    """
    words = texts.words()
    return shingles_from_word_hashes(
        texts.lowered().hashes(words.starts, words.ends), words.offsets, width
    )


def shingles_from_word_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same result as ``shingle_sets`` from precomputed word hashes."""
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    counts = np.maximum(n_words + padding - width + 1, 0)
    starts = arrays.ranges(arrays.lengths_to_offsets(n_words + padding)[:-1], counts)
    shingles = arrays.rolling_hashes(hashes, width)[starts]
    return arrays.distinct_per_list(
        shingles.view(np.int64), arrays.lengths_to_offsets(counts)
    )


def anchored_segments(
    symbols: np.ndarray, offsets: np.ndarray, window_len: int, anchor_len: int
) -> tuple[np.ndarray, Spans]:
    """Cover all windows of ``window_len`` symbols with short segments keyed by minimiser.

    A window's minimiser is the smallest hash among its substrings of ``anchor_len`` symbols, so
    identical windows get the same key regardless of position. Adjacent windows with the same key
    share a segment.
    """
    minimisers = arrays.sliding_minima(
        arrays.rolling_hashes(symbols, anchor_len), window_len - anchor_len + 1
    )
    n_windows = np.maximum(np.diff(offsets) - window_len + 1, 0)
    is_start = np.append(arrays.changes(minimisers), True)
    is_start[offsets] = is_start[offsets[:-1] + n_windows] = True
    bounds = np.flatnonzero(is_start)
    starts, stops = bounds[:-1], bounds[1:]
    text_idx = arrays.parent_indices(np.searchsorted(starts, offsets))
    has_full_window = starts < (offsets[:-1] + n_windows)[text_idx]
    starts = starts[has_full_window]
    stops = stops[has_full_window]
    # Split long runs, since periodic text can keep the same key indefinitely.
    n_segments = -((starts - stops) // window_len)
    starts = np.repeat(starts, n_segments) + window_len * arrays.ranges(0, n_segments)
    ends = (
        np.minimum(np.repeat(stops, n_segments), starts + window_len) + window_len - 1
    )
    keys = arrays.mix64(minimisers[starts]).view(np.int64)
    return keys, Spans(starts, ends, np.searchsorted(starts, offsets))
