"""A count-min sketch for identifying keys that occur only once.

Each key increments one counter per row, and its estimated count is the minimum of those counters.
The sketch never underestimates, so an estimate of one proves that an inserted key is unique. As
only uniqueness matters, counters saturate at two and use two bits: seen once and seen twice.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays

SKETCH_DEPTH = 3

# Counters per key in each row, enough to identify 99% of the unique keys.
COUNTERS_PER_KEY = 4

# Size limit for the collected and broadcast sketch. Once it is reached, false positives increase.
MAX_BYTES = 64 << 20

# Sketches are merged in segments of this size.
_SEGMENT_BYTES = 16 << 10

_SEGMENT_SCHEMA = "segment long, once binary, twice binary"


def _counter_indices(keys: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the counter index of every key for each row of the sketch."""
    width = 8 * n_bytes // SKETCH_DEPTH
    return np.array(
        [arrays.mix64(keys, row) % width + row * width for row in range(SKETCH_DEPTH)],
        np.int64,
    )


def _is_set(bits: np.ndarray, counters: np.ndarray) -> np.ndarray:
    return bits[counters >> 3] >> (counters & 7) & 1 == 1


def _set(bits: np.ndarray, counters: np.ndarray) -> None:
    np.bitwise_or.at(bits, counters >> 3, (1 << (counters & 7)).astype(np.uint8))


def _build_segment_batch(
    segment_id: int, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"segment": [segment_id], "once": [bytes(once)], "twice": [bytes(twice)]}
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge segments incrementally, so memory use does not grow with the number of sketches."""
    merged = {}
    for batch in batches:
        for segment_id, *bitmaps in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            once, twice = (np.frombuffer(bitmap, np.uint8) for bitmap in bitmaps)
            prev_once, prev_twice = merged.get(segment_id, (0, 0))
            merged[segment_id] = prev_once | once, prev_twice | twice | prev_once & once
    for segment_id, bitmaps in merged.items():
        yield _build_segment_batch(segment_id, *bitmaps)


def build_duplicate_key_filter(
    keys: DataFrame, max_bytes: int = MAX_BYTES
) -> Callable[[Column], Column]:
    """Build a duplicate-key predicate from a single materialised column of 64-bit ``keys``.

    The predicate is true for every key that occurs more than once, with few false positives.
    """
    target_bytes = min(
        keys.count() * SKETCH_DEPTH * COUNTERS_PER_KEY // 8 + 1, max_bytes
    )
    n_segments = math.ceil(target_bytes / _SEGMENT_BYTES)
    shape = n_segments, target_bytes // n_segments
    n_bytes = math.prod(shape)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, n_bytes), np.uint8)
        for batch in batches:
            indices = _counter_indices(batch[0].to_numpy(), n_bytes)
            counters, counts = np.unique(indices, return_counts=True)
            _set(twice, counters[(counts > 1) | _is_set(once, counters)])
            _set(once, counters)
        for segment_id, bitmaps in enumerate(
            zip(once.reshape(shape), twice.reshape(shape))
        ):
            if bitmaps[0].any():
                yield _build_segment_batch(segment_id, *bitmaps)

    segments = keys.mapInArrow(sketch_partition, _SEGMENT_SCHEMA).repartition("segment")
    seen_twice = np.zeros(shape, np.uint8)
    for segment_id, twice in (
        segments.mapInArrow(_merge_segments, _SEGMENT_SCHEMA).drop("once").collect()
    ):
        seen_twice[segment_id] = np.frombuffer(twice, np.uint8)
    sketch_bc = keys.sparkSession.sparkContext.broadcast(seen_twice.ravel())

    @F.arrow_udf("boolean")
    def may_be_duplicate(column: pa.Array) -> pa.Array:
        return pa.array(
            _is_set(sketch_bc.value, _counter_indices(column.to_numpy(), n_bytes)).all(
                axis=0
            )
        )

    return may_be_duplicate
