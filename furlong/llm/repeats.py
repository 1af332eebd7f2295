"""Find the occurrences of keys that appear more than once in a corpus.

Most shingles and anchors in a corpus are unique. Shuffling them as rows would take several times
the size of the text, so they are shuffled in packed blocks and only repeats are expanded to rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.llm import arrays, frames
from furlong.llm.frames import SLICE_BYTES, to_record_batch, slice_by_bytes
from furlong.llm.texts import Texts

_BLOCK_SCHEMA = "bucket long, repeated boolean, block binary"
_SCATTER_BLOCK_SIZE = 256


def find_repeated_keys(
    docs: DataFrame,
    extract_occurrences: Callable[[np.ndarray, Texts], frames.Columns],
    fields: str,
) -> DataFrame:
    """Return all occurrences whose ``key`` appears at least twice, within or across documents.

    ``docs`` holds texts with unique ids. ``extract_occurrences`` maps a batch of ids and texts to
    the columns in ``fields``, where ``key`` must be a uniformly distributed 64-bit hash.

    Each batch sends one occurrence per key to that key's bucket. The remaining occurrences are
    known repeats and are scattered across all buckets, so a hot key does not cause task skew.
    """
    spark = docs.sparkSession
    max_bytes = frames.batch_bytes(spark)
    n_buckets = frames.bucket_count(spark, frames.text_bytes(docs))
    schema = frames.arrow_schema(fields)
    block_schema = frames.arrow_schema(_BLOCK_SCHEMA)
    dtype = np.dtype([(field.name, field.type.to_pandas_dtype()) for field in schema])

    def iter_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in slice_by_bytes(batch, batch["text"], SLICE_BYTES):
            columns = extract_occurrences(
                chunk["doc_id"].to_numpy(), Texts.of(chunk["text"])
            )
            yield np.rec.fromarrays([columns[name] for name in dtype.names], dtype)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch, batch["text"], max_bytes):
                for blocks in _partition_into_buckets(
                    np.concatenate(list(iter_records(chunk))), n_buckets
                ):
                    yield to_record_batch(blocks, block_schema)

    def filter_repeats(bucket: pa.Table) -> pa.Table:
        blocks = Texts.of(bucket["block"])
        records = _unpack_blocks(blocks, dtype)
        sizes = np.diff(blocks.offsets) // dtype.itemsize
        is_repeated = np.repeat(arrays.numbers(bucket["repeated"]), sizes)
        order, is_first, is_last = _key_runs(records)
        is_repeated[order[~(is_first & is_last)]] = True
        records = records[is_repeated]
        columns = {name: np.ascontiguousarray(records[name]) for name in dtype.names}
        return pa.table(to_record_batch(columns, schema))

    # Sort so that a retried task forms the same batches regardless of input row order.
    blocks = docs.sortWithinPartitions("doc_id").mapInArrow(emit_blocks, _BLOCK_SCHEMA)
    return blocks.groupBy("bucket").applyInArrow(filter_repeats, fields)


def _key_runs(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by key, and masks of each key's first and last record in that order."""
    keys = records["key"].astype(np.uint64)
    order = np.argsort(keys)
    is_first = arrays.changes(keys[order])
    return order, is_first, np.roll(is_first, -1)


def _partition_into_buckets(
    records: np.ndarray, n_buckets: int
) -> Iterator[frames.Columns]:
    order, is_first, is_last = _key_runs(records)
    is_unique = is_first & is_last
    # The sort is not stable, so pick each key's earliest record for determinism across machines.
    repeated_idx = order[~is_unique]
    first_idx = np.minimum.reduceat(repeated_idx, np.flatnonzero(is_first[~is_unique]))
    for is_repeated, indices in ((False, order[is_unique]), (True, first_idx)):
        selected = records.take(indices)
        high_bits = selected["key"].astype(np.uint64) >> np.uint64(32)
        buckets = (high_bits * np.uint64(n_buckets)) >> np.uint64(32)
        starts = np.flatnonzero(arrays.changes(buckets))
        yield _pack_blocks(selected, starts, buckets[starts], is_repeated)
    scatter_mask = np.zeros(len(records), bool)
    scatter_mask[repeated_idx], scatter_mask[first_idx] = True, False
    selected = records[scatter_mask]
    starts = np.arange(0, len(selected), _SCATTER_BLOCK_SIZE)
    block_hashes = arrays.mix64(
        arrays.mix64(selected["doc_id"][starts]).view(np.int64) + starts
    )
    yield _pack_blocks(selected, starts, block_hashes % np.uint64(n_buckets), True)


def _pack_blocks(
    records: np.ndarray, starts: np.ndarray, buckets: np.ndarray, is_repeated: bool
) -> frames.Columns:
    """Pack records into byte-transposed blocks so that small numbers compress well."""
    offsets = np.append(starts, len(records)) * records.itemsize
    blocks = _transpose_blocks(
        Texts(records.view(np.uint8), offsets), (-1, records.itemsize)
    )
    return {
        "bucket": buckets,
        "repeated": np.full(len(starts), is_repeated),
        "block": Texts(blocks, offsets).to_arrow(),
    }


def _unpack_blocks(blocks: Texts, dtype: np.dtype) -> np.ndarray:
    return _transpose_blocks(blocks, (dtype.itemsize, -1)).view(dtype)


def _transpose_blocks(blocks: Texts, shape: tuple[int, int]) -> np.ndarray:
    result = np.empty(len(blocks.data), np.uint8)
    for start, end in zip(
        blocks.offsets[:-1].tolist(), blocks.offsets[1:].tolist(), strict=True
    ):
        result[start:end].reshape(shape[::-1])[:] = (
            blocks.data[start:end].reshape(shape).T
        )
    return result
