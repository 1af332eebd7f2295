"""Annotate each occurrence of a key with the key's corpus-wide count and first location.

Occurrences are never materialised as rows. Each batch of texts sends one request per distinct key
to that key's bucket, in packed blocks. The bucket aggregates the keys that recur and returns the
responses to the source batch. A hot key present in every text therefore skews neither a bucket nor
a batch.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from furlong.llm import arrays, frames
from furlong.llm.frames import SLICE_BYTES, to_record_batch, slice_by_bytes
from furlong.llm.texts import Texts

Records = dict[str, np.ndarray]

# An occurrence has a uniformly distributed ``key``, a position in its text (``place``) and an
# arbitrary payload (``note``). A key's first occurrence in a batch holds the batch's ``count`` for
# that key, and the others hold 0.
_REQUEST_LAYOUT = {
    "key": "<i8",
    "doc_id": "<i8",
    "place": "<i4",
    "note": "<i4",
    "count": "<i8",
}
_RESPONSE_LAYOUT = {**_REQUEST_LAYOUT, "first_doc_id": "<i8", "first_place": "<i4"}

_BLOCK_SCHEMA = "bucket long, batch long, block binary"
_SCATTER_BLOCK_SIZE = 4096


def map_recurrences(
    docs: DataFrame,
    n_bytes: int,
    extract_occurrences: Callable[[np.ndarray, Texts], Records],
    map_func: Callable[[Records], Iterator[frames.Columns]],
    fields: str,
) -> DataFrame:
    """Apply ``map_func`` to each batch's occurrences of recurring keys, producing ``fields``.

    ``docs`` must have unique ids and about ``n_bytes`` of text. ``extract_occurrences`` maps ids
    and texts to ``key``, ``doc_id``, ``place`` and ``note`` columns, with each key's occurrences in
    text order. ``map_func`` receives all recurring occurrences for a batch of documents, sorted by
    ``doc_id``, ``place`` and ``key``, along with each key's total ``count``, ``first_doc_id`` and
    ``first_place``.
    """
    spark = docs.sparkSession
    # Occurrence records need about twice as much memory as other operations on the same text.
    max_bytes = frames.batch_bytes(spark) // 2
    n_buckets = frames.bucket_count(spark, 2 * n_bytes)
    schema = frames.arrow_schema(fields)
    block_schema = frames.arrow_schema(_BLOCK_SCHEMA)

    def emit_requests(batch: pa.RecordBatch) -> Iterator[frames.Columns]:
        chunks = [
            extract_occurrences(chunk["doc_id"].to_numpy(), Texts.of(chunk["text"]))
            for chunk in slice_by_bytes(batch, batch["text"], SLICE_BYTES)
        ]
        records = {
            name: np.concatenate(
                [chunk.pop(name) for chunk in chunks], dtype=_REQUEST_LAYOUT[name]
            )
            for name in list(chunks[0])
        }
        yield _build_requests(records, batch["doc_id"][0].as_py(), n_buckets)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(_build_responses(bucket), block_schema))

    def process_responses(batch: pa.Table) -> pa.Table:
        results = [
            to_record_batch(columns, schema)
            for columns in map_func(_propagate_responses(batch))
        ]
        return pa.Table.from_batches(results, schema)

    # Sort so that a retried task forms the same batches regardless of input row order.
    requests = frames.map_texts(
        docs.sortWithinPartitions("doc_id"), emit_requests, _BLOCK_SCHEMA, max_bytes
    )
    responses = requests.groupBy("bucket").applyInArrow(aggregate_bucket, _BLOCK_SCHEMA)
    return responses.groupBy("batch").applyInArrow(process_responses, fields)


def _build_requests(records: Records, batch_id: int, n_buckets: int) -> frames.Columns:
    """Route each key's first occurrence to its hash bucket and scatter the rest across buckets."""
    order = np.argsort(records["key"].view(np.uint64))
    run_starts = np.flatnonzero(arrays.changes(records["key"][order]))
    first_idx = np.minimum.reduceat(order, run_starts)
    high_bits = records["key"][first_idx].view(np.uint64) >> np.uint64(32)
    counts, buckets = np.zeros((2, len(order)), np.int64)
    counts[first_idx] = np.diff(run_starts, append=len(order))
    buckets[first_idx] = (high_bits * np.uint64(n_buckets)) >> np.uint64(32)
    repeat_idx = np.flatnonzero(counts == 0)
    buckets[repeat_idx] = (
        batch_id + np.arange(len(repeat_idx)) // _SCATTER_BLOCK_SIZE
    ) % n_buckets
    # Keep records in text order within each block so that their ids and positions compress well.
    order = arrays.stable_argsort(buckets)
    starts = np.flatnonzero(arrays.changes(buckets[order]))
    return {
        "bucket": buckets[order[starts]],
        "batch": np.full(len(starts), batch_id),
        "block": _pack_blocks(
            records | {"count": counts}, order, starts, _REQUEST_LAYOUT
        ),
    }


def _build_responses(bucket: pa.Table) -> frames.Columns:
    requests, offsets = _unpack_blocks(bucket["block"], _REQUEST_LAYOUT)
    counted_idx = np.flatnonzero(requests["count"])
    counted_idx = counted_idx[np.argsort(requests["key"][counted_idx])]
    is_first = arrays.changes(requests["key"][counted_idx])
    is_recurring = ~(is_first & np.roll(is_first, -1)) | (
        requests["count"][counted_idx] > 1
    )
    counted_idx, run_starts = counted_idx[is_recurring], np.flatnonzero(
        is_first[is_recurring]
    )

    def reduce_by_key(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.zeros(offsets[-1], values.dtype)
        lengths = np.diff(run_starts, append=len(values))
        result[counted_idx] = np.repeat(ufunc.reduceat(values, run_starts), lengths)
        return result

    first_doc_ids = reduce_by_key(np.minimum, requests["doc_id"][counted_idx])
    positions = np.where(
        requests["doc_id"] == first_doc_ids, requests["place"], np.iinfo(np.int32).max
    )
    aggregates = {
        "count": reduce_by_key(np.add, requests["count"][counted_idx]),
        "first_doc_id": first_doc_ids,
        "first_place": reduce_by_key(np.minimum, positions[counted_idx]),
    }
    response_idx = np.flatnonzero((aggregates["count"] > 0) | (requests["count"] == 0))
    bounds = np.searchsorted(response_idx, offsets)
    nonempty_blocks = np.flatnonzero(np.diff(bounds))
    return {
        **{
            name: bucket[name].to_numpy()[nonempty_blocks]
            for name in ("bucket", "batch")
        },
        "block": _pack_blocks(
            requests | aggregates,
            response_idx,
            bounds[nonempty_blocks],
            _RESPONSE_LAYOUT,
        ),
    }


def _propagate_responses(batch: pa.Table) -> Records:
    """Copy each key's aggregates to all its occurrences in a batch, returned in text order."""
    responses, _ = _unpack_blocks(batch["block"], _RESPONSE_LAYOUT)
    key_order = np.argsort(responses["key"])
    keys, doc_ids, positions, counts = (
        responses[name][key_order] for name in ("key", "doc_id", "place", "count")
    )
    first_idx = key_order[counts > 0][np.cumsum(arrays.changes(keys)) - 1]
    order = arrays.stable_argsort(pd.factorize(doc_ids, sort=True)[0], positions)
    record_idx = key_order[order]
    agg_idx = first_idx[order]
    agg_fields = ("count", "first_doc_id", "first_place")
    return {
        name: column[agg_idx if name in agg_fields else record_idx]
        for name, column in responses.items()
    }


def _pack_blocks(
    records: Records, indices: np.ndarray, starts: np.ndarray, layout: dict[str, str]
) -> pa.Array:
    """Pack the selected records into byte-transposed blocks so that small numbers compress well."""
    rows = np.empty(len(indices), list(layout.items()))
    for name in layout:
        rows[name] = records[name][indices]
    blocks = Texts(rows.view(np.uint8), np.append(starts, len(rows)) * rows.itemsize)
    for block in np.split(blocks.data, blocks.offsets[1:-1]):
        block[:] = block.reshape(-1, rows.itemsize).T.ravel()
    return blocks.to_arrow()


def _unpack_blocks(
    blocks: pa.ChunkedArray, layout: dict[str, str]
) -> tuple[Records, np.ndarray]:
    """Return the records decoded from ``blocks`` and the record offset of each block."""
    dtype = np.dtype(list(layout.items()))
    offsets = arrays.lengths_to_offsets(
        pc.binary_length(blocks).to_numpy() // dtype.itemsize
    )
    data = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for target, block in zip(np.split(data, offsets[1:-1]), blocks, strict=True):
        target[:] = (
            np.frombuffer(block.as_buffer(), np.uint8).reshape(dtype.itemsize, -1).T
        )
    return {name: data.view(dtype).ravel()[name] for name in layout}, offsets
