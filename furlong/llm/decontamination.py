"""Detect and remove benchmark contamination in a training corpus.

Each task splits its documents into shards and builds a word-level FM-index for each. The n-gram
windows of all benchmark items are looked up by backward search, their occurrences are located, and
overlapping ones are merged into spans. Words are compared byte for byte, so there are no false
positives or false negatives.

The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size, with one pass
over the corpus per block.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays, frames
from furlong.llm.fm_index import FmIndex
from furlong.llm.frames import SLICE_BYTES
from furlong.llm.texts import Spans, Texts
from furlong.operators.groups import union_tables
from furlong.operators.numbering import with_offsets
from furlong.session import checkpoint_to_parquet

NGRAM_SIZE = 10

# Bytes of benchmark text per broadcast. With its windows, a block is about six times this size.
BLOCK_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HITS_SCHEMA = (
    f"doc_id long, n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def _dictionary_encode_words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise the texts and return the vocabulary, word ids and per-text offsets."""
    lowered = texts.lowered()
    starts, ends, offsets = _words(lowered)
    return *lowered.cut(starts, ends).distinct(), offsets


def _words(lowered: Texts) -> Spans:
    """Return word spans, splitting on ASCII punctuation, symbols, control characters and spaces."""
    data = lowered.data
    is_letter = data - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    return lowered.runs(is_letter | is_digit | (data >= 0x80))


class _Windows(NamedTuple):
    """A benchmark block: its dictionary-encoded ``words``, and each window's range and item."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Windows":
        vocabulary, words, offsets = _dictionary_encode_words(Texts.of(block["text"]))
        n_words = np.diff(offsets)
        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        item_ids = block["item_id"].unique().sort()
        items = pc.index_in(block["item_id"], item_ids).to_numpy()
        starts = arrays.ranges(offsets[:-1], n_windows)
        lengths = np.minimum(n_words, width)
        columns = (
            words,
            starts,
            np.repeat(lengths, n_windows),
            np.repeat(items, n_windows),
        )
        return cls(
            vocabulary, *(column.astype(np.int32) for column in columns), item_ids
        )


def _merge_word_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Merge shard-level word ranges into maximal spans relative to each document."""
    # Pad one position between documents so that spans never merge across them.
    padded_offsets = offsets + np.arange(len(offsets))
    shifts = np.searchsorted(offsets, starts, side="right") - 1
    starts, ends = arrays.merge_intervals(starts + shifts, ends + shifts)
    span_offsets = np.searchsorted(starts, padded_offsets)
    doc_starts = padded_offsets[arrays.parent_indices(span_offsets)]
    return arrays.to_list_array(
        arrays.to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
        span_offsets,
    )


def _search_shard(shard: pa.RecordBatch, windows: _Windows) -> Iterator[frames.Columns]:
    vocabulary, word_ids, offsets = _dictionary_encode_words(Texts.of(shard["text"]))
    index = FmIndex(word_ids + 1, offsets)

    # Skip windows containing a word outside the shard's vocabulary, as it has no index symbol.
    word_to_symbol = (
        pc.index_in(windows.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
    )
    symbols = word_to_symbol[windows.words]
    oov_cumsum = arrays.lengths_to_offsets(symbols == 0)
    queries = np.flatnonzero(
        oov_cumsum[windows.starts] == oov_cumsum[windows.starts + windows.lengths]
    )
    first_rows, n_rows = index.search(
        symbols, windows.starts[queries], windows.lengths[queries]
    )

    # Deduplicate identical windows into phrases, each located once however many items contain it.
    matches = np.flatnonzero(n_rows)
    matches = matches[
        np.lexsort((windows.lengths[queries[matches]], first_rows[matches]))
    ]
    lengths = windows.lengths[queries[matches]]
    items = windows.items[queries[matches]]
    phrase_offsets = np.append(
        np.flatnonzero(arrays.changes(first_rows[matches], lengths)), len(matches)
    )
    first_rows = first_rows[matches[phrase_offsets[:-1]]]
    n_rows = n_rows[matches[phrase_offsets[:-1]]]
    starts = index.locate(arrays.ranges(first_rows, n_rows))
    phrase_ids = np.repeat(np.arange(len(n_rows)), n_rows)
    spans = _merge_word_spans(
        starts, starts + lengths[phrase_offsets[phrase_ids]], offsets
    )

    order = np.argsort(starts)
    phrases_by_doc = np.split(
        phrase_ids[order], np.searchsorted(starts[order], offsets[1:-1])
    )
    item_lists = []
    n_buffered = 0
    n_windows = np.diff(phrase_offsets)
    for n_processed, doc_hits in enumerate(phrases_by_doc, start=1):
        if len(doc_hits):
            doc_hits = np.unique(doc_hits)
            doc_hits = np.unique(
                items[arrays.ranges(phrase_offsets[doc_hits], n_windows[doc_hits])]
            )
        item_lists.append(doc_hits)
        n_buffered += len(doc_hits)
        # A phrase shared by many items produces long id lists, so flush the output in batches.
        if n_buffered > SLICE_BYTES or n_processed == len(shard):
            rows = slice(n_processed - len(item_lists), n_processed)
            item_offsets = arrays.lengths_to_offsets(list(map(len, item_lists)))
            yield {
                "doc_id": shard["doc_id"][rows],
                "n_words": np.diff(offsets)[rows],
                "hit_spans": spans[rows],
                "item_ids": arrays.to_list_array(
                    windows.item_ids.take(np.concatenate(item_lists)), item_offsets
                ),
            }
            item_lists, n_buffered = [], 0


def _search(docs: DataFrame, block: pa.Table, width: int) -> DataFrame:
    windows_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(_Windows.of(block, width))
    )

    def search(shard: pa.RecordBatch) -> Iterator[frames.Columns]:
        return _search_shard(shard, _Windows(*windows_bc.value))

    return frames.map_texts(
        docs, search, _HITS_SCHEMA, frames.batch_bytes(docs.sparkSession) // 2
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield benchmark items in blocks that exceed ``block_bytes`` by at most one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, frames.text())
    item_bytes = F.octet_length("text").cast("long") + F.octet_length("item_id") + 1
    n_blocks = frames.total(items, item_bytes) // block_bytes + 1
    if n_blocks == 1:
        yield items.toArrow()
        return
    indexed_items = with_offsets(
        items.distinct(), ["item_id", "text"], {"before": item_bytes}
    )
    indexed_items = checkpoint_to_parquet(
        indexed_items.withColumn("block", F.expr(f"before div {block_bytes}")),
        ["block"],
    )
    for block_id in range(n_blocks):
        if len(block := indexed_items.filter(F.col("block") == block_id).toArrow()):
            yield block


def _merge_hit_spans(spans: pa.Array, n_words: pa.Array) -> frames.Columns:
    (values, span_offsets), offsets = arrays.flat(spans), arrays.lengths_to_offsets(
        n_words.to_numpy()
    )
    doc_starts = offsets[arrays.parent_indices(span_offsets)]
    starts, ends = (
        values.field(name).to_numpy() + doc_starts for name in ("start", "end")
    )
    return {"hit_spans": _merge_word_spans(starts, ends, offsets)}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_words``, matching ``hit_spans`` and benchmark ``item_ids`` for each ``doc_id``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``width`` consecutive words of
    an item, or the whole item if it is shorter. Matching ignores ASCII case and treats ASCII
    punctuation only as a word separator. Spans are the maximal word ranges covered by matching
    windows, zero-based and end-exclusive. Item ids are sorted, distinct strings, with null mapped
    to the empty string. Texts that are null or have no words match nothing. See the package
    docstring for edge cases in document ids.
    """
    if width < 1 or block_bytes < 1:
        raise ValueError("width and block_bytes must be at least 1")
    docs = frames.named(frames.deduplicate_by_id(docs), frames.text())
    block_hits = [
        _search(docs, block, width)
        for block in _split_benchmark(benchmark, block_bytes)
    ]
    if len(block_hits) == 1:
        return block_hits[0]
    combined_hits = (
        union_tables(
            block_hits[:1]
            + [hits.filter(F.size("hit_spans") > 0) for hits in block_hits[1:]]
        )
        .groupBy("doc_id", "n_words")
        .agg(
            *[
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("hit_spans", "item_ids")
            ]
        )
        .withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))
    )
    return frames.with_fields(
        combined_hits,
        _merge_hit_spans,
        ["hit_spans", "n_words"],
        f"hit_spans {_SPANS_TYPE}",
    )


def _remove_spans(column: pa.Array, spans: pa.Array) -> frames.Columns:
    texts, (values, offsets) = Texts.of(column), arrays.flat(spans)
    words = _words(texts.lowered())
    doc_starts = words.offsets[arrays.parent_indices(offsets)]
    start_word, end_word = (
        values.field(name).to_numpy() + doc_starts for name in ("start", "end")
    )
    removed = Spans(words.starts[start_word], words.ends[end_word - 1], offsets)
    starts, ends, _ = texts.in_code_points(removed)
    return {
        "kept_text": texts.without(removed).to_arrow(),
        "removed": arrays.to_list_array(
            arrays.to_struct_array(start=starts, end=ends), offsets
        ),
    }


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans detected by ``find_contamination``, forwarding ``options`` to it.

    Adds ``kept_text``, the ``removed`` ranges in code points and the matching ``item_ids``. The
    hits are checkpointed first, so Spark can avoid shuffling the text when there are few of them.
    """
    docs = frames.deduplicate_by_id(docs)
    hit_col_name = frames.temp_column_name()
    hits = find_contamination(docs, benchmark, **options).filter(
        F.size("hit_spans") > 0
    )
    hit_col = F.col(hit_col_name)
    hits = checkpoint_to_parquet(hits.select(F.struct("*").alias(hit_col_name)))
    joined = docs.join(hits, F.col("doc_id") == hit_col.doc_id, "left")
    output_schema = f"kept_text string, removed {_SPANS_TYPE}"
    return (
        frames.with_fields(
            joined, _remove_spans, [frames.text(), hit_col.hit_spans], output_schema
        )
        .withColumn(
            "item_ids", F.coalesce(hit_col.item_ids, F.array().cast("array<string>"))
        )
        .drop(hit_col_name)
    )
