"""Near-duplicate paragraph removal using MinHash LSH banding.

A paragraph is a line with enough words, or a block of shorter lines between blank or long lines.
Boilerplate is often pasted mid-line, so two kinds of word range also count as paragraphs: ranges
whose short n-grams recur elsewhere, allowing for gaps left by edits, and ranges whose
paragraph-length windows exactly match an earlier occurrence. The windows locate a passage's
boundaries even when the surrounding text also recurs. Both are found in one pass over the corpus.

That step only proposes boundaries; removal is decided as follows. Paragraphs that match in a band
of their MinHash signatures are candidate pairs, and are linked if the exact Jaccard similarity of
their shingles meets the threshold. The first paragraph of each connected component is kept.
Variants just below the threshold also collide, so those left unresolved in a bucket go through
prefix filtering: they are paired only if they share one of their rarest shingles, as every similar
pair does. Windows, shingles and shingle sets are identified by 64-bit fingerprints.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays, candidates, frames
from furlong.llm.components import with_component
from furlong.llm.frames import SLICE_BYTES, Columns
from furlong.llm.recurrences import Records, map_recurrences
from furlong.llm.texts import (
    Spans,
    Texts,
    anchored_segments,
    shingle_sets,
    shingles_from_word_hashes,
)
from furlong.operators.groups import union_tables
from furlong.session import Scratch, checkpoint_to_parquet

WIDTH = 5
THRESHOLD = 0.8
MIN_WORDS = 40
RECALL = 0.99
MAX_HASHES = 48

# Each run of _RUN_WORDS words is represented by one of its shorter n-grams, its anchor. A pasted
# passage thus has anchors within five words of both ends, and a splice point always has its own.
_RUN_WORDS, _ANCHOR_WORDS = 13, 8

# Maximum gap, in words, that a single-word edit leaves between anchors that still recur.
_EDIT_GAP = 2 * (_RUN_WORDS - _ANCHOR_WORDS) + 1

# Target ranges per salt bucket. A heavily quoted document is processed once per bucket.
_LOT = 2_000

# Shingle frequencies are capped at this value when ranking by rarity.
_COMMONEST = 2**16 - 1

# Approximate shuffle size of one word of text.
_WORD_BYTES = 5
_LEAST_PASS_BYTES = 64 << 20

_STRETCHES = "doc_id long, first int, stop int, removable boolean"
_PARAGRAPHS = "doc_id long, start int, end int, removable boolean, id long, size long, bands array<long>"
_ENTRIES = "key long, id long, size long, reach long"
_TEXTS = "id long, size long, text string"


def tune_bands(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return the band count and rows per band that achieve ``recall`` for a pair at the threshold.

    Picks the configuration within ``max_hashes`` with the most rows, which minimises false
    positives. If none fits, recall takes priority and each band has one row.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must be between 0 and 1")
    for rows in range(max_hashes, 0, -1):
        log_miss_prob = math.log1p(-min(max(threshold**rows, 1e-12), 1 - 1e-12))
        bands = math.ceil(math.log1p(-recall) / log_miss_prob)
        if bands * rows <= max_hashes:
            break
    return bands, rows


def band_keys(
    shingles: np.ndarray, offsets: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one hash per band of each set's MinHash signature. Sets must be non-empty."""
    hashes = (arrays.mix64(shingles) >> np.uint64(32)).astype(np.uint32)
    multipliers = (
        arrays.mix64(np.arange(bands * rows)).astype(np.uint32).reshape(bands, rows) | 1
    )
    keys = np.zeros((bands, len(offsets) - 1), np.uint64)
    for band, key in enumerate(keys):
        for multiplier in multipliers[band]:
            min_hashes = np.minimum.reduceat(hashes * multiplier, offsets[:-1])
            key[:] = arrays.mix64(key + min_hashes, band)
    return keys.T.view(np.int64)


def _find_anchors(texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
    """Return word spans, the n-gram hash at each word, anchor positions and per-text offsets."""
    words = texts.words()
    word_hashes = texts.lowered().hashes(words.starts, words.ends)
    keys, runs = anchored_segments(
        word_hashes, words.offsets, _RUN_WORDS, _ANCHOR_WORDS
    )
    ngram_hashes = arrays.mix64(arrays.rolling_hashes(word_hashes, _ANCHOR_WORDS)).view(
        np.int64
    )
    positions = runs.starts.copy()
    for _ in range(_RUN_WORDS - _ANCHOR_WORDS):
        positions += ngram_hashes[positions] != keys
    return words, ngram_hashes, positions, runs.offsets


def _anchors_and_windows(ids: np.ndarray, texts: Texts, min_words: int) -> Records:
    """Return anchor and window records for each text, with ``place`` as the first word's index.

    A window is the shortest sequence of anchors, starting or ending at a given anchor, that covers
    ``min_words``. ``note`` holds an anchor's index in its text, or a window's negated word count.
    """
    words, hashes, positions, offsets = _find_anchors(texts)
    anchor_row = arrays.parent_indices(offsets)
    min_distance = max(min_words - _ANCHOR_WORDS, 0)
    indices = np.arange(len(positions))
    end_idx = np.searchsorted(positions, positions + min_distance)
    skipped = np.flatnonzero(
        np.bincount(end_idx, minlength=len(positions) + 1)[:-1] == 0
    )
    start_idx = (
        np.searchsorted(positions, positions[skipped] - min_distance, side="right") - 1
    )
    left = np.append(indices, start_idx)
    right = np.append(end_idx, skipped)
    row = np.append(anchor_row, anchor_row[skipped])
    valid = np.flatnonzero((left >= offsets[row]) & (right < offsets[row + 1]))
    valid = valid[np.argsort(left[valid], kind="stable")]
    left = positions[left[valid]]
    right = positions[right[valid]]
    row = np.append(anchor_row, row[valid])
    prefix_sums = arrays.lengths_to_offsets(hashes)
    window_sums = prefix_sums[right + 1] - prefix_sums[left]
    return {
        "key": np.append(hashes[positions], arrays.mix64(window_sums).view(np.int64)),
        "doc_id": ids[row],
        "place": np.append(positions, left) - words.offsets[row],
        "note": np.append(indices - offsets[anchor_row], left - right - _ANCHOR_WORDS),
    }


def _filter_later_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    """Keep rows that start after the first occurrence of their ``key`` ends, adding its doc id."""
    earliest = occurrences.groupBy(key).agg(
        F.min(F.struct("doc_id", "end")).alias("first")
    )
    is_later = (F.col("doc_id") != F.col("first.doc_id")) | (
        F.col("start") >= F.col("first.end")
    )
    return (
        frames.join_summary(occurrences, earliest, [key], "doc_id")
        .filter(is_later)
        .withColumn("first_doc_id", F.col("first.doc_id"))
        .drop(key, "first")
    )


def _group_anchor_runs(
    groups: np.ndarray, positions: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each group's anchors at gaps over ``max_gap`` words; return sort order and offsets."""
    order = np.lexsort((positions, groups))
    is_run_start = arrays.changes(groups[order])
    is_run_start[1:] |= np.diff(positions[order]) - _ANCHOR_WORDS > max_gap
    return order, np.append(np.flatnonzero(is_run_start), len(order))


def _find_verbatim_passages(windows: Records, min_words: int) -> Iterator[Columns]:
    """Merge overlapping windows with the same earlier source; yield the copy and source ranges."""
    doc, first_doc, starts = (
        windows["doc_id"],
        windows["first_doc_id"],
        windows["place"],
    )
    lengths, distance = -windows["note"], starts - windows["first_place"]
    repeats = np.flatnonzero((first_doc != doc) | (distance >= lengths))
    repeats = repeats[np.lexsort((distance[repeats], first_doc[repeats], doc[repeats]))]
    doc, first_doc, starts, lengths, distance = (
        values[repeats] for values in (doc, first_doc, starts, lengths, distance)
    )
    # Split a passage where it would overlap its own source.
    stride = np.maximum(distance - min_words - 2 * _RUN_WORDS, 1)
    chunk = np.where(first_doc == doc, starts // stride, 0)
    is_run_start = arrays.changes(doc, first_doc, distance, chunk)
    is_run_start[1:] |= starts[1:] > (starts + lengths)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    word_starts = starts[run_starts]
    word_stops = np.maximum.reduceat(starts + lengths, run_starts)
    for doc_ids, shift, removable in (
        (doc, 0, True),
        (first_doc, distance[run_starts], False),
    ):
        yield {
            "doc_id": doc_ids[run_starts],
            "first": word_starts - shift,
            "stop": word_stops - shift,
            "removable": np.full(len(run_starts), removable),
        }


def _propose_candidate_ranges(anchors: Records, min_words: int) -> Iterator[Columns]:
    """Yield candidate ranges of at least ``min_words`` from each document's recurring ``anchors``.

    Anchor runs are built with no gaps, with single-edit gaps, and with any gap shorter than a
    paragraph. Runs aligned with one earlier text are also yielded, along with their source range.
    A range that is entirely or mostly a first occurrence is compared but is not ``removable``.
    """
    doc, anchor_idx, position, first_doc, first_position = (
        anchors[name]
        for name in ("doc_id", "note", "place", "first_doc_id", "first_place")
    )
    is_repeat = (first_doc != doc) | (first_position != position)

    def build_ranges(
        order: np.ndarray, offsets: np.ndarray, is_source: bool = False
    ) -> Columns:
        doc_ids, positions = (
            (first_doc, first_position) if is_source else (doc, position)
        )
        word_starts = np.minimum.reduceat(positions[order], offsets[:-1])
        word_stops = np.maximum.reduceat(positions[order], offsets[:-1]) + _ANCHOR_WORDS
        is_copy = 2 * arrays.segment_sums(
            is_repeat[order].astype(np.int64), offsets
        ) >= np.diff(offsets)
        is_long_enough = word_stops - word_starts >= min_words
        return {
            "doc_id": doc_ids[order[offsets[:-1]]][is_long_enough],
            "first": word_starts[is_long_enough],
            "stop": word_stops[is_long_enough],
            "removable": is_copy[is_long_enough] & (not is_source),
        }

    indices = np.arange(len(doc))
    repeats = np.flatnonzero(is_repeat)
    yield build_ranges(
        indices,
        np.append(np.flatnonzero(arrays.changes(doc, anchor_idx - indices)), len(doc)),
    )
    shift = first_position - position
    for max_gap in {min(_EDIT_GAP, min_words - 1), min_words - 1}:
        order, run_offsets = _group_anchor_runs(doc, position, max_gap)
        yield build_ranges(order, run_offsets)
        # Anchors align with a source text if their first occurrences in it have similar spacing.
        run_ids = arrays.parent_indices(run_offsets)
        repeats = repeats[
            np.lexsort((shift[repeats], first_doc[repeats], run_ids[repeats]))
        ]
        is_group_start = arrays.changes(run_ids[repeats], first_doc[repeats])
        is_group_start[1:] |= np.diff(shift[repeats]) > max_gap
        order, run_offsets = _group_anchor_runs(
            np.cumsum(is_group_start), position[repeats], max_gap
        )
        unsplit_runs = repeats, np.append(np.flatnonzero(is_group_start), len(repeats))
        for aligned_runs in (unsplit_runs, (repeats[order], run_offsets)):
            yield build_ranges(*aligned_runs)
            yield build_ranges(*aligned_runs, is_source=True)


def _find_recurring_ranges(docs: DataFrame, n_bytes: int, min_words: int) -> DataFrame:
    """Return the distinct candidate ranges and verbatim passages across all documents."""

    def propose_ranges(recurring: Records) -> Iterator[Columns]:
        is_window = recurring["note"] < 0
        for find_ranges, mask in (
            (_find_verbatim_passages, is_window),
            (_propose_candidate_ranges, ~is_window),
        ):
            yield from find_ranges(
                {name: values[mask] for name, values in recurring.items()}, min_words
            )

    extract_records = partial(_anchors_and_windows, min_words=min_words)
    return (
        map_recurrences(docs, n_bytes, extract_records, propose_ranges, _STRETCHES)
        .groupBy("doc_id", "first", "stop")
        .agg(F.max("removable").alias("removable"))
    )


def _with_ranges(
    docs: DataFrame, ranges: DataFrame, how: str, scratch: Scratch
) -> DataFrame:
    """Join documents to lists of their materialised ``ranges``, salting heavily quoted ones."""
    bucket_count = F.ceil(F.count("*") / _LOT).alias("lots")
    skewed_docs = scratch.table(
        ranges.groupBy("doc_id").agg(bucket_count).filter(F.col("lots") > 1)
    )
    range_struct = F.struct(*ranges.drop("doc_id").columns)
    n_salts = F.coalesce("lots", F.lit(1))
    range_lists = (
        ranges.join(skewed_docs, "doc_id", "left")
        .withColumn("lot", F.pmod(F.xxhash64(range_struct), n_salts))
        .repartition("doc_id", "lot")
        .groupBy("doc_id", "lot")
        .agg(F.collect_list(range_struct).alias("ranges"))
    )
    salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_docs = docs.join(skewed_docs, "doc_id", "left").withColumn("lot", salts)
    joined = salted_docs.join(
        frames.hint_hash_join_if_small(range_lists, ranges.count()),
        ["doc_id", "lot"],
        how,
    )
    return joined.select("doc_id", "text", "ranges")


def _batch_ranges(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Split ranges into size-bounded batches, as overlapping ones can far exceed the text size."""
    batch_ids = arrays.lengths_to_offsets(ends - starts)[:-1] // (2 * SLICE_BYTES)
    return np.split(np.arange(len(starts)), np.flatnonzero(np.diff(batch_ids)) + 1)


def _paragraph_ranges(
    texts: Texts, words: Spans, recurring_ranges: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ranges and removable flags for lines, short-line blocks and recurring ranges."""
    lines = texts.line_offsets(words.starts)
    line_starts = words.starts[lines[:-1]]
    short_lines = np.flatnonzero(np.diff(lines) < min_words)
    row = np.searchsorted(texts.offsets, line_starts[short_lines], side="right")
    line_numbers = np.searchsorted(
        np.flatnonzero(texts.data == 0x0A), line_starts[short_lines]
    )
    is_block_start = arrays.changes(row, line_numbers - np.arange(len(short_lines)))
    flat_ranges, offsets = arrays.flat(recurring_ranges)
    base_offsets = words.offsets[arrays.parent_indices(offsets)]
    first, stop = (
        flat_ranges.field(name).to_numpy() + base_offsets for name in ("first", "stop")
    )
    word_starts = np.concatenate(
        [first, lines[:-1], lines[short_lines[is_block_start]]]
    )
    word_stops = np.concatenate(
        [stop, lines[1:], lines[short_lines[np.roll(is_block_start, -1)] + 1]]
    )
    removable = np.ones(len(word_starts), bool)
    removable[: len(flat_ranges)] = arrays.numbers(flat_ranges.field("removable"))
    packed = word_starts << 32 | word_stops
    bounds = np.unique(packed[word_stops - word_starts >= min_words])
    return bounds >> 32, bounds & 0xFFFFFFFF, np.isin(bounds, packed[removable])


def _compute_paragraph_signatures(
    part: pa.RecordBatch, width: int, min_words: int, bands: int, rows: int
) -> Iterator[Columns]:
    """Yield each paragraph's byte range and the ``id``, size and band keys of its shingle set.

    Paragraphs overlap, so words are hashed once and the hashes reused.
    """
    texts = Texts.of(part["text"])
    words = texts.words()
    hashes = texts.lowered().hashes(words.starts, words.ends)
    word_starts, word_stops, removable = _paragraph_ranges(
        texts, words, part["ranges"], min_words
    )
    starts = words.starts[word_starts]
    ends = words.ends[word_stops - 1]
    doc_rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    for batch in _batch_ranges(starts, ends):
        n_words = (word_stops - word_starts)[batch]
        batch_hashes = hashes[arrays.ranges(word_starts[batch], n_words)]
        shingles, offsets = shingles_from_word_hashes(
            batch_hashes, arrays.lengths_to_offsets(n_words), width
        )
        row = doc_rows[batch]
        keys = band_keys(shingles, offsets, bands, rows)
        yield {
            "doc_id": part["doc_id"].to_numpy()[row],
            "start": starts[batch] - texts.offsets[row],
            "end": ends[batch] - texts.offsets[row],
            "removable": removable[batch],
            "id": arrays.segment_sums(arrays.mix64(shingles, 1), offsets).view(
                np.int64
            ),
            "size": np.diff(offsets),
            "bands": arrays.to_list_array(
                keys.ravel(), bands * np.arange(len(offsets))
            ),
        }


def _extract_range_texts(part: pa.RecordBatch) -> Iterator[Columns]:
    texts, (ranges, offsets) = Texts.of(part["text"]), arrays.flat(part["ranges"])
    base_offsets = texts.offsets[arrays.parent_indices(offsets)]
    starts, ends = (
        ranges.field(name).to_numpy() + base_offsets for name in ("start", "end")
    )
    for batch in _batch_ranges(starts, ends):
        columns = {name: ranges.field(name).take(batch) for name in ("id", "size")}
        substrings = [texts.data[starts[i] : ends[i]].tobytes() for i in batch]
        yield {**columns, "text": pa.array(substrings, pa.binary())}


def _find_band_collisions(
    paragraphs: DataFrame,
    docs: DataFrame,
    share: Fraction,
    n_bands: int,
    scratch: Scratch,
    output_scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return bucket entries for distinct shingle sets that share a band, and one text per set."""
    first = F.min(F.struct("doc_id", "start", "end", "size", "bands"))
    distinct_sets = scratch.table(
        paragraphs.groupBy("id").agg(first.alias("set")).select("id", "set.*")
    )
    max_match_size = F.expr(f"size * {share.denominator} div {share.numerator}")
    banded = distinct_sets.select(
        F.explode("bands").alias("key"), "id", "size", max_match_size.alias("reach")
    )
    colliding_keys = (
        banded.groupBy("key").count().filter(F.col("count") > 1).drop("count")
    )
    colliding_keys = frames.hint_hash_join_if_small(
        colliding_keys, distinct_sets.count() * n_bands // 2
    )
    collisions = scratch.table(
        frames.join_summary(banded, colliding_keys, ["key"], "id")
    )
    entries = output_scratch.table(candidates.filter_viable_entries(collisions))
    candidate_sets = scratch.table(
        distinct_sets.drop("bands").join(entries, "id", "left_semi")
    )
    docs_with_ranges = _with_ranges(docs, candidate_sets, "inner", scratch)
    return entries, output_scratch.table(
        frames.map_texts(docs_with_ranges, _extract_range_texts, _TEXTS)
    )


def _count_shingle_overlap(left: pa.Array, right: pa.Array, width: int) -> Columns:
    """Return the shingle intersection and union sizes for each pair of texts."""
    distinct, text_ids = Texts.of(pa.concat_arrays([left, right])).distinct()
    shingles, offsets = shingle_sets(Texts.of(distinct), width)
    interleaved = text_ids.reshape(2, -1).T.ravel()
    sizes = np.diff(offsets)[interleaved]
    shingles = shingles[arrays.ranges(offsets[interleaved], sizes)]
    offsets = arrays.lengths_to_offsets(sizes)
    union_sizes = np.diff(arrays.distinct_per_list(shingles, offsets[::2])[1])
    return {"both": np.diff(offsets[::2]) - union_sizes, "either": union_sizes}


def _shingles(ids: np.ndarray, texts: Texts, width: int) -> Records:
    """Return one record per shingle of each text, with the shingle set size in ``note``."""
    keys, offsets = shingle_sets(texts, width)
    row = arrays.parent_indices(offsets)
    sizes = np.diff(offsets)
    keys = arrays.mix64(keys).view(np.int64)
    return {
        "key": keys,
        "doc_id": ids[row],
        "place": np.zeros_like(row),
        "note": sizes[row],
    }


def _prefix_filter_entries(recurring: Records, share: Fraction) -> Iterator[Columns]:
    """Yield index entries for each set's rarest shingles; similar sets share at least one.

    Shingles that occur only once rank as the rarest, but need no entries.
    """
    row = np.cumsum(arrays.changes(recurring["doc_id"])) - 1
    # Each set's shingles arrive sorted by key, so the stable sort breaks frequency ties by key.
    order = arrays.stable_argsort(row, np.minimum(recurring["count"], _COMMONEST))
    size = recurring["note"].astype(np.int64)
    suffix_size = np.cumsum(np.bincount(row))[row] - np.arange(len(row))
    prefix = np.flatnonzero(suffix_size * share.denominator >= size * share.numerator)
    max_match_size = (
        suffix_size[prefix] * (share.numerator + share.denominator) // share.numerator
        - size[prefix]
    )
    yield {
        "key": recurring["key"][order[prefix]],
        "id": recurring["doc_id"][prefix],
        "size": size[prefix],
        "reach": max_match_size,
    }


def _cluster_shingle_sets(
    entries: DataFrame,
    texts: DataFrame,
    width: int,
    share: Fraction,
    shuffle_budget: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected components of the distinct shingle sets that match another set.

    Sets are shuffled as their texts, which are smaller. Pairs that would shuffle more than about
    ``shuffle_budget`` bytes are verified in several passes, each freeing its disk space for the next.
    """

    def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
        text_cols = [F.col(side)["text"].alias(side) for side in "ab"]
        paired = candidates.join_pair_items(pairs, texts)
        count_overlap = partial(_count_shingle_overlap, width=width)
        return scratch.table(
            frames.with_fields(
                paired, count_overlap, text_cols, "both long, either long"
            )
            .filter(
                F.col("both") * share.denominator >= F.col("either") * share.numerator
            )
            .select("left", "right")
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pair_counts = (
            pairs.groupBy(F.col("right").alias("id")).count().join(texts, "id")
        )
        n_passes = (
            _WORD_BYTES
            * frames.total(pair_counts, F.col("count") * F.col("size"))
            // shuffle_budget
            + 1
        )
        pass_id = F.pmod(F.xxhash64(F.lit("pass"), "left", "right"), F.lit(n_passes))
        return union_tables(
            filter_similar_pairs(pairs.filter(pass_id == i)) for i in range(n_passes)
        )

    def build_prefix_index(ids: DataFrame) -> DataFrame:
        unresolved = texts.join(scratch.table(ids.distinct()), "id", "left_semi")
        n_bytes = 2 * _WORD_BYTES * frames.total(unresolved, "size")
        steps = partial(_shingles, width=width), partial(
            _prefix_filter_entries, share=share
        )
        sets = unresolved.selectExpr("id AS doc_id", "text")
        return scratch.table(map_recurrences(sets, n_bytes, *steps, _ENTRIES))

    return candidates.find_linked_components(
        entries, verify_pairs, scratch, build_prefix_index
    )


def find_repeated_paragraphs(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    min_words: int = MIN_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Return paragraphs to remove: ``doc_id``, ``start`` and ``end`` in bytes, ``first_doc_id``.

    The first paragraph of each component, by document id and then position, is kept; others are
    kept only if they overlap it. Exact duplicates are always found, and a pair at the threshold is
    found with probability ``recall``. A verbatim repeat is found regardless of the surrounding text
    if it is at least ten words longer than ``min_words``. The returned ranges may overlap.
    """
    return _find_repeated_paragraphs(
        frames.deduplicate_by_id(docs), width, threshold, min_words, recall
    )


def _find_repeated_paragraphs(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    min_words: int = MIN_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    if width < 1 or min_words < 1:
        raise ValueError("width and min_words must be at least 1")
    min_jaccard = candidates.threshold_to_fraction(threshold)
    bands, rows = tune_bands(float(min_jaccard), recall)
    signature_fn = partial(
        _compute_paragraph_signatures,
        width=width,
        min_words=min_words,
        bands=bands,
        rows=rows,
    )
    docs = frames.named(docs, frames.text())
    n_bytes = frames.text_bytes(docs)
    with Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as staging:
            recurring_ranges = staging.table(
                _find_recurring_ranges(docs, n_bytes, min_words)
            )
            docs_with_ranges = _with_ranges(docs, recurring_ranges, "left", staging)
            paragraphs = staging.table(
                frames.map_texts(docs_with_ranges, signature_fn, _PARAGRAPHS)
            )
            occurrences = scratch.table(paragraphs.drop("size", "bands"))
            entries, texts = _find_band_collisions(
                paragraphs, docs, min_jaccard, bands, staging, scratch
            )
        shuffle_budget = max(n_bytes * 2 // 3, _LEAST_PASS_BYTES)
        clusters = _cluster_shingle_sets(
            entries, texts, width, min_jaccard, shuffle_budget, scratch
        )
        clustered = with_component(occurrences, "id", clusters, "cluster", "doc_id")
        members = scratch.table(clustered.drop("id"))
        duplicates = _filter_later_occurrences(members, "cluster").filter("removable")
        return checkpoint_to_parquet(duplicates.drop("removable").distinct())


def _remove_spans(column: pa.Array, spans: pa.Array) -> Columns:
    texts = Texts.of(column)
    merged_spans = texts.covered(spans)
    starts, ends, offsets = texts.in_code_points(merged_spans)
    return {
        "kept_text": texts.without(merged_spans).to_arrow(),
        "n_removed": arrays.segment_sums(ends - starts, offsets),
        "removed": arrays.to_list_array(
            arrays.to_struct_array(start=starts, end=ends), offsets
        ),
    }


def remove_repeated_paragraphs(docs: DataFrame, **options: float) -> DataFrame:
    """Remove near-duplicate paragraphs. Takes the same ``options`` as ``find_repeated_paragraphs``.

    Adds ``kept_text``, the merged ``removed`` ranges and their total ``n_removed`` in code points,
    and ``first_doc_ids``, the documents that retain the removed text. Nothing is removed from null
    or short texts. See the package docstring for how null and duplicate ids are handled.
    """
    docs = frames.deduplicate_by_id(docs)
    spans_col = frames.temp_column_name()
    source_doc_ids = F.coalesce(
        F.col(spans_col)["first_doc_id"], F.array().cast("array<long>")
    )
    return (
        frames.with_fields(
            frames.with_collected_items(
                docs, _find_repeated_paragraphs(docs, **options), spans_col
            ),
            _remove_spans,
            [frames.text(), spans_col],
            "kept_text string, n_removed long, removed array<struct<start: int, end: int>>",
        )
        .withColumn("first_doc_ids", F.array_sort(F.array_distinct(source_doc_ids)))
        .drop(spans_col)
    )
