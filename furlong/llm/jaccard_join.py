"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: under any global ordering of shingles, the prefixes of two similar
sets overlap. Several orderings are used. The first, by ascending frequency, generates candidate
pairs, which must pass the prefix filter of every other ordering before their full sets are fetched
and compared. For long posting lists, those filters and a bitmap filter are applied before a pair
is materialised.

Shingles that occur only once sort first in every ordering and cannot match, so only their count is
stored. Documents whose prefix contains only such shingles are pruned early, which removes most
documents. Shingles are compared by 64-bit fingerprints.
"""

from fractions import Fraction
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays, candidates, frames
from furlong.llm.components import with_component
from furlong.llm.repeats import find_repeated_keys
from furlong.llm.texts import Texts, shingle_sets
from furlong.session import Scratch, checkpoint_to_parquet

SHINGLE_SIZE = 5
THRESHOLD = 0.8
NUM_ORDERINGS = 3

# Each posting list entry carries its set's bitmap, plus its secondary prefixes if they have at most
# MAX_INLINE_TOKENS tokens each.
BITMAP_WORDS = 8
MAX_INLINE_TOKENS = 48


def sort_tokens(tokens: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Sort tokens by one of the global orderings, given their corpus frequencies in ``counts``.

    Ordering 0 sorts by exact frequency. The others sort by coarse frequency bucket and permute
    each bucket with their own hash seed, so that they select different prefixes.
    """
    frequency_key = counts if order == 0 else np.frexp(counts)[1] // (3 * order)
    return tokens[np.lexsort((arrays.mix64(tokens, order), frequency_key))]


def _build_prefixes(shared: pa.Array, lengths: pa.Array, orders: int) -> frames.Columns:
    values, offsets = arrays.flat(shared)
    tokens = values.field("key").to_numpy()
    counts = values.field("count").to_numpy()
    lengths = lengths.to_numpy()
    prefixes = [
        sort_tokens(tokens[start:end], counts[start:end], order)[:length]
        for start, end, length in zip(offsets[:-1], offsets[1:], lengths, strict=True)
        for order in range(orders)
    ]
    prefix_array = arrays.to_list_array(
        np.concatenate(prefixes), arrays.lengths_to_offsets(np.repeat(lengths, orders))
    )
    set_hashes = [
        arrays.segment_sums(arrays.mix64(tokens, seed), offsets).view(np.int64)
        for seed in (0, 1)
    ]
    bitmaps = np.zeros(len(lengths) * BITMAP_WORDS, np.uint64)
    bit_idx = (arrays.mix64(tokens, orders) % (64 * BITMAP_WORDS)).view(np.int64)
    word_idx = arrays.parent_indices(offsets) * BITMAP_WORDS + (bit_idx >> 6)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (bit_idx & 63).view(np.uint64))
    return {
        "bitmap": arrays.to_list_array(
            bitmaps.view(np.int64), BITMAP_WORDS * np.arange(len(lengths) + 1)
        ),
        "tokens": arrays.to_list_array(tokens, offsets),
        "prefixes": arrays.to_list_array(
            prefix_array, orders * np.arange(len(lengths) + 1)
        ),
        "high": set_hashes[0],
        "low": set_hashes[1],
    }


class _Index:
    """The prefix index and supporting tables for a similarity join.

    ``members`` maps each document to its ``n_shingles`` and its ``set_id``, the minimum id among
    documents with an identical shingle set. Only these canonical documents have ``entries``.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        orders: int,
        scratch: Scratch,
    ) -> None:
        if width < 1 or orders < 1:
            raise ValueError("width and orders must be at least 1")
        self.threshold: Fraction = candidates.threshold_to_fraction(threshold)
        self.orders = orders
        self.scratch = scratch
        docs = frames.named(frames.deduplicate_by_id(docs), frames.text())

        def count_shingles(column: pa.Array) -> frames.Columns:
            return {"size": np.diff(shingle_sets(Texts.of(column), width)[1])}

        def extract_shingles(ids: np.ndarray, texts: Texts) -> frames.Columns:
            keys, offsets = shingle_sets(texts, width)
            return {"key": keys, "doc_id": np.repeat(ids, np.diff(offsets))}

        docs_with_size = frames.with_fields(docs, count_shingles, ["text"], "size long")
        sizes = scratch.table(docs_with_size.drop("text"))
        shared = scratch.table(
            find_repeated_keys(docs, extract_shingles, "key long, doc_id long")
        )
        self.sets = scratch.table(self._ordered_sets(shared, sizes))

        fully_shared = self.sets.filter(F.col("n_shared") == F.col("size")).select(
            "id", "high", "low"
        )
        canonical_ids = fully_shared.groupBy("high", "low").agg(
            F.min("id").alias("component")
        )
        duplicates = scratch.table(
            frames.join_summary(fully_shared, canonical_ids, ["high", "low"], "id")
            .filter(F.col("id") != F.col("component"))
            .select("id", "component")
        )
        self.members = with_component(
            sizes, "doc_id", duplicates, "set_id"
        ).withColumnRenamed("size", "n_shingles")
        self.entries = scratch.table(
            candidates.filter_viable_entries(self._entries(duplicates))
        )

    def _ordered_sets(self, shared: DataFrame, sizes: DataFrame) -> DataFrame:
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        n_shared = shared.count()
        counts = frames.hint_hash_join_if_small(
            shared.groupBy("key").count(), n_shared // 2
        )
        shared_with_counts = frames.join_summary(shared, counts, ["key"], "doc_id")
        sets = (
            frames.with_collected_items(sizes, shared_with_counts, "shared", n_shared)
            .withColumn("n_shared", F.array_size("shared"))
            .filter(F.col("n_shared") >= min_overlap)
        )
        return (
            frames.with_fields(
                sets,
                partial(_build_prefixes, orders=self.orders),
                ["shared", F.col("n_shared") - min_overlap + 1],
                "tokens array<long>, prefixes array<array<long>>, bitmap array<long>,"
                " high long, low long",
            )
            .drop("shared")
            .withColumnRenamed("doc_id", "id")
        )

    def _entries(self, duplicates: DataFrame) -> DataFrame:
        """Build posting list entries, with the positional filter's size bound as ``reach``.

        A pair can only overlap from its first common shingle onwards, which bounds the size of a
        matching set.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = F.expr(
            f"(n_shared - pos) * {numerator + denominator}L div {numerator} - size"
        )
        return (
            self.sets.select(
                "id", "size", "n_shared", F.col("prefixes")[0].alias("prefix")
            )
            .join(duplicates, "id", "left_anti")
            .select(
                "id", "size", "n_shared", F.posexplode("prefix").alias("pos", "key")
            )
            .select("key", "id", "size", max_match_size.alias("reach"))
        )

    def screen(self) -> candidates.PairPrefilter:
        """Build a pair prefilter from the bitmaps and prefixes small enough to inline in an entry.

        Each shingle flips one bit of its set's bitmap, so the Hamming distance between two bitmaps
        is at most the size of the sets' symmetric difference. Prefixes that are too long to inline
        are checked in ``verify``.
        """
        fits_inline = F.size(F.col("prefixes")[0]) <= MAX_INLINE_TOKENS
        secondary_prefixes = F.when(
            fits_inline, F.slice("prefixes", 2, self.orders - 1)
        ).alias("prefixes")
        sketch = F.struct("size", "n_shared", "bitmap", secondary_prefixes).alias(
            "sketch"
        )
        numerator, denominator = self.threshold.as_integer_ratio()

        def passes_filters(a: Column, b: Column) -> Column:
            xor_words = (
                a["bitmap"][i].bitwiseXOR(b["bitmap"][i]) for i in range(BITMAP_WORDS)
            )
            twice_max_overlap = (
                a["n_shared"] + b["n_shared"] - sum(map(F.bit_count, xor_words))
            )
            total_size = a["size"] + b["size"]
            passes_bitmap = (
                twice_max_overlap * (numerator + denominator)
                >= 2 * numerator * total_size
            )
            return passes_bitmap & F.coalesce(self._share_prefixes(a, b), F.lit(True))

        return candidates.PairPrefilter(self.sets.select("id", sketch), passes_filters)

    def _share_prefixes(self, a: Column, b: Column) -> Column:
        indices = range(self.orders - 1)
        overlaps = [
            F.array_intersect(a["prefixes"][i], b["prefixes"][i]) for i in indices
        ]
        return reduce(
            and_, [F.array_size(tokens) > 0 for tokens in overlaps], F.lit(True)
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass all secondary prefix filters and the exact Jaccard check."""
        if self.orders > 1:
            secondary_prefixes = self.sets.select(
                "id", F.slice("prefixes", 2, self.orders).alias("prefixes")
            )
            joined = candidates.join_pair_items(pairs, secondary_prefixes)
            filtered = joined.filter(self._share_prefixes(F.col("a"), F.col("b")))
            pairs = self.scratch.table(filtered.select("left", "right"))
        return candidates.verify_jaccard(pairs, self.sets, self.threshold)


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_SIZE,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the member documents of each set.

    Links have columns ``left``, ``right`` and ``jaccard``, with ``left`` < ``right``. Members have
    ``doc_id``, ``n_shingles`` and ``set_id``, which the links refer to. The number of links is
    quadratic in the size of a near-duplicate group; ``find_similarity_groups`` avoids enumerating
    them.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = _Index(docs, width, threshold, orders, scratch)
        links = candidates.find_all_links(
            index.entries, index.verify, scratch, index.screen()
        )
        return checkpoint_to_parquet(links), checkpoint_to_parquet(index.members)


def find_similarity_groups(
    docs: DataFrame,
    width: int = SHINGLE_SIZE,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are linked if the Jaccard similarity of their ``shingle_sets`` is at least
    ``threshold``. Each connected component is labelled with its minimum id, and that document is
    kept. Texts without words are never linked. See the package docstring for null and duplicate id
    handling.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = _Index(docs, width, threshold, orders, scratch)
        components = candidates.find_linked_components(
            index.entries, index.verify, scratch, screen=index.screen()
        )
        return checkpoint_to_parquet(
            with_component(
                index.members, "set_id", components, "component_id", "doc_id"
            ).select(
                "doc_id",
                "n_shingles",
                "component_id",
                (F.col("doc_id") == F.col("component_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_SIZE,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Return the documents kept by ``find_similarity_groups``, one per group, with all columns."""
    docs = frames.deduplicate_by_id(docs)
    return frames.filter_kept_documents(
        docs, find_similarity_groups(docs, width, threshold, orders)
    )
