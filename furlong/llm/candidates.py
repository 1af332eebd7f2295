"""Candidate pair generation, verification and clustering over posting lists of any length.

An *entry* assigns the item ``id`` to the posting list ``key``. Two items in a list are a candidate
pair if each one's ``size`` is at most the other's ``reach`` (the largest size it can match).
``verify`` takes candidate pairs as the columns ``left`` and ``right`` and returns the confirmed
matches, or *links*.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm.components import connected_components, with_component
from furlong.llm.frames import SKEW_THRESHOLD_ROWS, join_summary
from furlong.operators.joins import Lookup, join_lookups
from furlong.session import Scratch

Verify = Callable[[DataFrame], DataFrame]

# Approximate number of entries per tile side when self-joining a long posting list.
TILE = 512


class PairPrefilter(NamedTuple):
    """A compact ``sketch`` per item ``id`` and a predicate on two sketches with no false negatives.

    The predicate is applied in the posting list self-join, so rejected pairs are never shuffled
    or materialised.
    """

    sketches: DataFrame
    passes: Callable[[Column, Column], Column]


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction to avoid rounding errors at the boundary."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def join_pair_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join each pair to both of its items, adding their columns as the structs ``a`` and ``b``.

    The hub of a large group appears in many pairs, which skews the join. Pairs are counted to
    find the hot keys to salt, so materialise ``pairs`` before calling this.
    """
    item_struct = F.struct(*[name for name in items.columns if name != "id"])
    lookups = [
        Lookup(
            items.select(F.col("id").alias(side), item_struct.alias(name)),
            [side],
            "inner",
        )
        for side, name in (("right", "b"), ("left", "a"))
    ]
    hashed_pairs = pairs.withColumn("pair", F.xxhash64("left", "right"))
    return join_lookups(hashed_pairs, lookups, "pair", SKEW_THRESHOLD_ROWS).drop("pair")


def verify_jaccard(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``jaccard`` similarity.

    ``sets`` holds each item's ``id``, its ``size``, and all ``tokens`` it could share with others.
    """
    size_sum = F.col("a.size").cast("long") + F.col("b.size")
    overlap = F.size(F.array_intersect("a.tokens", "b.tokens")).cast("long")
    numerator, denominator = threshold.as_integer_ratio()
    return (
        join_pair_items(pairs, sets.select("id", "size", "tokens"))
        .filter(overlap * (numerator + denominator) >= size_sum * numerator)
        .select("left", "right", (overlap / (size_sum - overlap)).alias("jaccard"))
    )


def _fit(a: Column, b: Column) -> Column:
    return (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])


def _canonical_pairs(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return rows.select(
        F.least(a, b).alias("left"), F.greatest(a, b).alias("right")
    ).distinct()


def filter_viable_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that could match another in their posting list, and add the list's ``hub``.

    The hub is the entry with the highest reach-to-size ratio, and so the most likely to match.
    """
    reach_ratio = F.floor(F.col("reach") * 1024 / F.col("size"))
    list_stats = entries.groupBy("key").agg(
        F.count("*").alias("length"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.min(F.struct(-reach_ratio, "id", "size", "reach")).alias("hub"),
    )
    return (
        join_summary(entries, list_stats.filter(F.col("length") > 1), ["key"], "id")
        .filter(
            (F.col("reach") >= F.col("smallest")) & (F.col("size") <= F.col("farthest"))
        )
        .select("key", "id", "size", "reach", "hub")
    )


def _filter_multi_group_lists(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep entries whose posting list spans more than one ``group``, and add its tile counts."""
    list_stats = (
        entries.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("length"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        .filter(F.col("length") > F.col("largest.count"))
    )
    entry = F.struct(
        "id",
        "size",
        "reach",
        "group",
        (F.col("group") == F.col("largest.group")).alias("inside"),
    )
    return scratch.table(
        join_summary(entries, list_stats, ["key"], "id").select(
            "key",
            entry.alias("entry"),
            F.ceil((F.col("length") - F.col("largest.count")) / TILE).alias("rows"),
            F.ceil(F.col("length") / TILE).alias("columns"),
        )
    )


def _pairs_across_groups(
    entries: DataFrame, scratch: Scratch, screen: PairPrefilter | None
) -> DataFrame:
    """Generate all cross-group candidate pairs without self-joining any list's largest group."""

    def assign_tiles(
        rows: DataFrame, hashed_axis: str, replicated_axis: str, alias: str
    ) -> DataFrame:
        return rows.select(
            "key",
            F.pmod(F.xxhash64("entry.id"), F.col(hashed_axis)).alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), F.col(replicated_axis) - 1)).alias(
                replicated_axis
            ),
            F.col("entry").alias(alias),
        )

    a, b = F.col("a"), F.col("b")
    is_candidate = (b["inside"] | (a["group"] < b["group"])) & _fit(a, b)
    if screen:
        with_sketches = entries.join(screen.sketches, F.col("entry.id") == F.col("id"))
        entries = with_sketches.withColumn(
            "entry", F.col("entry").withField("sketch", F.col("sketch"))
        )
        is_candidate &= screen.passes(a["sketch"], b["sketch"])
    minority_entries = assign_tiles(
        entries.filter(~F.col("entry.inside")), "rows", "columns", "a"
    )
    joined = minority_entries.join(
        assign_tiles(entries, "columns", "rows", "b"), ["key", "rows", "columns"]
    )
    return scratch.table(
        _canonical_pairs(joined.filter(is_candidate), a["id"], b["id"])
    )


def find_all_links(
    entries: DataFrame,
    verify: Verify,
    scratch: Scratch,
    screen: PairPrefilter | None = None,
) -> DataFrame:
    """Return all distinct verified pairs among the entries from ``filter_viable_entries``."""
    multi_group_entries = _filter_multi_group_lists(
        entries.withColumn("group", F.col("id")), scratch
    )
    return verify(_pairs_across_groups(multi_group_entries, scratch, screen))


def _build_hub_pairs(entries: DataFrame, scratch: Scratch) -> DataFrame:
    hub = F.col("hub")
    candidates = entries.filter(
        (F.col("id") != hub["id"]) & _fit(F.struct("size", "reach"), hub)
    )
    return scratch.table(_canonical_pairs(candidates, F.col("id"), hub["id"]))


def find_linked_components(
    entries: DataFrame,
    verify: Verify,
    scratch: Scratch,
    reindex: Callable[[DataFrame], DataFrame] | None = None,
    screen: PairPrefilter | None = None,
) -> DataFrame:
    """Find the connected components of the ``find_all_links`` graph without computing most links.

    First, compare each entry with the hub of its posting list, which connects a group of near
    duplicates in linear time. Then compare all candidates that are still in different components.
    Only pairs that are already connected are skipped, so the components are the same.

    If the posting lists also contain many near misses, ``reindex`` can assign the ids still
    unresolved after the hub pass to more selective lists, which must cover every link among them.
    """

    def get_unresolved_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
        non_hub_entries = entries.filter(F.col("id") != F.col("hub.id")).drop("hub")
        grouped = scratch.table(
            with_component(non_hub_entries, "id", components, "group")
        )
        return _filter_multi_group_lists(grouped, scratch)

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            components.union(verify(pairs).select("left", "right")), scratch
        )

    components = connected_components(
        verify(_build_hub_pairs(entries, scratch)).select("left", "right"), scratch
    )
    unresolved = get_unresolved_entries(entries, components)
    if reindex and not unresolved.isEmpty():
        entries = scratch.table(
            filter_viable_entries(reindex(unresolved.select("entry.id")))
        )
        components = merge_components(components, _build_hub_pairs(entries, scratch))
        unresolved = get_unresolved_entries(entries, components)
    if unresolved.isEmpty():
        return components
    return merge_components(
        components, _pairs_across_groups(unresolved, scratch, screen)
    )
