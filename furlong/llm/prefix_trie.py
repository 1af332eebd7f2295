"""Build a prefix trie of conversation turns and measure the text saved by prefix sharing.

Every conversation prefix gets a 128-bit digest. A count-min sketch proves most of them unique, and
these *tail* prefixes become nodes without a shuffle. Only the rest are grouped exactly.

The trie is never traversed level by level. A node's *owner* is its member with the smallest id, so
a conversation passes through nodes owned by others up to some depth and owns the rest of its path.
A subtree consists of the paths its members own within it, so its totals are sums over its members.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.llm import count_min, frames
from furlong.operators.groups import has_large_group, union_tables
from furlong.operators.numbering import exclusive_running_sum, with_offsets
from furlong.session import checkpoint_to_parquet

# A digest combines one running sum per lane. The hashes are 32-bit, so the sums cannot overflow.
_LANES = [f"lane_{lane}" for lane in range(4)]
_DIGEST = ["key", "check"]


class Trie(NamedTuple):
    """A trie's ``nodes``, and each conversation's terminal node in ``ends``.

    A node is keyed by ``depth`` and its owner's ``conv_id``. It has a ``parent_conv_id``,
    ``n_convs`` members, ``n_children``, and its subtree's ``n_leaves`` and ``saved_tokens``. Each
    node saves the length of its last turn's text, in code points, times ``n_convs - 1``. ``ends``
    holds the conversation id as ``member_id``, plus the terminal node's key and ``n_convs``.
    """

    nodes: DataFrame
    ends: DataFrame


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's hash and length, keeping its text only if needed as a sort tiebreaker."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    rows = turns.select(F.col("conv_id").cast("long"), "turn", role, frames.text())
    rows = rows.filter(F.isnotnull("conv_id")).withColumn(
        "place", F.struct("conv_id", "turn")
    )
    duplicate_keys = checkpoint_to_parquet(
        rows.groupBy("place").count().filter(F.col("count") > 1)
    )
    content_hash = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    output_cols = [
        "conv_id",
        "turn",
        F.unhex(content_hash).alias("hash"),
        F.length("text").alias("n_chars"),
    ]
    if duplicate_keys.isEmpty():
        return rows.select(*output_cols, F.lit(0).alias("tie"))
    # Give identical rows unique ids so that a large group of duplicates can still be partitioned.
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    tiebreaker = F.when(F.col("count") > 1, F.struct("role", "text", "copy")).alias(
        "tie"
    )
    return frames.join_summary(rows, duplicate_keys, ["place"], "copy", "left").select(
        *output_cols, tiebreaker
    )


def _build_prefixes(turns: DataFrame) -> DataFrame:
    """Return one row per conversation and 1-based ``depth``, with its digest and parent's ``key``.

    The digest sums the hashes of turns and their depths, so a conversation too long for one task
    can be summed across partitions.
    """
    is_skewed = has_large_group(turns, ["conv_id"])
    conv_window = Window.partitionBy("conv_id")

    def with_exclusive_sums(
        rows: DataFrame, order_by: list[str], **values: Column
    ) -> DataFrame:
        if is_skewed:
            return with_offsets(rows, order_by, values, within=["conv_id"])
        ordered_window = conv_window.orderBy(*order_by)
        return rows.withColumns(
            {
                name: exclusive_running_sum(values[name], ordered_window)
                for name in values
            }
        )

    rows = with_exclusive_sums(_hash_turns(turns), ["turn", "tie"], earlier=F.lit(1))
    hashes = {
        name: F.shiftright(F.xxhash64(F.lit(name), "earlier", "hash"), 32)
        for name in _LANES
    }
    rows = with_exclusive_sums(
        rows.drop("tie"), ["earlier"], chars_before=F.col("n_chars"), **hashes
    )
    if is_skewed:
        rows = frames.join_summary(
            rows, rows.groupBy("conv_id").count(), ["conv_id"], "earlier"
        )
    else:
        rows = rows.withColumn("count", F.count("*").over(conv_window))
    inclusive_sums = [F.col(name) + turn_hash for name, turn_hash in hashes.items()]
    return rows.select(
        "conv_id",
        (F.col("earlier") + 1).alias("depth"),
        (F.col("earlier") + 1 == F.col("count")).alias("last"),
        "chars_before",
        "n_chars",
        *[F.xxhash64(F.lit(name), *inclusive_sums).alias(name) for name in _DIGEST],
        F.xxhash64(F.lit("key"), *_LANES).alias("parent_key"),
    )


def _build_root_prefixes(
    prefixes: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return the empty (depth 0) prefix of every conversation."""
    ids = prefixes.filter(F.col("depth") == 1).select(
        "conv_id", F.lit(False).alias("last")
    )
    if conversations is not None:
        listed_ids = (
            conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        ids = ids.union(
            listed_ids.join(ids, "conv_id", "anti").select("conv_id", F.lit(True))
        )
    zeros = dict.fromkeys(
        ["depth", "chars_before", "n_chars", *_DIGEST], F.lit(0).cast("long")
    )
    return ids.withColumns(zeros)


def _members(prefixes: DataFrame) -> DataFrame:
    """Join materialised prefixes to their node's ``owner``, ``n_convs`` and ``has_children``."""
    nodes = prefixes.groupBy(*_DIGEST).agg(
        F.min("conv_id").alias("owner"),
        F.count("*").alias("n_convs"),
        F.bool_or(~F.col("last")).alias("has_children"),
    )
    return frames.join_summary(prefixes, nodes, _DIGEST, "conv_id").drop(*_DIGEST)


def _find_branch_points(members: DataFrame) -> DataFrame:
    """Find each conversation's deepest node owned by another, and whether it adds a leaf."""
    has_other_owner = F.col("owner") != F.col("conv_id")
    followed_depth = F.when(has_other_owner, F.col("depth"))
    return members.groupBy("conv_id").agg(
        F.coalesce(F.max(followed_depth), F.lit(-1)).alias("followed_depth"),
        F.max(F.when(has_other_owner, F.col("chars_before") + F.col("n_chars"))).alias(
            "followed_chars"
        ),
        F.max_by("owner", followed_depth).alias("followed_owner"),
        F.bool_and(~F.col("last") | ~(has_other_owner | F.col("has_children"))).alias(
            "adds_leaf"
        ),
    )


def _parent_owner() -> Column:
    """Return the parent node's owner, for a node owned by the current conversation."""
    is_branch_start = F.col("depth") == F.col("followed_depth") + 1
    return F.when(is_branch_start, F.col("followed_owner")).otherwise(F.col("conv_id"))


def _grouped_nodes(members: DataFrame, branch_points: DataFrame) -> DataFrame:
    owns_child = ~F.col("last") & (F.col("followed_depth") <= F.col("depth"))
    saved_chars = F.greatest(F.col("followed_chars") - F.col("chars_before"), F.lit(0))
    return (
        frames.join_summary(members, branch_points, ["conv_id"], "depth")
        .groupBy("owner", "depth")
        .agg(
            F.max(F.when(F.col("owner") == F.col("conv_id"), _parent_owner())).alias(
                "parent_conv_id"
            ),
            F.count("*").alias("n_convs"),
            F.count_if(owns_child).alias("n_children"),
            F.count_if("adds_leaf").alias("n_leaves"),
            F.sum(saved_chars).alias("saved_tokens"),
        )
        .withColumnRenamed("owner", "conv_id")
    )


def _tail_nodes(prefixes: DataFrame, parent: Column) -> DataFrame:
    counts = {
        "n_convs": 1,
        "n_children": ~F.col("last"),
        "n_leaves": 1,
        "saved_tokens": 0,
    }
    count_cols = [
        F.lit(count).cast("long").alias(name) for name, count in counts.items()
    ]
    return prefixes.select(
        "conv_id", "depth", parent.alias("parent_conv_id"), *count_cols
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sketch_bytes: int = count_min.MAX_BYTES,
) -> Trie:
    """Build a ``Trie`` from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn`` with nulls first, then by role and text; duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are
    ignored. A ``conv_id`` found only in ``conversations`` has no turns and ends at the root, which
    has depth 0 and no parent. With no conversations, the trie has no nodes. The sketch size affects
    only the shuffle volume, not the result.
    """
    prefixes = checkpoint_to_parquet(_build_prefixes(turns))
    may_be_duplicate = count_min.build_duplicate_key_filter(
        prefixes.select("key"), sketch_bytes
    )
    parent_may_be_shared = (F.col("depth") == 1) | may_be_duplicate(F.col("parent_key"))
    may_be_shared = parent_may_be_shared & may_be_duplicate(F.col("key"))

    candidates = checkpoint_to_parquet(
        union_tables(
            [
                prefixes.filter(may_be_shared),
                _build_root_prefixes(prefixes, conversations),
            ]
        )
    )
    members = checkpoint_to_parquet(_members(candidates.drop("parent_key")))
    branch_points = checkpoint_to_parquet(_find_branch_points(members))
    tails = prefixes.filter(~may_be_shared)
    nodes = [
        checkpoint_to_parquet(_grouped_nodes(members, branch_points)),
        # Only the first node of a tail needs a join to look up its parent's owner.
        _tail_nodes(
            tails.filter(parent_may_be_shared).join(branch_points, "conv_id"),
            _parent_owner(),
        ),
        _tail_nodes(prefixes.filter(~parent_may_be_shared), F.col("conv_id")),
    ]
    tail_members = tails.withColumns({"owner": F.col("conv_id"), "n_convs": F.lit(1)})
    ends = union_tables([members, tail_members]).filter("last")
    ends = ends.selectExpr(
        "conv_id AS member_id", "owner AS conv_id", "depth", "n_convs"
    )
    return Trie(union_tables(nodes), ends)
