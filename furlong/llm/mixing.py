"""Weighted source mixing that maintains the target weights throughout the training order.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
Slot ``i`` of the schedule is assigned a source by looking up the ``i``-th van der Corput point in
the cumulative source weights. The ``k``-th slot assigned to a source gets its ``k``-th block.

The implementation uses only DataFrame expressions. Running totals and ranks are range-partitioned,
so neither a very large source nor a very large number of sources ends up in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm import frames
from furlong.operators.numbering import with_offsets
from furlong.session import checkpoint_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
MAX_EPOCHS = 3

# Bin width for the range join between points and source intervals.
_CELL = 1024

# Maps a source's name and its zero-based index among all source names to a weight.
Weights = Callable[[Column, Column], Column]


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    cycle = [float(weight) for weight in weights]
    return lambda _, position: F.lit(cycle)[(position % len(cycle)).cast("int")]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Look up each source's weight by name, falling back to ``default``."""
    return lambda source, _: F.coalesce(
        *[
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ],
        F.lit(float(default)),
    )


class Mix(NamedTuple):
    """A mixed corpus.

    ``pieces`` defines the training order. Each row places ``n_words`` words of ``doc_id``, starting
    at ``first_word``, at word offset ``position`` of the block in ``slot``. ``epoch`` is the pass
    over the source. All indices are zero-based, and slot numbers are not contiguous.

    ``sizes`` has the columns ``doc_id``, ``source`` and ``size``. ``sources`` has ``source``,
    ``weight``, ``source_size`` and ``target``.
    """

    pieces: DataFrame
    sizes: DataFrame
    sources: DataFrame


def _join_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each document to its source. Wrapping the join key in a struct makes it null-safe."""
    sizes, sources = (
        df.withColumn("key", F.struct("source")) for df in (sizes, sources)
    )
    return frames.join_summary(sizes, sources.drop("source"), ["key"], "doc_id").drop(
        "key"
    )


def _allocate_word_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    Uses water-filling: all uncapped sources get the same level of words per unit weight. Assuming
    that exactly the ``k`` sources with the lowest cap-to-weight ratio are capped gives a lower
    bound on that level, which is exact for the true ``k``. The level is thus the maximum bound.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.coalesce(
        weights(F.col("source"), F.col("number")).cast("double"), F.lit(0.0)
    )
    sources = checkpoint_to_parquet(
        with_offsets(
            source_sizes, [F.asc_nulls_last("source")], {"number": F.lit(1)}
        ).withColumns(
            {
                "weight": F.greatest(weight, F.lit(0.0)),
                "cap": F.col("source_size") * max_epochs,
            }
        )
    )
    budget = share * frames.total(sources, "source_size")
    weighted = sources.filter(F.col("weight") > 0)
    cap_ratio_order = [F.desc(F.col("cap") / F.col("weight")), F.col("number")]
    cumulative = with_offsets(
        weighted, cap_ratio_order, {"caps": F.col("cap"), "weights": F.col("weight")}
    )
    capped_words = frames.total(weighted, "cap") - F.col("caps") - F.col("cap")
    level = cumulative.agg(
        F.max((budget - capped_words) / (F.col("weights") + F.col("weight")))
    ).first()[0]
    return sources.withColumn(
        "target", F.least("cap", F.col("weight") * (level or 0.0))
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Compute base-2 van der Corput point ``index``, scaled by ``2 ** bits``, by bit reversal."""
    return F.conv(F.reverse(F.lpad(F.bin(index), bits, "0")), 2, 10).cast("long")


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to every ``block``, given each source's ``number`` and ``n_blocks``.

    The first ``2 ** bits`` points are a permutation of ``range(2 ** bits)``, so expressing the
    cumulative weights in blocks gives each source exactly ``n_blocks`` slots. Slots whose points
    fall beyond the last source's interval are unused.
    """
    active_sources = sources.filter(F.col("n_blocks") > 0).select("number", "n_blocks")
    n_blocks = frames.total(active_sources, "n_blocks")
    bits = max((n_blocks - 1).bit_length(), 1)
    first = F.col("first")
    last = F.col("first") + F.col("n_blocks") - 1
    intervals = with_offsets(
        active_sources, ["number"], {"first": F.col("n_blocks")}
    ).withColumn("cell", F.explode(F.sequence(_div(first, _CELL), _div(last, _CELL))))
    slots = (
        sources.sparkSession.range(2**bits)
        .select(
            F.col("id").alias("slot"), van_der_corput(F.col("id"), bits).alias("point")
        )
        .filter(F.col("point") < n_blocks)
        .withColumn("cell", _div(F.col("point"), _CELL))
        .join(intervals, "cell")
        .filter(F.col("point").between(first, last))
        .select("number", "slot")
    )
    return with_offsets(slots, ["slot"], {"block": F.lit(1)}, within=["number"])


def _pack_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into pieces that fill each source's blocks, up to its word ``quota``."""
    last_epoch = F.expr("cast((quota - 1) div source_size as int)")
    doc_epochs = (
        _join_sources(sizes, sources)
        .filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .select("number", "quota", "epoch", "doc_id", "size")
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    )
    doc_offsets = with_offsets(
        doc_epochs, ["epoch", "draw", "doc_id"], {"start": F.col("size")}, ["number"]
    )
    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), F.col("quota"))
    spanned_blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        doc_offsets.filter(start < F.col("quota"))
        .withColumn("block", F.explode(spanned_blocks))
        .select(
            "number",
            "block",
            (piece_start - block_start).alias("position"),
            "doc_id",
            "epoch",
            (piece_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - piece_start).alias("n_words"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Mix documents by ``source`` weight, with a budget of ``share`` times the total word count.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others
    by weight. Each source contributes its target, rounded to a whole word, so its last block may be
    partial. Null is treated as a regular source. Documents without words are never sampled. The
    shuffle is deterministic, with ties broken by id. See the package docstring for how null and
    duplicate ids are handled.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must be at least 0, and max_epochs and block_words at least 1"
        )
    sizes = checkpoint_to_parquet(
        frames.named(
            frames.deduplicate_by_id(docs),
            F.col("source").cast("string").alias("source"),
            F.regexp_count(frames.text(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = (
        _allocate_word_targets(sizes, weights, share, max_epochs)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", _div(F.col("quota") + block_words - 1, block_words))
    )
    blocks = _pack_blocks(sizes, sources, block_words, seed)
    pieces = (
        schedule_blocks(sources)
        .join(blocks, ["number", "block"])
        .drop("number", "block")
    )
    return Mix(
        pieces, sizes, sources.select("source", "weight", "source_size", "target")
    )


def _summarise_passes(mix: Mix) -> DataFrame:
    """Aggregate each document's sampled word count (``taken``) and per-epoch ``passes``.

    Each pass holds its first ``slot`` and its ``n_words``.
    """
    return (
        mix.pieces.groupBy("doc_id", "epoch")
        .agg(F.min("slot").alias("slot"), F.sum("n_words").alias("n_words"))
        .groupBy("doc_id")
        .agg(
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_list(F.struct("slot", "n_words"))).alias("passes"),
        )
    )


def summarise_document_usage(mix: Mix) -> DataFrame:
    """Report how much of each document the mix uses.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``slots``,
    which lists the document's first slot in the training order for each epoch.
    """
    slots = F.coalesce("passes.slot", F.array().cast("array<long>")).alias("slots")
    return (
        _join_sources(mix.sizes, mix.sources)
        .join(_summarise_passes(mix), "doc_id", "left")
        .withColumn("taken", F.coalesce("taken", F.lit(0)))
        .select("doc_id", "size", "source_size", "target", "taken", "source", slots)
    )


def mixed_documents(mix: Mix, docs: DataFrame) -> DataFrame:
    """Return each document once per epoch in which it is sampled, with its first ``slot``.

    Ordering by slot maintains the source weights throughout. Texts are never truncated: the
    document at which a source reaches its target is included if at least half of it is sampled.
    """
    doc_id_col = frames.temp_column_name()
    slots_col = frames.temp_column_name()
    included_slots = F.filter(
        "passes", lambda doc_pass: 2 * doc_pass.n_words >= F.col("size")
    )["slot"]
    doc_slots = mix.sizes.join(_summarise_passes(mix), "doc_id", "left").select(
        F.col("doc_id").alias(doc_id_col),
        F.coalesce(included_slots, F.array()).alias(slots_col),
    )
    doc_slots = frames.hint_hash_join_if_small(doc_slots, mix.sizes.count())
    return (
        frames.deduplicate_by_id(docs)
        .join(doc_slots, F.col("doc_id") == F.col(doc_id_col), "left")
        .withColumn("slot", F.explode(F.coalesce(slots_col, F.array(F.lit(None)))))
        .drop(doc_id_col, slots_col)
    )


def block_texts(mix: Mix, docs: DataFrame) -> DataFrame:
    """Build the ``text`` of each ``slot``, joining words by spaces and documents by newlines."""
    texts = frames.named(frames.deduplicate_by_id(docs), frames.text())
    piece_words = F.slice(
        "words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")
    )
    sorted_pieces = F.array_sort(F.collect_list(F.struct("position", "text")))
    return (
        frames.with_collected_items(texts, checkpoint_to_parquet(mix.pieces), "pieces")
        .select(
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
            "pieces",
        )
        .select("words", F.inline("pieces"))
        .select("slot", "position", F.array_join(piece_words, " ").alias("text"))
        .groupBy("slot")
        .agg(F.array_join(sorted_pieces["text"], "\n").alias("text"))
    )
