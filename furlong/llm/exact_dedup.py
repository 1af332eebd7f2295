"""Exact deduplication that avoids shuffling very large duplicate groups.

Misra-Gries summaries identify heavy-hitter digests. These are counted exactly and their canonical
document ids are broadcast, so their duplicates are removed map-side. All other digests are shuffled
as usual.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm import frames
from furlong.session import checkpoint_to_parquet

COUNTERS = 4096


def remove_whitespace() -> Column:
    """Return the ``text`` column with ASCII whitespace removed."""
    text = frames.text()
    for char in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(char))
    return text


def misra_gries(batches: Iterable[Iterable[bytes]], counters: int) -> dict[bytes, int]:
    """Return lower-bound counts for up to ``counters`` items, with error <= n / (counters + 1)."""
    summary: Counter[bytes] = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            *top_items, (_, cutoff) = summary.most_common(counters + 1)
            summary = Counter(
                {item: count - cutoff for item, count in top_items if count > cutoff}
            )
    return summary


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` digests, including all found in over 1 / (counters + 1) of rows.

    Per-partition summaries are merged the same way they are built: by summing the counts and
    keeping the largest.
    """
    schema_ddl = "digest binary, count long"
    schema = frames.arrow_schema(schema_ddl)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        )
        yield pa.record_batch([list(summary), list(summary.values())], schema)

    return (
        digests.select("digest")
        .mapInArrow(summarise_partition, schema_ddl)
        .groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "digest")
        .limit(counters)
        .select("digest")
    )


def _select_canonical_documents(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min(F.struct(-F.col("length"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )


def find_exact_duplicates(
    docs: DataFrame, normalised: Column | None = None, counters: int = COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Documents are duplicates if their ``normalised`` texts (default: ``remove_whitespace``) have the
    same SHA-256 digest, so null, empty and blank texts are duplicates of each other. Each group
    keeps the text with the most code points, with ties broken by lowest id. Both broadcast tables
    have at most ``counters`` rows. See the package docstring for null and duplicate id handling.
    """
    normalised = (
        remove_whitespace() if normalised is None else F.coalesce(normalised, F.lit(""))
    )
    digests = checkpoint_to_parquet(
        frames.named(
            frames.deduplicate_by_id(docs),
            F.length(frames.text()).alias("length"),
            F.unhex(F.sha2(normalised, 256)).alias("digest"),
        )
    )
    candidates = digests.join(
        F.broadcast(frequent_digests(digests, counters)), "digest", "left_semi"
    )
    heavy_hitters = F.broadcast(
        checkpoint_to_parquet(
            _select_canonical_documents(candidates).filter(F.col("group_size") > 1)
        )
    )
    remaining = digests.join(heavy_hitters, "digest", "left_anti")
    resolved = digests.join(heavy_hitters, "digest").unionByName(
        remaining.join(_select_canonical_documents(remaining), "digest")
    )
    return resolved.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalised: Column | None = None, counters: int = COUNTERS
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all their columns."""
    docs = frames.deduplicate_by_id(docs)
    return frames.filter_kept_documents(
        docs, find_exact_duplicates(docs, normalised, counters)
    )
