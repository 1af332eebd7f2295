"""Helpers for document DataFrames and for running NumPy code over them in size-limited batches."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furlong.llm import arrays
from furlong.operators.joins import Lookup, join_lookups
from furlong.session import get_int_setting, checkpoint_to_parquet

BATCH_BYTES_SETTING = "spark.furlong.llm.batchBytes"
DEFAULT_BATCH_BYTES = 8 << 20

# Sized so that a slice of text and the arrays derived from it fit in the CPU cache.
SLICE_BYTES = 256 << 10

# Keys with at most this many rows are not worth salting.
SKEW_THRESHOLD_ROWS = 1000

# This many ids or positions take about 100 MB in a task's hash table.
MAX_HASH_JOIN_ITEMS = 2_000_000

Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)
Columns = Mapping[str, np.ndarray | pa.Array]


def batch_bytes(spark: SparkSession) -> int:
    """Return the bytes of text per batch. A task needs about 25 times that much memory."""
    return get_int_setting(spark, BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)


def bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the bucket count for ``n_bytes`` of text, with several per partition to limit skew."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * n_partitions, n_bytes // batch_bytes(spark) + 1)


def total(rows: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if the DataFrame is empty."""
    return rows.agg(F.sum(column)).first()[0] or 0


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return total(docs, F.octet_length("text"))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """The Arrow form of a schema such as ``"doc_id long, text string"``."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy or Arrow columns, cast to ``schema``."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def slice_by_bytes(rows: Rows, column: pa.Array, target_bytes: int) -> Iterator[Rows]:
    """Split rows into slices that each hold about ``target_bytes`` of ``column``."""
    if pa.types.is_list(column.type):
        sizes = 8 * np.diff(arrays.flat(column)[1])
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        arrays.changes(arrays.lengths_to_offsets(sizes)[:-1] // target_bytes)
    )
    for start, length in zip(starts, np.diff(starts, append=len(rows)), strict=True):
        yield rows.slice(start, length)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema_ddl: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to about ``target_bytes`` of ``text`` at a time, producing ``schema_ddl``."""
    schema = arrow_schema(schema_ddl)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch, batch["text"], target_bytes):
                for columns in func(chunk):
                    yield to_record_batch(columns, schema)

    return rows.mapInArrow(evaluate, schema_ddl)


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_fields(
    rows: DataFrame,
    func: Callable[..., Columns | Iterator[Columns]],
    input_cols: list[Column | str],
    schema_ddl: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` by applying ``func`` to ``input_cols``.

    ``func`` receives Arrow arrays, sliced to about ``target_bytes`` of the first input. It may
    return its result at once or yield it in chunks.
    """
    schema = arrow_schema(schema_ddl)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_bytes(batch, batch.field(0), target_bytes):
                results = func(*chunk.flatten())
                for columns in [results] if isinstance(results, Mapping) else results:
                    yield to_record_batch(columns, schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    udf = F.arrow_udf(evaluate, StructType.fromDDL(schema_ddl)).asNondeterministic()
    result_col = temp_column_name()
    return (
        rows.withColumn(result_col, udf(F.struct(*input_cols)))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` for each id, and all rows with a null id.

    The id column is checked first, so full rows are not shuffled when there are no duplicates.
    """
    rows_with_id = rows.where(F.col(id_col).isNotNull())
    if rows_with_id.groupBy(id_col).count().where(F.col("count") > 1).isEmpty():
        return rows
    sort_key = F.struct(F.col(content_col), F.to_json(F.struct("*")))
    deduplicated = (
        rows_with_id.select(
            F.col(id_col).alias("id"),
            F.struct("*").alias("row"),
            sort_key.alias("order"),
        )
        .groupBy("id")
        .agg(F.max_by("row", "order").alias("row"))
    )
    return deduplicated.select("row.*").union(rows.where(F.col(id_col).isNull()))


def named(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` and the given columns from documents with a non-null id."""
    doc_id = F.col("doc_id").cast("long")
    return docs.where(doc_id.isNotNull()).select(doc_id.alias("doc_id"), *columns)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents that ``decisions`` marks as not ``kept``.

    The dropped ids are checkpointed first so that Spark knows their size and, if it is small, can
    broadcast them instead of shuffling the text.
    """
    join_key = temp_column_name()
    dropped_ids = checkpoint_to_parquet(
        decisions.where(~F.col("kept")).select(F.col("doc_id").alias(join_key))
    )
    return docs.join(dropped_ids, F.col("doc_id") == F.col(join_key), "left_anti")


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    join_keys: list[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a ``summary`` that has one row per key. Skewed keys are salted using ``salt_col``."""
    return join_lookups(
        rows, [Lookup(summary, join_keys, how)], salt_col, SKEW_THRESHOLD_ROWS
    )


def hint_hash_join_if_small(rows: DataFrame, n_items: int) -> DataFrame:
    """Hint ``rows`` as the build side of a shuffle hash join, to avoid sorting the other side.

    ``n_items`` is the total number of small items in the rows. Hash tables cannot spill, so if
    there are too many per partition, the hint is omitted and Spark can use a sort-merge join.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.hint("shuffle_hash")
        if n_items <= n_partitions * MAX_HASH_JOIN_ITEMS
        else rows
    )


def with_collected_items(
    docs: DataFrame, items: DataFrame, output_col: str, n_items: int | None = None
) -> DataFrame:
    """Add ``output_col``, an array of the ``items`` rows for each document, or null if it has none.

    ``items`` is counted unless ``n_items`` is given, so materialise it to avoid recomputation.
    """
    join_key = temp_column_name()
    item = F.struct(*[column for column in items.columns if column != "doc_id"])
    items_by_doc = (
        items.repartition("doc_id")
        .groupBy(F.col("doc_id").alias(join_key))
        .agg(F.collect_list(item).alias(output_col))
    )
    items_by_doc = hint_hash_join_if_small(
        items_by_doc, items.count() if n_items is None else n_items
    )
    return docs.join(items_by_doc, F.col("doc_id") == F.col(join_key), "left").drop(
        join_key
    )
