"""Streaming digests of id lists that may be too large to collect in memory."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ids that differ only in this many low bits are sorted and serialised as one chunk.
_CHUNK_BITS = 12

_BATCH_ROWS = 10_000


def id_list_digests(
    rows: DataFrame, keys: list[str], id_col: str, output_col: str
) -> DataFrame:
    """Compute the SHA-256 of each key's sorted, distinct, comma-separated ``id_col`` values.

    The digest is returned in ``output_col``. Each list is serialised in chunks across many tasks.
    SHA-256 cannot be parallelised, so one task then streams the chunks through the hash without
    buffering them.
    """
    schema = StructType([rows.schema[key] for key in keys]).add(output_col, "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for key, group in groupby(chunks, lambda chunk: chunk[:-1]):
            digest, separator = hashlib.sha256(), ""
            for *_, text in group:
                digest.update(f"{separator}{text}".encode())
                separator = ","
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while batch := list(islice(digests, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch, strict=True)), arrow_schema)

    ids = F.sort_array(F.collect_set(id_col)).cast("array<string>")
    return (
        rows.groupBy(*keys, F.shiftright(id_col, _CHUNK_BITS).alias("_piece"))
        .agg(F.array_join(ids, ",").alias("_text"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "_piece")
        .drop("_piece")
        .mapInArrow(hash_partition, schema)
    )
