"""Product quantisation (PQ): compress embeddings to one byte per subvector.

Components are scaled to integers, and each vector is split into equal-length subvectors. Each
subspace has a codebook, trained on all rows with k-means (Lloyd's algorithm). An iteration is a
single pass that shuffles no vectors: tasks assign subvectors with ``cell_search`` and emit only
per-centroid sums. All arithmetic is on integers, so the result is independent of partitioning.

Input tables have the columns ``vec_id`` and ``embedding``. A vector is *invalid*, and its row is
dropped, if it is null, is not of the most common length, or has a component that is null,
non-finite or large enough for a squared distance to overflow 64 bits. All other rows are used,
regardless of their id.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays, frames
from furlong.llm.cell_search import CellSearch, cell_width
from furlong.llm.texts import Texts

NUM_SUBVECTORS = 4
CODEBOOK_SIZE = 256
NUM_ITERATIONS = 4
SCALE = 1024


class Codebooks(NamedTuple):
    """PQ codebooks for vectors of length ``dimension``, with components multiplied by ``scale``.

    ``entries`` holds the integer centroids, indexed by (subspace, centroid, component). Vectors are
    zero-padded if the dimension is not divisible by the number of subvectors.
    """

    entries: np.ndarray
    dimension: int
    scale: int

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Scale, floor and split valid vectors into an integer (subspace, row, component) array."""
        n_subvectors, _, sub_dim = self.entries.shape
        values = vectors.flatten().to_numpy().reshape(len(vectors), self.dimension)
        scaled = np.zeros((len(vectors), n_subvectors * sub_dim), np.int64)
        scaled[:, : self.dimension] = np.floor(values * self.scale)
        return np.ascontiguousarray(
            scaled.reshape(len(vectors), n_subvectors, sub_dim).swapaxes(0, 1)
        )

    def searches(self) -> list[CellSearch]:
        """Create a nearest-centroid search for each subspace, with an empty cache."""
        return [CellSearch(codebook, cell_width(codebook)) for codebook in self.entries]


def _embedding_column() -> Column:
    return F.col("embedding").cast("array<double>").alias("embedding")


def _is_valid_embedding(scale: int) -> Column:
    # The comparison also rejects null, NaN and infinite components.
    limit = 2**30 / F.sqrt(F.greatest(F.size("embedding"), F.lit(1))) / scale - 1
    return (F.size("embedding") > 0) & F.forall(
        "embedding", lambda value: F.abs(value) < limit
    )


def _filter_valid_embeddings(rows: DataFrame, dimension: int, scale: int) -> DataFrame:
    return rows.filter((F.size("embedding") == dimension) & _is_valid_embedding(scale))


def _update_centroids(vectors_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Move each centroid to the mean of its assigned subvectors. Empty clusters are unchanged."""
    n_subvectors, n_centroids, sub_dim = codebooks.entries.shape
    shape = n_subvectors, n_centroids, sub_dim + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = codebooks.searches()
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for search, points, subspace_totals in zip(
                searches, codebooks.parts_of(batch[0]), totals
            ):
                points_with_count = np.pad(points, [(0, 0), (0, 1)], constant_values=1)
                np.add.at(subspace_totals, search.nearest(points)[0], points_with_count)
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    sums_df = (
        vectors_df.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
    )
    flat_indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    totals = np.zeros(shape, np.int64)
    totals.ravel()[flat_indices] = values
    counts = totals[..., -1:]
    means = totals[..., :-1] // np.maximum(counts, 1)
    return codebooks._replace(entries=np.where(counts > 0, means, codebooks.entries))


def fit_codebooks(
    rows: DataFrame,
    parts: int = NUM_SUBVECTORS,
    codebook_size: int = CODEBOOK_SIZE,
    n_iterations: int = NUM_ITERATIONS,
    scale: int = SCALE,
) -> Codebooks:
    """Train one codebook per subspace on all valid rows, scanning them once per iteration.

    Centroids are initialised from the vectors with the lowest ids, so there are never more
    centroids than rows. Null ids sort last, and ties are broken by vector. Means are rounded down.
    """
    if min(parts, codebook_size, scale) < 1 or codebook_size > 256:
        raise ValueError(
            "parts, entries and scale must be at least 1, and entries fit in a byte"
        )
    lengths_df = (
        rows.filter(_is_valid_embedding(scale))
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = lengths_df.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0, scale)
    valid_df = _filter_valid_embeddings(rows, most_common.length, scale).select(
        "vec_id", _embedding_column()
    )
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(codebook_size)
        .toArrow()
    )
    empty_centroids = np.zeros(
        (parts, 0, math.ceil(most_common.length / parts)), np.int64
    )
    codebooks = Codebooks(empty_centroids, most_common.length, scale)
    codebooks = codebooks._replace(
        entries=codebooks.parts_of(seeds["embedding"].combine_chunks())
    )
    for _ in range(n_iterations):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the valid rows with their PQ ``code`` and squared integer quantisation ``error``.

    Each code byte is the index of a subvector's nearest centroid. Ties go to the lowest index.
    """
    # Each task lazily fills its own copy of this list, so search caches persist across batches.
    searches = []

    def encode(vectors: pa.Array) -> frames.Columns:
        searches[:] = searches or codebooks.searches()
        matches = list(map(CellSearch.nearest, searches, codebooks.parts_of(vectors)))
        indices, distances = np.array(matches).swapaxes(0, 1)
        offsets = len(searches) * np.arange(len(vectors) + 1)
        codes = Texts(indices.T.astype(np.uint8).ravel(), offsets)
        return {"code": codes.to_arrow(), "error": distances.sum(axis=0)}

    valid_df = _filter_valid_embeddings(rows, codebooks.dimension, codebooks.scale)
    return frames.with_fields(
        valid_df, encode, [_embedding_column()], "code binary, error long"
    )


def decode_vectors(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from ``code``. A null code gives an empty array."""
    centroids, dimension, scale = codebooks

    def decode(column: pa.Array) -> frames.Columns:
        codes = Texts.of(column)
        subvectors = centroids[
            np.arange(len(centroids)), codes.data.reshape(-1, len(centroids))
        ]
        # Add half a quantisation step to offset the bias from rounding down.
        values = (
            np.concatenate(subvectors.swapaxes(0, 1), axis=1)[:, :dimension] + 0.5
        ) / scale
        return {
            "decoded": arrays.to_list_array(
                values.ravel(), codes.offsets // len(centroids) * dimension
            )
        }

    return frames.with_fields(rows, decode, ["code"], "decoded array<float>")
