"""Exact cosine near-duplicate detection for embeddings, using a pigeonhole join on subspaces.

Unit vectors with a cosine similarity of at least ``t`` have a squared distance of at most
``2 - 2t``. If the coordinates are split into blocks and that bound is divided among them, a
matching pair is within the bound of at least one block. Vectors are first rotated to spread
variance evenly across coordinates. Each block is then range-joined on a grid, and a candidate pair
is verified only in the first block where it matches.

Pairs are never shuffled: each task returns only link counts and a spanning forest of its links.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays, frames
from furlong.llm.components import (
    connected_components,
    merge_component_labels,
    with_component,
)
from furlong.llm.frames import to_record_batch
from furlong.session import Scratch, checkpoint_to_parquet

THRESHOLD = 0.95
BLOCK_SIZE = 8
CELL_SIZE = 4096

# Quantisation steps per unit for rotated coordinates. Quantised squared distances are exact in
# float32, so all tasks agree on the first block in which a pair matches.
_QUANTISATION_STEPS = 1024
_PAIR_BATCH_SIZE = 1 << 18
_CELL_KEYS = ["dimension", "block", "cell"]


class _Layout(NamedTuple):
    """Partitioning of vectors into blocks, and of each block's space into ``2 ** depth`` cells."""

    threshold: float
    block_size: int
    depth: int

    def blocks(self, dimension: int) -> Iterator[tuple[slice, float]]:
        """Yield each block's slice and squared distance bound, padded for quantisation error."""
        for start in range(0, dimension, self.block_size):
            width = min(self.block_size, dimension - start)
            radius = _QUANTISATION_STEPS * math.sqrt(
                (2 - 2 * self.threshold) * width / dimension
            )
            yield slice(start, start + width), math.ceil(
                (radius + math.sqrt(width)) ** 2
            ) + 1

    def cells(
        self, points: np.ndarray, max_sq_dist: float, dimension: int
    ) -> frames.Columns:
        """Return each point's ``home`` cell and all higher-numbered cells within the bound."""
        row, cell = np.arange(len(points)), np.zeros(len(points), np.int64)
        home_cell, sq_dist = cell.copy(), np.zeros(len(points))
        distribution = NormalDist(0, _QUANTISATION_STEPS / math.sqrt(dimension))
        for axis, values in enumerate(points.T):
            n_bins = 2 ** len(range(axis, self.depth, points.shape[1]))
            n_bins = min(n_bins, _QUANTISATION_STEPS)
            edges = np.array(
                [
                    -np.inf,
                    *(distribution.quantiles(n_bins) if n_bins > 1 else []),
                    np.inf,
                ]
            )
            home_cell = home_cell * n_bins + np.searchsorted(edges, values) - 1
            radius = np.sqrt(np.maximum(max_sq_dist - sq_dist, 0))
            min_bin, max_bin = (
                np.searchsorted(edges, values[row] + d) - 1 for d in (-radius, radius)
            )
            counts = max_bin - min_bin + 1
            row, cell, sq_dist = (
                np.repeat(array, counts) for array in (row, cell, sq_dist)
            )
            bin_idx = arrays.ranges(min_bin, counts)
            gap = np.clip(values[row], edges[bin_idx], edges[bin_idx + 1]) - values[row]
            cell, sq_dist = cell * n_bins + bin_idx, sq_dist + gap**2
        mask = cell >= home_cell[row]
        return {
            "row": row[mask],
            "cell": cell[mask],
            "home": (cell == home_cell[row])[mask],
        }


def _to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(dtype)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to avoid overflow and underflow when squaring. Preserves cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def rotate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Apply a fixed orthogonal map in any dimension, using sign flips and Hartley transforms."""
    for seed in range(3):
        flip_mask = (
            arrays.mix64(np.arange(vectors.shape[1]), seed) >> np.uint64(63)
        ).astype(bool)
        spectrum = np.fft.fft(np.where(flip_mask, -vectors, vectors), norm="ortho")
        vectors = spectrum.real - spectrum.imag
    return vectors


def _assign_cells(column: pa.Array, layout: _Layout) -> frames.Columns:
    """Return each vector's rotated, quantised ``point`` and the ``cells`` it is assigned to."""
    values, offsets = arrays.flat(column)
    coordinates = np.empty(len(values), np.int16)
    assignments = []
    for dimension in np.unique(np.diff(offsets)).tolist():
        rows = np.flatnonzero(np.diff(offsets) == dimension)
        vectors = _rescale_vectors(_to_matrix(column.take(rows), np.float64))
        points = np.rint(
            _QUANTISATION_STEPS
            * rotate_vectors(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        )
        coordinates[offsets[rows, None] + np.arange(dimension)] = points
        for block, (axes, max_sq_dist) in enumerate(layout.blocks(dimension)):
            cells = layout.cells(points[:, axes], max_sq_dist, dimension)
            blocks = np.full(len(cells["row"]), block)
            assignments.append(
                (rows[cells["row"]], blocks, cells["cell"], cells["home"])
            )
    row, block, cell, is_home = map(np.concatenate, zip(*assignments, strict=True))
    cells = arrays.to_struct_array(block=block, cell=cell, home=is_home).take(
        np.argsort(row, kind="stable")
    )
    return {
        "point": arrays.to_list_array(coordinates, offsets),
        "cells": arrays.to_list_array(
            cells, arrays.lengths_to_offsets(np.bincount(row))
        ),
    }


def _assign_tiles(assigned: DataFrame, cell_size: int) -> DataFrame:
    """Assign tiles that join a cell's home vectors (``left``) with all its vectors (``right``).

    Both sides of a skewed cell are hashed into buckets, with one tile per pair of buckets.
    """
    exploded = assigned.select(
        "*", F.size("embedding").alias("dimension"), F.inline("cells")
    )
    bucket_counts = (
        exploded.groupBy(*_CELL_KEYS)
        .agg(
            F.ceil(F.count_if("home") / (2 * cell_size)).alias("rows"),
            F.ceil(F.count("*") / (8 * cell_size)).alias("columns"),
        )
        .filter((F.col("rows") != 1) | (F.col("columns") != 1))
    )
    n_rows = F.col("rows")
    n_cols = F.col("columns")
    is_home = F.col("home")
    tile_row = F.pmod(F.xxhash64("id"), n_rows)
    tile_col = F.pmod(F.xxhash64("id"), n_cols)
    right_tiles = F.sequence(tile_col, n_rows * n_cols - 1, n_cols)
    left_tiles = F.sequence(tile_row * n_cols, (tile_row + 1) * n_cols - 1)
    tiles = F.when(is_home, F.array_union(right_tiles, left_tiles)).otherwise(
        right_tiles
    )
    return (
        exploded.drop("cells")
        .join(checkpoint_to_parquet(bucket_counts), _CELL_KEYS, "left")
        .fillna(1, ["rows", "columns"])
        .filter(n_rows > 0)
        .withColumn("tile", F.explode_outer(tiles))
        .withColumn("left", is_home & (F.expr("tile div `columns`") == tile_row))
        .withColumn("right", F.col("tile") % n_cols == tile_col)
        .drop("rows", "columns")
    )


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    """Return a mask of the point pairs whose squared distance is at most ``max_sq_dist``."""
    partial_sq_dist = (-2 * left) @ right.T
    partial_sq_dist += np.einsum("ij,ij->i", right, right)
    return (
        partial_sq_dist
        <= (np.float32(max_sq_dist) - np.einsum("ij,ij->i", left, left))[:, None]
    )


def _join_tile(tile: pa.RecordBatch, layout: _Layout) -> frames.Columns:
    ids, copies, is_home = (
        arrays.numbers(tile[name]) for name in ("id", "copies", "home")
    )
    left, right = (
        np.flatnonzero(arrays.numbers(tile[name])) for name in ("left", "right")
    )
    points = _to_matrix(tile["point"], np.float32)
    vectors = _rescale_vectors(_to_matrix(tile["embedding"], np.float64))
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    *prev_blocks, (axes, max_sq_dist) = list(layout.blocks(points.shape[1]))[
        : tile["block"][0].as_py() + 1
    ]

    link_counts = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    right_points = points[right, axes]
    for left_batch in np.array_split(
        left, len(left) * len(right) // (4 * _PAIR_BATCH_SIZE) + 1
    ):
        pairs = np.flatnonzero(
            _within_distance(points[left_batch, axes], right_points, max_sq_dist)
        )
        for pair_batch in np.array_split(
            pairs, len(pairs) * points.shape[1] // _PAIR_BATCH_SIZE + 1
        ):
            a = left_batch[pair_batch // len(right)]
            b = right[pair_batch % len(right)]
            is_new = ~is_home[b] | (ids[a] < ids[b])
            for prev_axes, prev_max_sq_dist in prev_blocks:
                a, b = a[is_new], b[is_new]
                diff = points[a, prev_axes] - points[b, prev_axes]
                is_new = np.einsum("ij,ij->i", diff, diff) > prev_max_sq_dist
            a, b = a[is_new], b[is_new]
            dot_products = np.einsum("ij,ij->i", vectors[a], vectors[b])
            is_linked = (
                dot_products / np.sqrt(sq_norms[a] * sq_norms[b]) >= layout.threshold
            )
            a, b = a[is_linked], b[is_linked]
            np.add.at(
                link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])]
            )
            labels = merge_component_labels(labels, a, b)
    is_linked = link_counts > 0
    return {
        "id": ids[is_linked],
        "n_links": link_counts[is_linked],
        "parent": ids[labels[is_linked]],
    }


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    block_size: int = BLOCK_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``, comparing ``embedding``.

    Vectors of the same dimension are linked if their float64 cosine similarity is at least
    ``threshold``. Each connected component is labelled with its minimum id, and that vector is
    kept. Null, empty and zero vectors, and those with null or non-finite values, are never linked.
    Duplicate ids are resolved by keeping the greatest vector, and rows with a null id are dropped.

    Identical vectors are deduplicated before the join. The grid is refined until cells average at
    most ``cell_size`` home vectors. Neither ``cell_size`` nor ``block_size`` affects the result.
    """
    if not -1 <= threshold <= 1 or block_size < 1 or cell_size < 1:
        raise ValueError("the threshold must be a cosine, and the sizes at least 1")
    rows = frames.deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    rows = rows.select(F.col("vec_id").cast("long"), "embedding").dropna(
        subset=["vec_id"]
    )
    digest = F.when(
        _is_valid_vector(F.col("embedding")),
        F.sha2(F.col("embedding").cast("string"), 256),
    )
    schema_ddl = "id long, n_links long, parent long"
    schema = frames.arrow_schema(schema_ddl)
    with Scratch(vectors.sparkSession) as scratch:
        rows = scratch.table(rows.withColumn("digest", F.unhex(digest)))
        valid_rows = rows.dropna(subset=["digest"])
        distinct = valid_rows.groupBy("digest").agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        layout = _Layout(
            threshold, block_size, (rows.count() // cell_size).bit_length()
        )
        assigned = scratch.table(
            frames.with_fields(
                distinct,
                lambda column: _assign_cells(column, layout),
                ["embedding"],
                "point array<short>, cells array<struct<block: int, cell: long, home: boolean>>",
            )
        )

        def process_tile(tile: pa.Table) -> pa.Table:
            (batch,) = tile.combine_chunks().to_batches()
            return pa.table(to_record_batch(_join_tile(batch, layout), schema))

        tiles = _assign_tiles(assigned.drop("digest"), cell_size).groupBy(
            *_CELL_KEYS, "tile"
        )
        tile_results = scratch.table(tiles.applyInArrow(process_tile, schema_ddl))
        components = connected_components(tile_results.select("id", "parent"), scratch)
        distinct = assigned.select("digest", "id", "copies")
        digest_summary = with_component(distinct, "id", components, "least").join(
            tile_results.groupBy("id").agg(F.sum("n_links").alias("partners")),
            "id",
            "left",
        )
        component_id = F.coalesce("least", "vec_id")
        return checkpoint_to_parquet(
            frames.join_summary(rows, digest_summary, ["digest"], "vec_id", "left")
            .fillna({"copies": 1, "partners": 0})
            .select(
                "vec_id",
                (F.col("partners") + F.col("copies") - 1).alias("n_links"),
                component_id.alias("component_id"),
                (F.col("vec_id") == component_id).alias("kept"),
            )
        )
