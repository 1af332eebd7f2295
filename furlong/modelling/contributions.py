"""Exact interventional SHAP values for a tree ensemble, with a background dataset of any size.

The value of a feature coalition is the mean score of the background rows with those features set to
the explained row's values. The score is a sum of terms that each depend on a few features, and
Shapley values are additive across terms. Each term only needs the background row count in each cell
of its lookup table. A single aggregation therefore replaces a cross join with the background, and
explaining a row takes one lookup per term and feature.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.modelling.scoring import (
    group_leaves_by_features,
    feature_values,
    build_leaf_table,
    iter_leaves,
)
from furlong.modelling.trees import Model, used_features

# The cost of a leaf grows sixfold with each feature on its path.
MAX_LEAF_FEATURES = 8


class _Term(NamedTuple):
    """An additive score term: a lookup table over the bins of features indexed by ``places``."""

    places: list[int]
    bins: list[np.ndarray]
    table: np.ndarray


def _decompose_score(
    models: Sequence[Model], features: Sequence[str]
) -> Iterator[_Term]:
    """Yield the terms of the models' mean score. The first is constant: one cell for all rows."""
    leaves = [
        (bounds, value / len(models))
        for model in models
        for bounds, value in iter_leaves(model)
    ]
    for names, group in group_leaves_by_features([({}, 0.0), *leaves]).items():
        if len(names) > MAX_LEAF_FEATURES:
            raise ValueError(
                f"a leaf depends on more than {MAX_LEAF_FEATURES} features"
            )
        for term_leaves in [group] if len(names) <= 2 else zip(group):
            bins, table = build_leaf_table(term_leaves)
            yield _Term(
                [features.index(name) for name in bins], list(bins.values()), table
            )


def shapley_tables(table: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Compute each axis's Shapley value per cell, given relative background ``frequencies``."""
    axes = range(table.ndim)
    values = np.zeros((table.ndim, *table.shape))
    for size in range(table.ndim + 1):
        for coalition in combinations(axes, size):
            complement = tuple(axis for axis in axes if axis not in coalition)
            coalition_value = (table * frequencies.sum(coalition, keepdims=True)).sum(
                complement, keepdims=True
            )
            for axis in coalition:
                values[axis] += coalition_value / (
                    table.ndim * math.comb(table.ndim - 1, size - 1)
                )
            for axis in complement:
                values[axis] -= coalition_value / (
                    table.ndim * math.comb(table.ndim - 1, size)
                )
    return values


def with_contributions(
    rows: DataFrame, background_df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Add the models' mean raw ``score``, the background ``base_score`` and ``contributions``.

    ``contributions`` maps each model feature to its Shapley value; the values sum to
    ``score - base_score``. The result is empty if there are no background rows.
    """
    features = used_features(models)
    sc = rows.sparkSession.sparkContext
    terms = list(_decompose_score(models, features))
    term_offsets = np.cumsum([0, *(term.table.size for term in terms)])
    broadcast_grids = sc.broadcast(
        [list(zip(term.places, term.bins, strict=True)) for term in terms]
    )

    def iter_cell_indices(
        n_rows: int, columns: Sequence[pa.Array]
    ) -> Iterator[np.ndarray]:
        """Yield, for each term, every row's index into the flattened lookup table."""
        values = [column.to_numpy() for column in columns]
        for grid in broadcast_grids.value:
            indices = np.zeros(n_rows, np.int64)
            for feature_index, bin_edges in grid:
                indices = indices * len(bin_edges) + bin_edges.searchsorted(
                    values[feature_index]
                )
            yield indices

    def count_rows_per_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(term_offsets[-1], np.int64)
        for batch in batches:
            for start, end, indices in zip(
                term_offsets,
                term_offsets[1:],
                iter_cell_indices(len(batch), batch.columns[1:]),
            ):
                counts[start:end] += np.bincount(indices, minlength=end - start)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n_rows": counts[counts > 0]}
        )

    inputs = [F.lit(0.0), *feature_values(background_df, features)]
    cell_counts = (
        background_df.select(
            *[value.alias(f"value_{i}") for i, value in enumerate(inputs)]
        )
        .mapInArrow(count_rows_per_cell, "cell bigint, n_rows bigint")
        .groupBy("cell")
        .agg(F.sum("n_rows").alias("n_rows"))
        .toArrow()
    )
    frequencies = np.bincount(
        cell_counts["cell"].to_numpy(),
        cell_counts["n_rows"].to_numpy(),
        term_offsets[-1],
    )
    has_background = bool(frequencies[0])
    frequencies = frequencies / max(frequencies[0], 1)
    base_score, tables = 0.0, []
    for term, term_frequencies in zip(
        terms, np.split(frequencies, term_offsets[1:-1]), strict=True
    ):
        base_score += float(term.table.ravel() @ term_frequencies)
        values = shapley_tables(term.table, term_frequencies.reshape(term.table.shape))
        tables.append(
            (term.places, term.table.ravel(), values.reshape(-1, term.table.size))
        )
    broadcast_tables = sc.broadcast(tables)

    @F.arrow_udf("score double, values array<double>")
    def explain(zeros: pa.Array, *columns: pa.Array) -> pa.Array:
        scores = np.zeros(len(zeros))
        contributions = np.zeros((len(columns), len(zeros)))
        for (feature_indices, table, values), indices in zip(
            broadcast_tables.value, iter_cell_indices(len(zeros), columns)
        ):
            scores += table[indices]
            contributions[feature_indices] += values[:, indices]
        offsets = len(columns) * np.arange(len(zeros) + 1, dtype=np.int32)
        contribution_lists = pa.ListArray.from_arrays(offsets, contributions.T.ravel())
        return pa.StructArray.from_arrays(
            [scores, contribution_lists], ["score", "values"]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    explanation = explain.asNondeterministic()(
        F.lit(0.0), *feature_values(rows, features)
    )
    feature_names = F.lit(features).cast("array<string>")
    return (
        rows.filter(F.lit(has_background))
        .withColumn("_explained", explanation)
        .withColumns(
            {
                "score": F.col("_explained.score"),
                "base_score": F.lit(base_score),
                "contributions": F.map_from_arrays(feature_names, "_explained.values"),
            }
        )
        .drop("_explained")
    )
