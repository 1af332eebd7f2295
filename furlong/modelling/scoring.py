"""Score rows with tree ensembles using broadcast lookup tables instead of tree traversal.

A leaf of a depth-two tree depends on at most two features. Leaves that depend on the same features
are summed into one lookup table, which reduces two thousand trees to about a hundred lookups per
row. The tables are broadcast and applied to Arrow batches, so no shuffle is needed. Expressing the
trees in SQL would exceed the JVM's code size limit for compilation, and joining rows to nodes would
multiply the row count by the number of trees.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from furlong.functions.numeric import logistic, row_mean, finite_or_zero
from furlong.modelling.trees import ROOT, Model, used_features
from furlong.schemas import DOUBLE, schema

# The interval (low, high] of each feature on the decision path to a leaf.
FeatureBounds = dict[str, tuple[float, float]]
Leaf = tuple[FeatureBounds, float]

# A flattened table and, per feature, the index offset that each bin contributes.
Lookup = tuple[np.ndarray, dict[str, np.ndarray]]

# Takes a row count and the feature columns, and returns each model's raw scores.
ScoreFunction = Callable[[int, Sequence[np.ndarray]], dict[Hashable, np.ndarray]]


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def iter_leaves(model: Model) -> Iterator[Leaf]:
    """Yield reachable leaves, skipping paths with a missing node or a null or non-finite value."""
    nodes = {(node.tree, node.node): node for node in model}
    stack = [(node, {}) for node in model if node.node == ROOT]
    while stack:
        node, bounds = stack.pop()
        if node.feature is None:
            if _is_finite(node.leaf_value):
                yield bounds, node.leaf_value
        elif _is_finite(node.threshold):
            low, high = bounds.get(node.feature, (-math.inf, math.inf))
            intervals = (low, min(high, node.threshold)), (
                max(low, node.threshold),
                high,
            )
            for child_id, interval in enumerate(intervals, start=2 * node.node):
                if interval[0] < interval[1] and (
                    child := nodes.get((node.tree, child_id))
                ):
                    stack.append((child, {**bounds, node.feature: interval}))


def get_bin_edges(leaves: Sequence[Leaf]) -> dict[str, np.ndarray]:
    """Return each feature's sorted upper bin edges, derived from the leaf bounds."""
    edges = defaultdict(lambda: {math.inf})
    for bounds, _ in leaves:
        for feature, interval in bounds.items():
            edges[feature].update(interval)
    return {
        feature: np.array(sorted(edges[feature] - {-math.inf}))
        for feature in sorted(edges)
    }


def build_leaf_table(
    leaves: Sequence[Leaf],
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the bin edges and a table of summed values for leaves with the same features."""
    bins = get_bin_edges(leaves)
    table = np.zeros([len(edges) for edges in bins.values()])
    for bounds, value in leaves:
        region = [
            slice(*edges.searchsorted(bounds[name], "right"))
            for name, edges in bins.items()
        ]
        table[tuple(region)] += value
    return bins, table


def group_leaves_by_features(
    leaves: Sequence[Leaf],
) -> dict[frozenset[str], list[Leaf]]:
    """Group leaves by the set of features they depend on."""
    groups = defaultdict(list)
    for leaf in leaves:
        groups[frozenset(leaf[0])].append(leaf)
    return groups


def _build_shared_lookup(
    leaves: Sequence[Leaf], bins: Mapping[str, np.ndarray]
) -> Lookup:
    local_bins, table = build_leaf_table(leaves)
    offsets = {
        name: edges.searchsorted(bins[name]) * (stride // table.itemsize)
        for (name, edges), stride in zip(local_bins.items(), table.strides, strict=True)
    }
    return table.ravel(), offsets


def _build_single_leaf_lookup(leaf: Leaf, bins: Mapping[str, np.ndarray]) -> Lookup:
    """Build a lookup for one leaf of a deeper tree, indexed by the number of conditions met."""
    bounds, value = leaf
    masks = {
        name: (bins[name] > low) & (bins[name] <= high)
        for name, (low, high) in bounds.items()
    }
    return np.append(np.zeros(len(bounds)), value), masks


def _build_lookups(
    leaves: Sequence[Leaf], bins: Mapping[str, np.ndarray]
) -> list[Lookup]:
    lookups = []
    for features, group in group_leaves_by_features(leaves).items():
        if len(features) <= 2:
            lookups.append(_build_shared_lookup(group, bins))
        else:
            lookups.extend(_build_single_leaf_lookup(leaf, bins) for leaf in group)
    return lookups


def _numeric_fields(rows: DataFrame) -> dict[str, StructField]:
    return {
        field.name: field
        for field in rows.schema
        if isinstance(field.dataType, NumericType)
    }


def missing_features(rows: DataFrame, models: Sequence[Model]) -> list[str]:
    """Return the model features that are absent or non-numeric in ``rows``. They default to 0."""
    numeric = _numeric_fields(rows)
    return [name for name in used_features(models) if name not in numeric]


def feature_values(rows: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the feature columns, using 0 for null, non-finite, absent or non-numeric values."""
    numeric = _numeric_fields(rows)
    return [
        finite_or_zero(numeric[name]) if name in numeric else F.lit(0.0)
        for name in features
    ]


def make_batch_scorer(
    spark: SparkSession, models: Mapping[Hashable, Model]
) -> tuple[list[str], ScoreFunction]:
    """Broadcast the lookup tables and return the required features and a batch scoring function."""
    leaves = {name: list(iter_leaves(model)) for name, model in models.items()}
    bins = get_bin_edges(
        [leaf for model_leaves in leaves.values() for leaf in model_leaves]
    )
    lookups = {
        name: _build_lookups(model_leaves, bins)
        for name, model_leaves in leaves.items()
    }
    broadcast_tables = spark.sparkContext.broadcast((bins, lookups))

    def score_batch(
        n_rows: int, columns: Sequence[np.ndarray]
    ) -> dict[Hashable, np.ndarray]:
        bin_edges, lookups_by_model = broadcast_tables.value
        binned = {
            feature: edges.searchsorted(column)
            for (feature, edges), column in zip(bin_edges.items(), columns, strict=True)
        }
        scores = {name: np.zeros(n_rows) for name in lookups_by_model}
        for name, model_lookups in lookups_by_model.items():
            for table, offsets in model_lookups:
                scores[name] += table[
                    sum(offset[binned[key]] for key, offset in offsets.items())
                ]
        return scores

    return list(bins), score_batch


def with_raw_scores(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a raw score column per model, named by its key. Null and non-finite inputs count as 0."""
    features, score_batch = make_batch_scorer(rows.sparkSession, models)

    @F.arrow_udf(schema(**dict.fromkeys(models, DOUBLE)))
    def raw_scores(zeros: pa.Array, *values: pa.Array) -> pa.Array:
        scores = score_batch(len(zeros), [column.to_numpy() for column in values])
        return pa.StructArray.from_arrays(list(scores.values()), list(scores))

    scored = rows.withColumn(
        "_scores", raw_scores(F.lit(0.0), *feature_values(rows, features))
    )
    return scored.select("*", "_scores.*").drop("_scores")


def with_probabilities(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a win probability column per model, named by its key."""
    probabilities = {name: logistic(F.col(name)) for name in models}
    return with_raw_scores(rows, models).withColumns(probabilities)


def prediction_columns(models: Sequence[Model]) -> list[str]:
    """Return the per-model probability column names used by ``with_ensemble_predictions``."""
    return [f"pred{index}" for index in range(len(models))]


def with_ensemble_predictions(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``pred0``, ``pred1``, ... and their ``mean_pred``, not normalised within a race."""
    names = prediction_columns(models)
    scored = with_probabilities(rows, dict(zip(names, models, strict=True)))
    return scored.withColumn("mean_pred", row_mean(*map(F.col, names)))
