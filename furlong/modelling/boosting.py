"""Train class-weighted gradient-boosted trees with MLlib."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import partial
from threading import Lock
from typing import NamedTuple, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.numeric import as_array
from furlong.modelling.holding import (
    CompressedRows,
    checked_once,
    held_rows_limit,
    releasing_ended_shuffles,
    room_for,
)
from furlong.modelling.parameters import Parameters
from furlong.modelling.trees import ROOT, Model, Node
from furlong.session import checkpoint, run_concurrently, get_int_setting, shared_folder

# Rows per training partition. MLlib samples per partition, so this acts as part of a model's seed.
TASK_ROWS_SETTING = "spark.furlong.fit.taskRows"
DEFAULT_TASK_ROWS = 25_000

# MLlib runs a short job per tree level; concurrent fits keep the executors busy.
CONCURRENT_FITS_SETTING = "spark.furlong.fit.concurrent"
DEFAULT_CONCURRENT_FITS = 12

# Number of trees between checkpoints, which truncate the lineage of the running predictions.
CHECKPOINT_INTERVAL = 25

# Duplicate rows are distributed across partitions in chunks of this size.
_LOT = 1_000

# A fold is cached directly only if it fits within this fraction of the row budget.
_CACHE_FRACTION = 1 / 4


class _FittedNode(NamedTuple):
    """A raw MLlib node. Leaves carry an unscaled step, tree rate, total weight and row count."""

    node: Node
    rate: float = 0.0
    weight: float = 0.0
    n_rows: int = 0


class _FitResult(NamedTuple):
    """Fitted tree nodes and the ``min_leaf_rows`` values known to produce the same trees."""

    nodes: Sequence[_FittedNode] = ()
    trees: int = 0
    leaf_limits: range = range(0)


# The parameters that determine tree structure, and the fold's cutoff date.
_FitKey = tuple[Parameters, date]


class Trainer:
    """Context manager that trains models on the rows before given cutoff dates.

    ``rows`` has an ``id``, a ``race_date``, a 0/1 ``target`` and the features, all finite. A *fold*
    is the set of rows before a cutoff. Each fold is materialised once and shared by all its models.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str]) -> None:
        self.rows = rows
        self.features = list(features)
        self.spark = rows.sparkSession
        id_counts_df = rows.groupBy("race_date", "id").count()
        daily_counts = (
            id_counts_df.groupBy("race_date")
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        self._rows_per_day = {day: n_rows for day, n_rows, _ in daily_counts}
        self._has_crowded_id = any(max_per_id > _LOT for *_, max_per_id in daily_counts)
        shared_folder(self.spark)
        self._folds: dict[date, DataFrame] = {}
        self._laying_out: dict[date, Lock] = {}
        self._cached: list[DataFrame] = []
        self._compressed: dict[date | None, CompressedRows] = {}
        self._last_grown: dict[tuple[Parameters, date], list[_FittedNode]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        for rows in self._cached:
            rows.unpersist()
        for cutoff in list(self._compressed):
            self.release(cutoff)

    def release(self, cutoff: date | None) -> None:
        """Free the disk space of a large fold that is not in use. A later fit rebuilds it."""
        if compressed := self._compressed.pop(cutoff, None):
            self._folds.pop(cutoff, None)
            compressed.release()

    def rows_before(self, cutoff: date) -> int:
        """Return the number of training rows before ``cutoff``."""
        return sum(count for day, count in self._rows_per_day.items() if day < cutoff)

    def is_large(self, n_rows: int) -> bool:
        """Return whether to compress this many rows rather than cache them, to save memory."""
        return n_rows > _CACHE_FRACTION * held_rows_limit(self.spark)

    def bins(self, parameters: Parameters, cutoff: date) -> int:
        """Return the bin count for ``fit``: ``max_bins``, reduced if bins would be too small."""
        return max(
            2,
            min(
                parameters.max_bins, self.rows_before(cutoff) // parameters.min_bin_rows
            ),
        )

    def fit(self, parameters: Parameters, cutoff: date = date.max) -> Model:
        """Fit a model to the rows before ``cutoff``. An empty fold gives a model with no trees."""
        return self.fit_all([(parameters, cutoff)])[0]

    def fit_all(self, requests: Iterable[tuple[Parameters, date]]) -> list[Model]:
        """Fit one model per (parameters, cutoff) pair, concurrently within the row budget.

        Requests that would produce the same trees share one fit with the largest tree count, and
        results from the previous call are reused. This includes requests with a higher
        ``min_leaf_rows`` that every leaf already satisfies, which are common in a guided search.

        Folds overlap. If together they exceed the row budget, they are processed sequentially, and
        each is removed from disk before the next is materialised.
        """
        keyed_requests = [
            (params, (self._growth(params, cutoff), cutoff))
            for params, cutoff in requests
        ]
        max_trees = defaultdict(int)
        for parameters, key in keyed_requests:
            max_trees[key] = max(max_trees[key], parameters.trees)
        results = _find_reusable_fits(max_trees, self._last_grown)
        pending = {
            (tree_params, cutoff): n_trees
            for (tree_params, cutoff), n_trees in max_trees.items()
            if self.rows_before(cutoff) and (tree_params, cutoff) not in results
        }

        cutoffs = sorted({cutoff for _, cutoff in pending}, reverse=True)
        if len(cutoffs) > 1 and sum(map(self.rows_before, cutoffs)) > held_rows_limit(
            self.spark
        ):
            for cutoff in cutoffs:
                results |= self._grow_all(
                    {key: pending[key] for key in pending if key[1] == cutoff}
                )
                self.release(cutoff)
        else:
            results |= self._grow_all(pending)
        self._last_grown = results
        return [
            _finished(results.get(key, _FitResult()).nodes, params)
            for params, key in keyed_requests
        ]

    def _grow_all(
        self, tree_counts: Mapping[_FitKey, int]
    ) -> dict[_FitKey, _FitResult]:
        """Train the requested trees for each key, sharing validated rows if the budget allows."""
        n_fits = Counter(
            (cutoff, tree_params.winner_weight) for tree_params, cutoff in tree_counts
        )
        # Schedule the largest folds first, so short fits keep the executors busy at the end.
        fold_keys = sorted(n_fits, reverse=True)
        weighted_dfs = run_concurrently(
            self.spark, [partial(self._weighted, *key) for key in fold_keys]
        )
        examples = dict(zip(fold_keys, weighted_dfs, strict=True))
        with ExitStack() as stack:
            if any(self.is_large(self.rows_before(cutoff)) for cutoff, _ in fold_keys):
                stack.enter_context(releasing_ended_shuffles(self.spark))
            for (cutoff, weight), rows in examples.items():
                worth_caching = (
                    n_fits[cutoff, weight] > 1
                    and self.rows_before(cutoff) > self._task_rows()
                )
                if worth_caching and self.rows_before(cutoff) <= held_rows_limit(
                    self.spark
                ):
                    stack.enter_context(checked_once(rows))
            results = _find_reusable_fits(
                tree_counts, self._grow(_least_constrained_fits(tree_counts), examples)
            )
            remaining = {
                key: n_trees
                for key, n_trees in tree_counts.items()
                if key not in results
            }
            return results | self._grow(remaining, examples)

    def _grow(
        self,
        tree_counts: Mapping[_FitKey, int],
        examples: Mapping[tuple[date, float], DataFrame],
    ) -> dict[_FitKey, _FitResult]:
        params_by_fold = {key: [] for key in examples}
        for (tree_params, cutoff), n_trees in tree_counts.items():
            params_by_fold[cutoff, tree_params.winner_weight].append(
                replace(tree_params, trees=n_trees)
            )
        fits = []
        for (cutoff, weight), parameter_sets in params_by_fold.items():
            classifier = GBTClassifier(
                labelCol="target",
                weightCol="weight",
                checkpointInterval=CHECKPOINT_INTERVAL,
            )
            param_maps = [
                _param_map(classifier, parameters) for parameters in parameter_sets
            ]
            model_iter = classifier.fitMultiple(examples[cutoff, weight], param_maps)
            fits += [
                partial(self._grow_next, model_iter, parameter_sets, cutoff)
            ] * len(parameter_sets)
        parallelism = get_int_setting(
            self.spark, CONCURRENT_FITS_SETTING, DEFAULT_CONCURRENT_FITS
        )
        return dict(run_concurrently(self.spark, fits, parallelism))

    def _task_rows(self) -> int:
        return get_int_setting(self.spark, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)

    def _growth(self, parameters: Parameters, cutoff: date) -> Parameters:
        """Return the parameters that determine tree structure, without penalties or tree count."""
        return replace(
            parameters.exact_part(), trees=0, max_bins=self.bins(parameters, cutoff)
        )

    def _values(self, cutoff: date) -> Column:
        """Return the feature array passed to MLlib for each row of a fold."""
        return as_array(self.features)

    def _threshold(self, feature: int, threshold: float, cutoff: date) -> float:
        """Map an MLlib split threshold on ``_values`` back to the original feature scale."""
        return threshold

    def _in_memory(self, rows: DataFrame) -> DataFrame:
        """Checkpoint and cache the rows, so training jobs do not carry their query plan."""
        rows = checkpoint(rows).persist()
        self._cached.append(rows)
        rows.count()
        return rows

    def _weighted(self, cutoff: date, winner_weight: float) -> DataFrame:
        with self._laying_out.setdefault(cutoff, Lock()):
            if cutoff not in self._folds:
                self._folds[cutoff] = self._laid_out(cutoff)
        weight = F.when(F.col("target") == 1, winner_weight).otherwise(1.0)
        return self._folds[cutoff].withColumn("weight", weight)

    def _laid_out(self, cutoff: date) -> DataFrame:
        """Materialise a fold, deterministically partitioned and sorted by content hash.

        MLlib samples rows by position, so this makes fits reproducible on any cluster and after
        executor loss. If an id is skewed, duplicate rows are counted and salted in chunks to spread
        them across partitions; the placement of all other rows is unaffected.
        """
        n_rows = self.rows_before(cutoff)
        n_partitions = math.ceil(n_rows / self._task_rows())
        rows = self.rows.filter(F.col("race_date") < F.lit(cutoff))
        rows = rows.select("id", "target", self._values(cutoff).alias("values"))
        if self._has_crowded_id:
            salt = F.explode(F.expr(f"sequence(0, (`count` - 1) div {_LOT})"))
            rows = rows.groupBy(*rows.columns).count().withColumn("lot", salt)
        else:
            rows = rows.selectExpr("*", "1L AS `count`", "0L AS lot")
        copies = F.expr(f"sequence(1, least(`count` - lot * {_LOT}, {_LOT}))")
        rows = rows.withColumn("content", F.xxhash64("id", "target", "values", "lot"))
        if self.is_large(n_rows):
            rows = (
                rows.withColumn("copy", F.explode(copies))
                if self._has_crowded_id
                else rows
            )
            rows = rows.select("content", "id", "target", "values")
            with room_for(self.spark, n_rows):
                compressed = self._compressed.setdefault(cutoff, CompressedRows())
                return compressed.as_examples(rows, n_rows, n_partitions)
        return self._in_memory(
            rows.repartition(n_partitions, "content")
            .sortWithinPartitions("content", "id")
            .withColumn("copy", F.explode(copies))
            .select("target", array_to_vector(F.col("values")).alias("features"))
        )

    def _grow_next(
        self,
        model_iter: Iterator[tuple[int, GBTClassificationModel]],
        parameter_sets: Sequence[Parameters],
        cutoff: date,
    ) -> tuple[_FitKey, _FitResult]:
        with room_for(self.spark, self.rows_before(cutoff)):
            index, model = next(model_iter)
        parameters = parameter_sets[index]
        nodes = list(self._nodes(model, cutoff))
        fit = _FitResult(
            nodes, parameters.trees, _equivalent_leaf_limits(nodes, parameters)
        )
        return (replace(parameters, trees=0), cutoff), fit

    def _nodes(
        self, model: GBTClassificationModel, cutoff: date
    ) -> Iterator[_FittedNode]:
        """Yield a fitted model's nodes, which are only exposed through its JVM object."""
        for tree_index, (java_tree, rate) in enumerate(
            zip(model._java_obj.trees(), model.treeWeights)
        ):
            pending = [(ROOT, java_tree.rootNode())]
            while pending:
                node_id, node = pending.pop()
                if node.numDescendants():
                    split = node.split()
                    feature = split.featureIndex()
                    threshold = self._threshold(feature, split.threshold(), cutoff)
                    yield _FittedNode(
                        Node(tree_index, node_id, self.features[feature], threshold)
                    )
                    pending += [
                        (2 * node_id, node.leftChild()),
                        (2 * node_id + 1, node.rightChild()),
                    ]
                else:
                    # MLlib's margin is half the log-odds.
                    leaf = Node(tree_index, node_id, leaf_value=2 * node.prediction())
                    stats = node.impurityStats()
                    yield _FittedNode(leaf, rate, stats.count(), stats.rawCount())


def _equivalent_leaf_limits(
    fitted_nodes: Iterable[_FittedNode], parameters: Parameters
) -> range:
    """Return the ``min_leaf_rows`` values that produce the same trees as ``parameters``.

    A higher limit only removes candidate splits, so the chosen ones remain optimal while their
    leaves satisfy it. Nothing is inferred if a leaf is shallower than ``max_depth``, as it may be a
    pruned split.
    """
    lower = parameters.min_leaf_rows
    last_level_start = ROOT << parameters.max_depth
    leaves = [fitted for fitted in fitted_nodes if fitted.node.feature is None]
    upper = min(
        leaf.n_rows if leaf.node.node >= last_level_start else lower for leaf in leaves
    )
    return range(lower, max(lower, upper) + 1)


def _key_without_leaf_limit(tree_params: Parameters, cutoff: date) -> _FitKey:
    return replace(tree_params, min_leaf_rows=0), cutoff


def _least_constrained_fits(tree_counts: Mapping[_FitKey, int]) -> dict[_FitKey, int]:
    """Merge fits that differ only in ``min_leaf_rows``, using the lowest limit and most trees."""
    groups = defaultdict(list)
    for key in sorted(tree_counts, key=lambda key: key[0].min_leaf_rows):
        groups[_key_without_leaf_limit(*key)].append(key)
    return {keys[0]: max(tree_counts[key] for key in keys) for keys in groups.values()}


def _find_reusable_fits(
    tree_counts: Mapping[_FitKey, int], results: Mapping[_FitKey, _FitResult]
) -> dict[_FitKey, _FitResult]:
    """Map each requested key to a completed fit that already contains its trees, if any."""
    candidates = defaultdict(list)
    for key, fit in results.items():
        candidates[_key_without_leaf_limit(*key)].append(fit)
    return {
        (tree_params, cutoff): fit
        for (tree_params, cutoff), n_trees in tree_counts.items()
        for fit in candidates[_key_without_leaf_limit(tree_params, cutoff)]
        if fit.trees >= n_trees and tree_params.min_leaf_rows in fit.leaf_limits
    }


def _param_map(
    classifier: GBTClassifier, parameters: Parameters
) -> dict[Param, object]:
    return {
        classifier.maxIter: parameters.trees,
        classifier.stepSize: float(parameters.learning_rate),
        classifier.maxDepth: parameters.max_depth,
        classifier.minInstancesPerNode: parameters.min_leaf_rows,
        classifier.maxBins: parameters.max_bins,
        classifier.featureSubsetStrategy: repr(float(parameters.feature_share)),
        classifier.subsamplingRate: float(parameters.row_share),
        classifier.seed: parameters.seed,
    }


def _finished(fitted_nodes: Iterable[_FittedNode], parameters: Parameters) -> Model:
    """Return the first ``parameters.trees`` trees, with leaves regularised and scaled by rate."""
    nodes = []
    for node, rate, weight, _ in fitted_nodes:
        if node.tree >= parameters.trees:
            continue
        if node.feature is None:
            node = node._replace(
                leaf_value=rate
                * regularise_leaf_step(node.leaf_value, weight, parameters)
            )
        nodes.append(node)
    return sorted(nodes)


def regularise_leaf_step(step: float, weight: float, parameters: Parameters) -> float:
    """Apply L1 and L2 regularisation to a leaf's log-odds step, given its total sample weight.

    The Hessian of the logistic loss is about 1/4 per unit of weight, so low-weight leaves shrink
    more. MLlib does not support these penalties, so they are applied after fitting.
    """
    if weight == 0:
        return 0.0
    hessian = weight / 4
    magnitude = max(abs(step) - parameters.l1 / hessian, 0.0) / (
        1 + parameters.l2 / hessian
    )
    return math.copysign(magnitude, step)
