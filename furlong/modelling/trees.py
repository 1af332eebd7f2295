"""The tree representation shared by newly fitted models and models loaded from a table."""

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

ENSEMBLE_SIZE = 3
ROOT = 1


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None.

    From split ``n`` a row goes to node ``2n`` if its value is at most ``threshold``, and otherwise
    to ``2n + 1``. A model's raw score is the sum of the leaf values reached, in log-odds.
    """

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    leaf_value: float | None = None


Model = Sequence[Node]


def tree_count(model: Model) -> int:
    """Return the number of trees in a model."""
    return len({node.tree for node in model})


def split_into_trees(model: Model) -> list[Model]:
    """Split a model into single-tree models, in boosting order."""
    tree_key = attrgetter("tree")
    return [list(nodes) for _, nodes in groupby(sorted(model, key=tree_key), tree_key)]


def truncate_model(model: Model, n_trees: int) -> Model:
    """Return a model containing only the first ``n_trees`` trees."""
    return [node for tree in split_into_trees(model)[:n_trees] for node in tree]


def used_features(models: Sequence[Model]) -> list[str]:
    """Return the sorted names of the features that any of the models splits on."""
    return sorted({node.feature for model in models for node in model} - {None})
