"""Model hyperparameters and settings for a modelling run."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from importlib import resources

from furlong.operators.features import MODEL_FEATURES, ODDS
from furlong.periods import HELD_OUT, TRAINING, Period
from furlong.schemas import DOUBLE, INT, schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Parameters:
    """Hyperparameters for one gradient-boosted tree model.

    ``feature_share`` is the fraction of features considered at each split. ``row_share`` is the row
    subsampling rate, with a new sample every ``redraw_every`` trees. ``l1`` and ``l2`` regularise
    leaf values, and ``min_bin_rows`` is the minimum bin size. See ``LIMITATIONS`` for how far these
    last four are supported.
    """

    trees: int
    learning_rate: float
    max_depth: int
    min_leaf_rows: int
    max_bins: int
    feature_share: float
    row_share: float
    l1: float = 0.0
    l2: float = 0.0
    min_bin_rows: int = 1
    redraw_every: int = 1
    winner_weight: float = 8.0
    seed: int = 1234

    def chosen(self) -> dict[str, float]:
        """Return the parameters that differ from their defaults."""
        defaults = {field.name: field.default for field in fields(self)}
        return {
            name: value
            for name, value in asdict(self).items()
            if value != defaults[name]
        }

    def to_json(self) -> str:
        """Return the non-default parameters as a JSON object."""
        return json.dumps(self.chosen())

    def exact_part(self) -> "Parameters":
        """Return a copy with the parameters in ``LIMITATIONS`` reset to their defaults."""
        return Parameters(
            **{k: v for k, v in self.chosen().items() if k not in LIMITATIONS}
        )


# Parameters that MLlib does not support, and how training handles each one.
LIMITATIONS = {
    "l1": "shrinks the leaves after the fit, and has no effect on the splits",
    "l2": "shrinks the leaves after the fit, and has no effect on the splits",
    "min_bin_rows": "lowers the number of bins until it holds on average, not in every bin",
    "redraw_every": "is ignored: rows are drawn anew for every tree",
}

SearchSpace = Mapping[str, Sequence[float]]

# Candidate values for each hyperparameter. Tree counts come from the budget in ``Settings``.
TREE_SPACE: SearchSpace = {
    "learning_rate": [percent / 100 for percent in range(1, 10)],
    "max_depth": (1, 2),
    "min_leaf_rows": range(10, 501, 5),
    "max_bins": range(20, 200, 5),
    "feature_share": [percent / 100 for percent in range(10, 86, 5)],
    "row_share": [percent / 100 for percent in range(10, 96, 5)],
}
PENALTIES = (0.0001, 0.001, 0.01, 0.05, 0.1, 0.5, 1.0, 5.0, 10.0, 15.0)
REGULARISED_SPACE: SearchSpace = {
    **TREE_SPACE,
    "l1": PENALTIES,
    "l2": PENALTIES,
    "min_bin_rows": range(5, 100, 5),
    "redraw_every": range(1, 20),
}
SEARCH_SPACES = {"trees": TREE_SPACE, "regularised": REGULARISED_SPACE}

PARAMETER_TYPES = {
    field.name: INT if field.type is int else DOUBLE for field in fields(Parameters)
}
PARAMETER_SETS_SCHEMA = schema(model=INT, **PARAMETER_TYPES)


def _read_resource(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text("utf-8")


def load_parameter_sets(text: str | None = None) -> list[Parameters]:
    """Parse a JSON list of parameter sets, defaulting to the three saved from a full search."""
    text = _read_resource("saved_parameters.json") if text is None else text
    return [Parameters(**values) for values in json.loads(text)]


def saved_parameters() -> list[Parameters]:
    """Return the fully supported parameters of each saved set, for training without tuning."""
    return [parameters.exact_part() for parameters in load_parameter_sets()]


def load_feature_names(text: str | None = None) -> tuple[str, ...]:
    """Parse comma- or whitespace-separated names, defaulting to the 36 selected by a full run."""
    text = _read_resource("saved_features.txt") if text is None else text
    return tuple(dict.fromkeys(text.replace(",", " ").split()))


@dataclass(frozen=True)
class Settings:
    """Periods, features and tuning budget for a modelling run.

    Each search runs ``random_trials`` and then ``guided_trials``, in batches of ``trials_at_once``.
    Tree counts are sampled from ``min_trees`` to ``max_trees``, which also caps every model.
    ``search_space`` is a key of ``SEARCH_SPACES``.
    """

    training: Period = TRAINING
    held_out: Period = HELD_OUT
    features: tuple[str, ...] = MODEL_FEATURES
    random_trials: int = 50
    guided_trials: int = 50
    trials_at_once: int = 10
    min_trees: int = 600
    max_trees: int = 1199
    search_space: str = "regularised"

    def __post_init__(self) -> None:
        if self.random_trials < 1 or self.guided_trials < 0 or self.trials_at_once < 1:
            raise ValueError("a search needs at least one random trial")
        if min(self.min_trees, self.max_trees) < 1:
            raise ValueError("a model needs at least one tree")
        if self.search_space not in SEARCH_SPACES:
            raise ValueError(
                f"the search space must be one of: {', '.join(SEARCH_SPACES)}"
            )
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError("a model needs at least one feature, and each only once")
        if unknown := sorted(set(self.features) - {*MODEL_FEATURES, *ODDS}):
            raise ValueError(f"neither model features nor odds: {', '.join(unknown)}")

    def tree_counts(self) -> range:
        """Return the range of tree counts to search."""
        return range(min(self.min_trees, self.max_trees), self.max_trees + 1)

    def space(self) -> SearchSpace:
        """Return the candidate values for each tuned hyperparameter."""
        return {"trees": self.tree_counts(), **SEARCH_SPACES[self.search_space]}

    def within_budget(self, parameters: Parameters) -> Parameters:
        """Return ``parameters`` with the tree count capped at ``max_trees``."""
        if parameters.trees > self.max_trees:
            log.warning(
                "fitting only %d of a model's %d trees",
                self.max_trees,
                parameters.trees,
            )
        return replace(parameters, trees=min(parameters.trees, self.max_trees))


FULL_SETTINGS = Settings()

# A small budget for smoke-testing the jobs.
QUICK_SETTINGS = Settings(
    random_trials=2, guided_trials=0, max_trees=10, search_space="trees"
)
