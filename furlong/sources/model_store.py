"""Storage for artifacts shared between modelling stages: models, parameters and features."""

from collections.abc import Sequence
from dataclasses import astuple
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.modelling.parameters import (
    PARAMETER_SETS_SCHEMA,
    Parameters,
    saved_parameters,
)
from furlong.modelling.trees import ENSEMBLE_SIZE, Model, Node, used_features
from furlong.schemas import DOUBLE, INT, STRING, TREE_NODES_SCHEMA, schema
from furlong.session import create_local_df
from furlong.sources.store import Store

# A stage is collected to the driver and broadcast. Its size depends on the tree budget, not on the
# data volume: three models of 1,199 trees of depth two have 25,179 nodes.
MAX_STAGE_NODES = 1_000_000

FEATURE_LIST = schema(position=INT, feature=STRING)
FEATURE_SPACE = schema(position=INT, feature=STRING, min_value=DOUBLE, max_value=DOUBLE)


class Ensemble(NamedTuple):
    """Models with the ordered feature list and scaling bounds required for scoring."""

    models: list[Model]
    features: list[str]
    bounds: DataFrame


class ModelStore:
    """Reads and writes the ``tree_nodes``, ``best_parameters`` and ``selected_features`` tables.

    Each stage fitted in this store also has a ``<stage>_feature_space`` table.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self._saving = Lock()

    def nodes(self, stage: str) -> DataFrame:
        """Return the tree nodes of a stage's models."""
        return self._store.read("tree_nodes").filter(F.col("stage") == stage)

    def load_models(self, stage: str, count: int = ENSEMBLE_SIZE) -> list[Model]:
        """Load models 0 to ``count - 1`` of a stage. Missing models are returned with no trees."""
        nodes_df = self.nodes(stage).filter(F.col("model").between(0, count - 1))
        rows = nodes_df.select("model", *Node._fields).take(MAX_STAGE_NODES + 1)
        if len(rows) > MAX_STAGE_NODES:
            raise ValueError(f"stage {stage} has more than {MAX_STAGE_NODES} nodes")
        models = [[] for _ in range(count)]
        for index, *node in rows:
            models[index].append(Node(*node))
        return [
            sorted(model, key=lambda node: (node.tree, node.node)) for model in models
        ]

    def save_models(self, stage: str, models: Sequence[Model]) -> None:
        """Overwrite a stage's models, preserving those of other stages."""
        rows = [
            (stage, index, *node)
            for index, model in enumerate(models)
            for node in model
        ]
        nodes_df = create_local_df(self._store.spark, rows, TREE_NODES_SCHEMA)
        with self._saving:
            if self._store.has("tree_nodes"):
                nodes_df = nodes_df.union(
                    self._store.read("tree_nodes").filter(F.col("stage") != stage)
                )
            self._store.write("tree_nodes", nodes_df.coalesce(1))

    def has_feature_space(self, stage: str) -> bool:
        """Return whether a stage's models were saved with their features and scaling bounds."""
        return self._store.has(f"{stage}_feature_space")

    def save_ensemble(self, stage: str, ensemble: Ensemble) -> None:
        """Overwrite a stage's models, features and scaling bounds."""
        bounds = {
            row.feature: (row.min_value, row.max_value)
            for row in ensemble.bounds.collect()
        }
        rows = [
            (pos, name, *bounds[name])
            for pos, name in enumerate(ensemble.features, start=1)
        ]
        feature_space_df = create_local_df(self._store.spark, rows, FEATURE_SPACE)
        self._store.write(
            f"{stage}_feature_space", feature_space_df.coalesce(1), "json"
        )
        self.save_models(stage, ensemble.models)

    def load_ensemble(self, stage: str) -> Ensemble:
        """Load a saved ensemble. Raise ``ValueError`` if a feature or its bounds are missing."""
        if not self.has_feature_space(stage) or not self._store.has("tree_nodes"):
            raise ValueError(
                f"{self._store.path} has no models of stage {stage} with their bounds"
            )
        feature_space_df = self._store.read(f"{stage}_feature_space", FEATURE_SPACE)
        models = self.load_models(stage)
        rows = sorted(feature_space_df.collect())
        features_with_bounds = {row.feature for row in rows if None not in row}
        if missing := [
            name for name in used_features(models) if name not in features_with_bounds
        ]:
            raise ValueError(f"stage {stage} has no bounds for: {', '.join(missing)}")
        return Ensemble(models, [row.feature for row in rows], feature_space_df)

    def load_start_models(self, stage: str = "best") -> list[Model]:
        """Load models for scoring unscaled stored starts. Reject any fitted on scaled features."""
        if self.has_feature_space(stage):
            raise ValueError(
                f"the models of stage {stage} were fitted to scaled features, which stored starts"
                " do not have; use score_saved_run"
            )
        return self.load_models(stage)

    def load_parameters(self) -> list[Parameters]:
        """Load each model's parameter set, falling back to the bundled defaults."""
        if not self._store.has("best_parameters"):
            return saved_parameters()
        rows = self._store.read("best_parameters", PARAMETER_SETS_SCHEMA).collect()
        return [Parameters(*values) for _, *values in sorted(rows)]

    def save_parameters(
        self, parameter_sets: Sequence[Parameters], name: str = "best_parameters"
    ) -> None:
        """Write each model's parameter set as JSON."""
        rows = [
            (index, *astuple(parameters))
            for index, parameters in enumerate(parameter_sets)
        ]
        parameters_df = create_local_df(self._store.spark, rows, PARAMETER_SETS_SCHEMA)
        self._store.write(name, parameters_df.coalesce(1), "json")

    def load_features(self) -> list[str]:
        """Load the selected feature names in their saved order."""
        rows = self._store.read("selected_features", FEATURE_LIST).collect()
        return [feature for _, feature in sorted(rows)]

    def save_features(self, selection_df: DataFrame) -> None:
        """Write the features flagged as ``kept``, with their positions, as JSON."""
        features_df = selection_df.filter("kept").select(*FEATURE_LIST.names)
        sorted_df = features_df.coalesce(1).sortWithinPartitions("position")
        self._store.write("selected_features", sorted_df, "json")
