"""Spark ML pipeline stages for scaling, feature selection and the ensemble.

The stages are fitted into one ``PipelineModel`` that turns unscaled features into predictions. It
is saved and loaded as a unit, so models are never used with another run's bounds or features.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.modelling import trees
from furlong.modelling.boosting import Trainer
from furlong.modelling.parameters import Parameters, load_parameter_sets
from furlong.modelling.scoring import missing_features, with_ensemble_predictions
from furlong.modelling.selection import SELECTION_VIF
from furlong.operators import scaling
from furlong.operators.collinearity import vif_eliminate
from furlong.periods import Period
from furlong.schemas import DOUBLE, INT, STRING, schema
from furlong.session import create_local_df

_NODES_SCHEMA = schema(
    model=INT, tree=INT, node=INT, feature=STRING, threshold=DOUBLE, leaf_value=DOUBLE
)


def _param(name: str, doc: str, converter: object) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class _Stage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages over ``inputCols``. Takes params as keyword arguments."""

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)


class _PeriodEstimator(_Stage, Estimator):
    """An estimator fitted only on rows whose ``race_date`` is within ``period``, if set."""

    period = _param(
        "period", "first day and day after the last", TypeConverters.toListString
    )

    def _rows(self, dataset: DataFrame) -> DataFrame:
        if not self.isSet(self.period):
            return dataset
        date_bounds = map(date.fromisoformat, self.getOrDefault(self.period))
        return dataset.filter(Period(*date_bounds).contains())


class BoundsScalerModel(_Stage, Model):
    """Min-max scales features without clipping. Missing values and constant features become 0."""

    lows = _param("lows", "the least value of each feature", TypeConverters.toListFloat)
    highs = _param(
        "highs", "the greatest value of each feature", TypeConverters.toListFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if missing := sorted(set(self.getInputCols()) - set(dataset.columns)):
            raise ValueError(f"the rows lack these features: {', '.join(missing)}")
        bounds = zip(
            *map(self.getOrDefault, (self.inputCols, self.lows, self.highs)),
            strict=True,
        )
        bounds_df = create_local_df(dataset.sparkSession, bounds, scaling.BOUNDS_SCHEMA)
        return scaling.min_max_scale(dataset, bounds_df)


class BoundsScaler(_PeriodEstimator):
    """Computes the minimum and maximum finite value of each feature in one pass."""

    def _fit(self, dataset: DataFrame) -> BoundsScalerModel:
        features = self.getInputCols()
        bounds_df = scaling.fit_bounds(self._rows(dataset), features).fillna(0.0)
        bounds = {feature: limits for feature, *limits in bounds_df.collect()}
        lows, highs = zip(*map(bounds.get, features), strict=True)
        return BoundsScalerModel(inputCols=features, lows=lows, highs=highs)


class CollinearitySelectorModel(_Stage, Model):
    """Drops the features that were not ``selected``."""

    selected = _param(
        "selected", "the features that stay, in order", TypeConverters.toListString
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(
            *set(self.getInputCols()) - set(self.getOrDefault(self.selected))
        )


class CollinearitySelector(_PeriodEstimator):
    """Selects ``candidates`` by VIF elimination, falling back to all features if none remain."""

    candidates = _param(
        "candidates", "the least valuable first", TypeConverters.toListString
    )
    threshold = _param(
        "threshold", "the highest VIF that may stay", TypeConverters.toFloat
    )

    def __init__(self, **params: object) -> None:
        super().__init__(**params)
        self._setDefault(threshold=SELECTION_VIF)

    def _fit(self, dataset: DataFrame) -> CollinearitySelectorModel:
        features = self.getInputCols()
        candidates = (
            self.getOrDefault(self.candidates)
            if self.isSet(self.candidates)
            else features
        )
        vif_df = vif_eliminate(
            self._rows(dataset), candidates, self.getOrDefault(self.threshold)
        )
        selected = [
            row.feature for row in vif_df.filter("kept").orderBy("position").collect()
        ]
        return CollinearitySelectorModel(
            inputCols=features, selected=selected or features
        )


class _EnsembleWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        rows = [
            (i, *node) for i, model in enumerate(self.instance.models) for node in model
        ]
        create_local_df(self.sparkSession, rows, _NODES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/data")


class _EnsembleReader(DefaultParamsReader):
    def load(self, path: str) -> "WinEnsembleModel":
        ensemble = super().load(path)
        ensemble.models = [[] for _ in ensemble.parameter_sets()]
        nodes = self.sparkSession.read.schema(_NODES_SCHEMA).parquet(f"{path}/data")
        for index, *node in nodes.orderBy(F.struct("model", "tree", "node")).collect():
            ensemble.models[index].append(trees.Node(*node))
        return ensemble


class _HasParameterSets(Params):
    parameterSets = _param(
        "parameterSets", "a JSON list, a set per model", TypeConverters.toString
    )

    def parameter_sets(self) -> list[Parameters]:
        """Return the hyperparameters of each model."""
        return load_parameter_sets(self.getOrDefault(self.parameterSets))


class WinEnsembleModel(_Stage, _HasParameterSets, Model):
    """Adds each model's win probability (``pred0``, ``pred1``, ...) and their ``mean_pred``."""

    def __init__(self, models: Sequence[trees.Model] = (), **params: object) -> None:
        super().__init__(**params)
        self.models = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if missing := missing_features(dataset, self.models):
            raise ValueError(f"the rows lack these features: {', '.join(missing)}")
        return with_ensemble_predictions(dataset, self.models)

    def write(self) -> _EnsembleWriter:
        return _EnsembleWriter(self)

    @classmethod
    def read(cls) -> _EnsembleReader:
        return _EnsembleReader(cls)


class WinEnsemble(_PeriodEstimator, _HasParameterSets):
    """Fits one boosted tree model per parameter set on the features retained by earlier stages."""

    def _fit(self, dataset: DataFrame) -> WinEnsembleModel:
        available_columns = set(dataset.columns)
        features = [name for name in self.getInputCols() if name in available_columns]
        with Trainer(self._rows(dataset), features) as trainer:
            models = trainer.fit_all(
                [(params, date.max) for params in self.parameter_sets()]
            )
        parameter_sets = self.getOrDefault(self.parameterSets)
        return WinEnsembleModel(
            models, inputCols=features, parameterSets=parameter_sets
        )


def build_win_pipeline(
    features: Sequence[str],
    candidates: Sequence[str],
    parameter_sets: Sequence[Parameters],
    train_period: Period,
) -> Pipeline:
    """Build a pipeline that fits the scaler on all rows and later stages on ``train_period``."""
    common_params = {
        "inputCols": features,
        "period": [str(train_period.start), str(train_period.end)],
    }
    parameter_sets_json = json.dumps(
        [asdict(parameters) for parameters in parameter_sets]
    )
    return Pipeline(
        stages=[
            BoundsScaler(inputCols=features),
            CollinearitySelector(candidates=candidates, **common_params),
            WinEnsemble(parameterSets=parameter_sets_json, **common_params),
        ]
    )
