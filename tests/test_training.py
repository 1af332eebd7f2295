"""The modelling jobs: held-out accuracy, the figures that they report, and restarts."""

import json
import math
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from furlong.modelling.boosting import Trainer
from furlong.modelling.scoring import with_raw_scores
from furlong.operators.features import MODEL_FEATURES
from furlong.sources.store import Store
from tests.compare import pairwise_auc, run_reference_sql, values


class SimulatedCrash(Exception):
    """Stands in for the loss of the application."""


@pytest.fixture(scope="module")
def matrix(sample_dir):
    return run_reference_sql("model_matrix", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def test_ids(matrix):
    return sorted(matrix.query("split == 'test'")["id"])


@pytest.fixture
def fits(monkeypatch):
    """The parameters of every model that is fitted during a test."""
    fitted, fit_all = [], Trainer.fit_all

    def recording(self, requests):
        fitted.extend(parameters for parameters, _ in requests)
        return fit_all(self, requests)

    monkeypatch.setattr(Trainer, "fit_all", recording)
    return fitted


def run_until_writing(table: str, job, *arguments, earlier_writes: int = 0) -> None:
    """Run a job and stop it when it is about to write ``table``."""
    write = Store.write

    def failing(self, name, *rest, **options):
        if name == table and len(list(self.versions(name))) == earlier_writes:
            raise SimulatedCrash
        return write(self, name, *rest, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Store, "write", failing)
        job(*arguments)


def auc(rows: pd.DataFrame, column: str = "pred") -> float:
    return pairwise_auc(rows["target"], rows[column])


def assert_best_is_picked(rows: pd.DataFrame, score: str, flag: str) -> None:
    race = ["round_detail", "race_date"]
    best = rows.sort_values([score, "id"], ascending=[False, True]).drop_duplicates(
        race
    )
    assert sorted(rows[rows[flag] == 1]["id"]) == sorted(best["id"])


def assert_reported_auc_matches(rows: pd.DataFrame, test_ids: list[int]) -> None:
    assert sorted(rows["model"].unique()) == [0, 1, 2]
    for _, own in rows.groupby("model"):
        assert sorted(own["id"]) == test_ids
        assert own["test_auc"].unique() == pytest.approx([auc(own)])
    assert 0.55 < rows["test_auc"].max() < 0.9
