"""Tests for hyperparameter search settings. No models are fitted."""

import pytest
from furlong.modelling.parameters import (
    FULL_SETTINGS,
    QUICK_SETTINGS,
    Settings,
    saved_parameters,
)


@pytest.mark.parametrize(
    "budget", [{"random_trials": 0}, {"guided_trials": -1}, {"max_trees": 0}]
)
def test_rejects_invalid_search_budget(budget):
    with pytest.raises(ValueError, match="at least one"):
        Settings(**budget)


def test_default_search_space_includes_regularisation():
    assert {
        "l1",
        "l2",
        "min_bin_rows",
        "redraw_every",
    } == FULL_SETTINGS.space().keys() - QUICK_SETTINGS.space()
    with pytest.raises(ValueError, match="search space"):
        Settings(search_space="all")


def test_default_budget_does_not_truncate_saved_models():
    assert [
        FULL_SETTINGS.within_budget(params).trees for params in saved_parameters()
    ] == [881, 818, 1067]


def test_rejects_disallowed_features():
    with pytest.raises(
        ValueError, match="neither model features nor odds: total_seconds"
    ):
        Settings(features=("win_odd", "total_seconds"))
