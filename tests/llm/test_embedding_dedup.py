"""Tests for the pigeonhole vector similarity join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.llm.embedding_dedup import find_near_duplicate_vectors, rotate_vectors
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>"


def outcome(spark, rows, **options) -> dict:
    result_df = find_near_duplicate_vectors(
        corpus.table(spark, rows, SCHEMA), **options
    )
    return corpus.collect_by_id(
        result_df, "n_links", "component_id", "kept", key="vec_id"
    )


@pytest.mark.parametrize("dimension", [1, 7, 64])
def test_rotation_is_orthogonal(dimension):
    rotation = rotate_vectors(np.eye(dimension))
    assert np.allclose(rotation @ rotation.T, np.eye(dimension))


@pytest.mark.parametrize(
    ("dimension", "threshold", "block_size", "cell_size"),
    [(64, 0.95, 8, 4096), (64, 0.95, 8, 12), (11, 0.9, 2, 6)],
)
def test_links_match_brute_force(spark, dimension, threshold, block_size, cell_size):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, dimension))[
        np.maximum(rng.integers(-20, 40, 500), 0)
    ]
    vectors = centres + rng.normal(size=centres.shape) * rng.uniform(0, 0.4, (500, 1))
    vectors = np.vstack(
        [vectors * rng.uniform(0.1, 9, (500, 1)), vectors[:30], vectors[:30]]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = corpus.least_connected(range(560), np.argwhere(adjacency).tolist())
    options = {"threshold": threshold, "block_size": block_size, "cell_size": cell_size}
    assert outcome(spark, enumerate(vectors.tolist()), **options) == {
        i: (adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in components
    }


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(21, [1e-300, 1e-300]), (None, [1.0, 1.0])]
    singletons = {vec_id: (0, vec_id, True) for vec_id in [*range(12), 22]}
    assert outcome(spark, rows) == singletons | {20: (1, 20, True), 21: (1, 20, False)}


def test_links_at_cosine_threshold_despite_conflicting_column_names(spark):
    rows = [(1, [3.0, 4.0]), (2, [8.0, 0.0]), (3, [-3.0, -4.000001]), (4, [-8.0, 0.0])]
    conflicting = dict.fromkeys(
        "id digest copies cells n_links kept label".split(), F.lit("extra")
    )
    result_df = find_near_duplicate_vectors(
        corpus.table(spark, rows, SCHEMA).withColumns(conflicting), 0.6
    )
    assert corpus.collect_by_id(result_df, "component_id", key="vec_id") == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_empty_input_returns_no_rows(spark):
    assert outcome(spark, []) == {}
