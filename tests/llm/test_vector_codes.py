"""Test product quantization against a brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.llm import jobs, vector_codes
from furlong.llm.cell_search import CellSearch, cell_width
from tests.llm import corpus

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest(points: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.square(points[:, None] - codebook).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_product_quantization(
    vectors: np.ndarray, n_subspaces: int, n_centroids: int, n_iter: int
) -> tuple:
    """Return the codebooks, codes and quantization errors for vectors sorted by id."""
    results = []
    for points in np.split(
        np.floor(vectors.astype(float) * 1024).astype(int), n_subspaces, axis=1
    ):
        codebook = points[:n_centroids].copy()
        for _ in range(n_iter):
            assignments, _ = nearest(points, codebook)
            for cluster in set(assignments):
                codebook[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        results.append((codebook, *nearest(points, codebook)))
    codebooks, codes, errors = map(np.array, zip(*results, strict=True))
    return (
        codebooks,
        [bytes(code.tolist()) for code in codes.T],
        errors.sum(axis=0).tolist(),
    )


@pytest.mark.parametrize(("width", "capacity"), [(1, 64), (3, 1), (7, 5), (1_000, 64)])
def test_cell_search_matches_brute_force_for_any_grid(width, capacity):
    points, codebook = np.split(
        np.random.default_rng(width).integers(-9, 9, (640, 3)), [600]
    )
    search = CellSearch(codebook, width, capacity)
    for _ in range(2):
        assert np.array_equal(search.nearest(points), nearest(points, codebook))


def test_cell_search_prunes_and_caches_candidates(monkeypatch):
    points, codebook = np.split(
        np.random.default_rng(1).integers(-500, 500, (50_064, 2)), [50_000]
    )
    search = CellSearch(codebook, cell_width(codebook))
    candidate_counts = []
    original_undominated = CellSearch._undominated

    def spy_undominated(self, cells):
        candidate_counts.extend(original_undominated(self, cells).sum(axis=1))
        return original_undominated(self, cells)

    monkeypatch.setattr(CellSearch, "_undominated", spy_undominated)
    assert np.array_equal(search.nearest(points), nearest(points, codebook))
    assert len(candidate_counts) < len(points) / 5 and np.mean(candidate_counts) < 3


def test_compressed_vectors_match_lloyds_algorithm_for_valid_rows(
    spark, small_batches, store
):
    vectors = np.random.default_rng(2).normal(0, 0.1, (700, 8)).astype(np.float32)
    vectors[100:400:3] = vectors[7]
    ids = range(-50, 650)
    labels = [None, 1, 2, 1] * 175
    invalid_vectors = [None, [], [0.5] * 7]
    invalid_vectors += [
        [value] + [0.5] * 7 for value in (None, math.nan, -math.inf, 1e30)
    ]
    rows = list(zip(ids, vectors.tolist(), labels, strict=True))
    rows += [(-60 - i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    conflicting_columns = dict.fromkeys(
        ["code", "error", "group", "length", "count"], F.lit("extra")
    )
    store.write(
        "embeddings",
        corpus.table(spark, rows, EMBEDDING_SCHEMA).withColumns(conflicting_columns),
    )

    codebooks, codes, errors = reference_product_quantization(vectors, 4, 256, 4)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors, strict=True):
        error_by_label[label] += error
    actual_df = jobs.compressed_vectors(spark, store.path)
    assert sorted(actual_df.collect()) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(ids, codes, errors, labels, strict=True)
    ]


def test_small_input_round_trips_with_duplicate_or_null_ids_and_uneven_subspaces(spark):
    vectors = [
        [0.25, -0.5, 0.1, 0.0, 3.0],
        [0.0] * 5,
        [0.0] * 5,
        [-1.0, 2.0, 0.3, 0.7, 0.9],
    ]
    df = corpus.table(spark, zip([4, 4, 4, None], vectors, [1] * 4), EMBEDDING_SCHEMA)
    codebooks = vector_codes.fit_codebooks(df, parts=2)
    assert codebooks.entries.shape == (2, 4, 3)
    decoded_df = vector_codes.decode_vectors(
        vector_codes.encode_vectors(df, codebooks), codebooks
    )
    assert sorted((row.code.hex(), row.error) for row in decoded_df.collect()) == [
        (code, 0) for code in ("0000", "0000", "0202", "0303")
    ]
    assert all(
        row.decoded == pytest.approx(row.embedding, abs=1e-3)
        for row in decoded_df.collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [], 1)]])
def test_returns_no_codes_without_valid_rows(spark, store, rows):
    store.write("embeddings", corpus.table(spark, rows, EMBEDDING_SCHEMA))
    assert jobs.compressed_vectors(spark, store.path).collect() == []
