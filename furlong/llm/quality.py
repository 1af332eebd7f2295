"""Text quality grading with cumulative link ordinal regression.

A linear model over hashed features computes each text's ``score``. Ordered thresholds divide the
score range into grades: the probability of a grade above the ``k``-th is the logistic function of
the score minus the ``k``-th threshold. Scoring does not require a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays, frames
from furlong.llm.optimise import minimise
from furlong.llm.sampling import sample_per_class
from furlong.llm.texts import Texts
from furlong.session import Scratch, create_local_df

HASH_BITS = 20
MAX_DOCUMENTS = 9_000
MAX_FEATURES = 3_000_000
PENALTY = 1.0

# Non-ASCII bytes are treated as letters.
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LEVELS = np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])


def hashed_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash slots of each text's features, and the per-text offsets.

    Features are the ASCII-lowercased words and symbol runs, plus threshold indicators for the text
    length and the fractions of uppercase letters, symbols and repeated word bigrams.
    """
    lowered = texts.lowered()
    in_word = _IS_WORD_BYTE.take(texts.data)
    words = texts.runs(in_word)
    symbols = texts.runs(~(in_word | texts.is_space()))
    hashes = [lowered.hashes(starts, ends) for starts, ends, _ in (words, symbols)]
    token_rows = [
        arrays.parent_indices(words.offsets),
        arrays.parent_indices(symbols.offsets),
    ]

    n_bytes = np.diff(texts.offsets)
    n_bigrams = np.maximum(np.diff(words.offsets) - 1, 0)
    bigrams = arrays.rolling_hashes(hashes[0], 2)[
        arrays.ranges(words.offsets[:-1], n_bigrams)
    ]
    n_distinct = np.diff(
        arrays.distinct_per_list(bigrams, arrays.lengths_to_offsets(n_bigrams))[1]
    )
    uppercase_offsets = np.searchsorted(
        np.flatnonzero(lowered.data != texts.data), texts.offsets
    )
    metrics = np.column_stack(
        [
            np.log2(n_bytes + 1) / 20,
            np.diff(uppercase_offsets) / np.maximum(n_bytes, 1),
            arrays.segment_sums(symbols.ends - symbols.starts, symbols.offsets)
            / np.maximum(n_bytes, 1),
            (n_bigrams - n_distinct) / np.maximum(n_bigrams, 1),
        ]
    )
    metric_rows, metric_idx, level_idx = np.nonzero(metrics[:, :, None] >= _LEVELS)
    hashes.append(arrays.mix64(metric_idx * len(_LEVELS) + level_idx))

    slots = (np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64)
    entries = np.sort(np.concatenate([*token_rows, metric_rows]) << HASH_BITS | slots)
    entries = entries[arrays.changes(entries)]
    offsets = np.searchsorted(entries, np.arange(len(texts.offsets)) << HASH_BITS)
    return entries & (2**HASH_BITS - 1), offsets


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class QualityModel(NamedTuple):
    """Ascending ``grades``, the thresholds between adjacent grades, and one weight per slot."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the score of each text, on the same scale as the thresholds."""
        slots, offsets = hashed_features(texts)
        return arrays.segment_sums(self.weights[slots].astype(np.float64), offsets)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade, with one row per score."""
        prob_above = _logistic(
            scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf])
        )
        return (prob_above[:, :-1] - prob_above[:, 1:])[:, : len(self.grades)]


def _feature_relevance(
    feature_idx: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Estimate how well each feature separates the grades at its most informative threshold.

    Relevance is the absolute log odds ratio minus two standard errors. Scaling features by it lets
    a few discriminative words outweigh the thousands of others in a long text.
    """
    counts = np.zeros((feature_idx.max(initial=0) + 1, len(class_sizes)), np.float32)
    np.add.at(counts, (feature_idx, labels), 1)
    below = counts.cumsum(axis=1)[:, :-1]
    above = counts.sum(axis=1, keepdims=True) - below
    total_below = class_sizes.cumsum()[:-1].astype(np.float32)
    total_above = np.float32(class_sizes.sum()) - total_below
    cells = np.stack([below, total_above - above, above, total_below - below]) + 0.5
    log_odds_ratio = np.abs(np.log(cells[0] * cells[1] / (cells[2] * cells[3])))
    return (log_odds_ratio - 2 * np.sqrt((1 / cells).sum(axis=0))).max(
        axis=1, initial=0.02
    )


def fit_ordinal(
    slots: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> QualityModel:
    """Fit an ordinal model to graded feature sets, with sample weights and an L2 ``penalty``."""
    classes, labels, class_sizes = np.unique(
        grades, return_inverse=True, return_counts=True
    )
    weights = np.zeros(2**HASH_BITS, np.float32)
    if len(classes) < 2:
        return QualityModel(classes, np.empty(0), weights)
    is_used = np.bincount(slots, minlength=len(weights)) > 0
    feature_idx = (np.cumsum(is_used) - 1)[slots]
    row_idx = arrays.parent_indices(offsets)
    relevance = _feature_relevance(feature_idx, labels[row_idx], class_sizes)[
        : is_used.sum()
    ].astype(np.float64)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients and thresholds. Softplus steps keep the thresholds ordered."""
        raw_coefs, first_threshold, steps = np.split(
            params, [len(relevance), len(relevance) + 1]
        )
        return raw_coefs * relevance, np.cumsum(
            [*first_threshold, *np.logaddexp(0, steps)]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, thresholds = unpack_params(params)
        scores = arrays.segment_sums(coefs[feature_idx], offsets)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        lower = _logistic(bounds[labels] - scores)
        upper = _logistic(bounds[labels + 1] - scores)
        prob = np.maximum(upper - lower, 1e-300)
        grad_lower, grad_upper = (
            sample_weights * cdf * (1 - cdf) / prob for cdf in (lower, upper)
        )
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] - np.bincount(labels, grad_upper)[:-1]
        )
        grad_steps = grad_thresholds[::-1].cumsum()[::-1] * [
            1,
            *_logistic(params[len(relevance) + 1 :]),
        ]
        grad_coefs = np.bincount(
            feature_idx, (grad_upper - grad_lower)[row_idx], len(relevance)
        )
        raw_coefs = params[: len(relevance)]
        loss = penalty / 2 * (raw_coefs @ raw_coefs) - sample_weights @ np.log(prob)
        return loss, np.concatenate(
            [grad_coefs * relevance + penalty * raw_coefs, grad_steps]
        )

    initial_params = np.zeros(len(relevance) + len(classes) - 1)
    weights[is_used], thresholds = unpack_params(
        minimise(objective, initial_params, 100)
    )
    return QualityModel(classes, thresholds, weights)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_features: int = MAX_FEATURES,
    penalty: float = PENALTY,
) -> QualityModel:
    """Fit a model to the documents with a numeric ``grade`` in ``ratings``, joined on ``doc_id``.

    Training uses the full texts of a stratified sample of at most ``max_documents``, split equally
    across grades. The sample is capped at ``max_features`` features in total, filled round-robin by
    grade, and reweighted to match the original grade distribution. Null and unmatched ratings are
    ignored. If a document has several ratings, the lowest is used.
    """
    grades = (
        frames.named(ratings, F.col("grade").cast("double").alias("grade"))
        .where(F.abs("grade") < np.inf)
        .join(frames.named(docs), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )

    def extract_features(column: pa.Array) -> frames.Columns:
        return {"slots": arrays.to_list_array(*hashed_features(Texts.of(column)))}

    with Scratch(docs.sparkSession) as scratch:
        sampled_grades = F.broadcast(
            sample_per_class(scratch.table(grades), "grade", max_documents)
        )
        texts = frames.named(frames.deduplicate_by_id(docs), frames.text()).join(
            sampled_grades, "doc_id"
        )
        sample = frames.with_fields(
            texts, extract_features, ["text"], "slots array<int>"
        ).drop("text")
        sample = scratch.table(sample.withColumn("n_slots", F.size("slots")))
        sizes = (
            sample.select("doc_id", "grade", "draw", "n_slots")
            .toPandas()
            .sort_values("draw")
        )
        sizes = sizes.assign(turn=sizes.groupby("grade").cumcount()).sort_values(
            ["turn", "draw"]
        )
        ids = sizes["doc_id"][sizes["n_slots"].cumsum() <= max_features].tolist()
        train_ids = create_local_df(
            docs.sparkSession, zip(ids), sample.select("doc_id").schema
        )
        rows = (
            sample.join(F.broadcast(train_ids), "doc_id", "left_semi")
            .toArrow()
            .sort_by("draw")
        )
    slots, offsets = arrays.flat(rows["slots"].combine_chunks())
    train_grades = rows["grade"].to_numpy()
    _, labels, sample_counts = np.unique(
        train_grades, return_inverse=True, return_counts=True
    )
    sample_weights = rows["class_size"].to_numpy() / sample_counts[labels]
    sample_weights *= len(sample_weights) / max(sample_weights.sum(), 1)
    return fit_ordinal(slots.to_numpy(), offsets, train_grades, sample_weights, penalty)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add the ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``tail_probability`` is the probability of ``min_grade`` or higher. A document is kept if it is
    at least ``min_probability``. Null and empty texts have no features, score 0 and are never kept.
    A model trained on a single grade always predicts that grade. A model trained on no grades
    predicts nulls and keeps every non-empty text.
    """

    def grade_batch(column: pa.Array) -> frames.Columns:
        texts = Texts.of(column)
        scores = model.scores(texts)
        probs = model.probabilities(scores)
        tail_probs = np.minimum(probs[:, model.grades >= min_grade].sum(axis=1), 1)
        is_unknown = np.full(len(scores), not len(model.grades))
        return {
            "score": scores,
            "expected_grade": pa.array(probs @ model.grades, mask=is_unknown),
            "tail_probability": pa.array(tail_probs, mask=is_unknown),
            "kept": (is_unknown | (tail_probs >= min_probability))
            & (np.diff(texts.offsets) > 0),
        }

    fields = (
        "score double, expected_grade double, tail_probability double, kept boolean"
    )
    return frames.with_fields(docs, grade_batch, [frames.text()], fields)
