"""Word-level language identification with support for code-switching.

A conditional random field (CRF) labels words using affix, byte n-gram and per-language lexicon
features. Forward-backward gives per-word probabilities, which are averaged to get each language's
share of a document. Prediction uses only the text and requires no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays, frames
from furlong.llm.crf import Crf, Feature, Sequences
from furlong.llm.sampling import sample_per_class, limit_by_chars
from furlong.llm.texts import Spans, Texts

UNDETERMINED = "und"
MAX_DOCUMENTS = 1600
LANGUAGE_CHARS = 400_000
MIN_SCORE = 0.5

LEXICON_SIZE = 500
AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = (2, 3)

# Each training sequence concatenates _RUNS runs of about _RUN_WORDS words. A run keeps the previous
# run's language with probability _STAY; otherwise it may be in any language.
_RUNS, _RUN_WORDS, _STAY = 4, 8, 0.7


class _Words(NamedTuple):
    """A batch's words that contain letters. ``numbers`` holds their indices into ``distinct``."""

    spans: Spans
    numbers: np.ndarray
    distinct: Texts


def _words(texts: Texts) -> _Words:
    """Extract words, normalised to their lowercase letters and padded with a space on each side."""
    spans = texts.words()
    raw_words, raw_ids = texts.cut(spans.starts, spans.ends).distinct()
    normalised = pc.utf8_lower(raw_words.cast(pa.string()))
    has_letters = pc.utf8_is_alpha(normalised)
    needs_strip = pc.invert(has_letters)
    stripped = pc.replace_substring_regex(
        normalised.filter(needs_strip), r"[^\pL\pM]+", ""
    )
    normalised = pc.replace_with_mask(normalised, needs_strip, stripped)
    has_letters = pc.replace_with_mask(
        has_letters, needs_strip, pc.match_substring_regex(stripped, r"\pL")
    )
    distinct, word_ids = Texts.of(
        pc.binary_join_element_wise("", normalised, "", " ")
    ).distinct()
    valid_idx = np.flatnonzero(arrays.numbers(has_letters)[raw_ids])
    spans = Spans(
        spans.starts[valid_idx],
        spans.ends[valid_idx],
        np.searchsorted(valid_idx, spans.offsets),
    )
    return _Words(spans, word_ids[raw_ids[valid_idx]], Texts.of(distinct))


def _fingerprints(words: Texts) -> np.ndarray:
    return words.hashes(words.offsets[:-1], words.offsets[1:])


def _simulate_code_switching(
    offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reorder words from monolingual texts into synthetic code-switched sequences.

    Returns the word permutation and the sequence offsets.
    """
    rng = np.random.default_rng(0)
    is_boundary = np.append(rng.random(len(labels)) < 1 / _RUN_WORDS, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts, lengths = bounds[:-1], np.diff(bounds)
    run_order = np.lexsort((rng.random(len(starts)), labels[starts]))
    switch_idx = np.flatnonzero(rng.random(len(run_order)) > _STAY)
    run_order[switch_idx] = rng.permutation(run_order[switch_idx])
    seq_offsets = np.unique(
        np.append(arrays.lengths_to_offsets(lengths[run_order])[::_RUNS], len(labels))
    )
    return arrays.ranges(starts[run_order], lengths[run_order]), seq_offsets


class LanguageModel:
    """Language identifier fitted on labelled texts. Texts without letters are ignored."""

    def __init__(self, texts: Sequence[str], languages: Sequence[str]) -> None:
        words = _words(Texts.of(pa.array(texts, pa.string())))
        counts = np.diff(words.spans.offsets)
        text_languages = [
            language for language, count in zip(languages, counts, strict=True) if count
        ]
        self.languages = sorted(set(text_languages))
        if not text_languages:
            return
        labels = np.repeat(
            pd.Index(self.languages).get_indexer(text_languages), counts[counts > 0]
        )
        self._learn_lexicons(words, labels)
        order, seq_offsets = _simulate_code_switching(words.spans.offsets, labels)
        sequences = Sequences(
            words.numbers[order], len(words.distinct.offsets) - 1, seq_offsets
        )
        features = self._features(words.distinct)
        self.crf = Crf(features, sequences, labels[order], len(self.languages), 3.0, 40)

    def _learn_lexicons(self, words: _Words, labels: np.ndarray) -> None:
        """Build each language's lexicon from its most frequent words, with a minimum count of 3."""
        entries = []
        for label in range(len(self.languages)):
            counts = np.bincount(words.numbers[labels == label])
            top_word_ids = np.argsort(-counts, kind="stable")[:LEXICON_SIZE]
            entries += [
                (word_id, label) for word_id in top_word_ids if counts[word_id] >= 3
            ]
        word_ids, self._lexicons = np.array(sorted(entries), np.int64).reshape(-1, 2).T
        word_ids, counts = np.unique(word_ids, return_counts=True)
        self._listed = pd.Index(_fingerprints(words.distinct)[word_ids])
        self._lexicon_offsets = arrays.lengths_to_offsets(counts)

    def _features(self, words: Texts) -> list[Feature]:
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        lengths = np.diff(words.offsets)
        byte_windows = words.eight_bytes().astype(np.int64)
        features = []
        for size in AFFIX_BYTES:
            affix_lengths = np.minimum(size + 1, lengths)
            mask = (1 << 8 * affix_lengths) - 1
            features += [
                Feature(byte_windows[starts] & mask),
                Feature(byte_windows[ends - affix_lengths] & mask),
            ]
        for size in NGRAM_BYTES:
            counts = np.maximum(lengths - size + 1, 0)
            ngrams = byte_windows[arrays.ranges(starts, counts)] & (1 << 8 * size) - 1
            features.append(Feature(ngrams, arrays.lengths_to_offsets(counts)))
        entry_idx = self._listed.get_indexer(_fingerprints(words))
        counts = np.append(np.diff(self._lexicon_offsets), 0)[entry_idx]
        lexicons = self._lexicons[
            arrays.ranges(self._lexicon_offsets[entry_idx], counts)
        ]
        return [
            *features,
            Feature(entry_idx),
            Feature(lexicons, arrays.lengths_to_offsets(counts)),
        ]

    def predict(self, column: pa.Array) -> frames.Columns:
        """Compute the columns added by ``identify_languages`` for a batch of texts."""
        texts = Texts.of(column)
        spans, word_ids, distinct = _words(texts)
        n_words = np.diff(spans.offsets)
        label_names = pa.array([*self.languages, UNDETERMINED])
        if self.languages and len(word_ids):
            line_offsets = texts.line_offsets(spans.starts)
            sequences = Sequences(word_ids, len(distinct.offsets) - 1, line_offsets)
            probs = self.crf.probabilities(self._features(distinct), sequences)
        else:
            probs = np.zeros((1, len(word_ids)))
        prob_sums = np.array(
            [
                arrays.segment_sums(row.astype(np.float64), spans.offsets)
                for row in probs
            ]
        )

        labels = probs.argmax(axis=0)
        is_boundary = np.append(arrays.changes(labels), True)
        is_boundary[spans.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        first_idx, last_idx = bounds[:-1], bounds[1:] - 1
        runs = texts.in_code_points(
            Spans(
                spans.starts[first_idx],
                spans.ends[last_idx],
                np.searchsorted(first_idx, spans.offsets),
            )
        )
        run_languages = label_names.take(labels[first_idx])
        lang_spans = arrays.to_struct_array(
            lang=run_languages, start=runs.starts, end=runs.ends
        )
        return {
            "lang_pred": label_names.take(
                np.where(n_words, prob_sums.argmax(axis=0), len(self.languages))
            ),
            "score": np.clip(prob_sums.max(axis=0) / np.maximum(n_words, 1), 0, 1),
            "n_words": n_words,
            "lang_spans": arrays.to_list_array(lang_spans, runs.offsets),
        }


def fit_language_model(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    language_chars: int = LANGUAGE_CHARS,
) -> LanguageModel:
    """Fit a model on documents that have a non-null ``lang`` and letters in their ``text``.

    Trains on the full text of up to ``max_documents`` documents, split evenly across languages.
    Sampling stops for a language once it reaches ``language_chars``. The sample is deterministic.
    """
    labelled_docs = docs.select(
        frames.text(), F.col("lang").cast("string").alias("lang")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = limit_by_chars(
        sample_per_class(labelled_docs, "lang", max_documents), language_chars, "lang"
    )
    rows = sorted(sample.select("text", "lang").collect())
    return LanguageModel([row.text for row in rows], [row.lang for row in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the columns ``lang_pred``, ``score``, ``n_words`` and ``lang_spans``.

    ``score`` is the predicted language's share of the ``n_words`` words that contain letters. Each
    span is a run of one ``lang``, with ``start`` and ``end`` in code points. Ties go to the
    language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages.
    """
    return frames.with_fields(
        docs,
        model.predict,
        [frames.text()],
        "lang_pred string, score double, n_words long,"
        " lang_spans array<struct<lang: string, start: int, end: int>>",
        frames.batch_bytes(docs.sparkSession) // 4,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``.

    If ``languages`` is given, the prediction must be one of them. Texts without letters are always
    dropped. If the model has no languages, all other documents are kept.
    """
    wrapped_docs = docs.select(F.struct("*").alias("row"), "text")
    condition = F.col("n_words") > 0
    if model.languages:
        allowed_languages = model.languages if languages is None else list(languages)
        condition &= (F.col("score") >= min_score) & F.col("lang_pred").isin(
            allowed_languages
        )
    return identify_languages(wrapped_docs, model).where(condition).select("row.*")
