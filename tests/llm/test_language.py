"""Tests for language identification using three synthetic languages."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from furlong.llm import crf, language
from furlong.llm.texts import Texts
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = random.Random(13)
    labels = ["north"] * 150 + ["south"] * 20 + ["east"] * 10
    rows = [(corpus.generate_text(rng, 80, lang), lang) for lang in labels]
    rows += [(None, "west"), ("123", "west"), (corpus.generate_text(rng, 80), None)]
    return language.fit_language_model(
        corpus.table(spark, rows, "text string, lang string"), 90
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, small_batches, model):
    rng = random.Random(14)
    labels = dict(enumerate(list(corpus.SYLLABLES) * 30))
    texts = {
        n: corpus.generate_text(rng, rng.choice([4, 30, 3000]), lang)
        for n, lang in labels.items()
    }
    texts |= {doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in range(9)}
    result_df = language.identify_languages(corpus.documents(spark, texts), model)
    assert model.languages == ["east", "north", "south"]
    assert corpus.collect_by_id(result_df, "lang_pred") == labels
    assert all(
        0.7 < score <= 1 for score in corpus.collect_by_id(result_df, "score").values()
    )


def test_locates_mid_line_language_switch_and_scores_full_text(spark, model):
    rng = random.Random(15)
    segments = [
        (lang, corpus.generate_text(rng, n, lang))
        for lang, n in [("east", 300), ("south", 700)]
    ]
    text = " ".join(segment for _, segment in segments)
    row = language.identify_languages(corpus.documents(spark, {1: text}), model).first()
    assert [(lang, text[start:end]) for lang, start, end in row.lang_spans] == segments
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.7, abs=0.02))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = dict(enumerate([None, "", " \n", "12 ... €", "\u0301 ²", "1漢1", "x"]))
    result_df = language.identify_languages(corpus.documents(spark, texts), model)
    results = corpus.collect_by_id(result_df, "lang_pred", "score")
    assert {
        doc_id for doc_id, result in results.items() if result == ("und", 0)
    } == set(range(5))
    assert {results[5][0], results[6][0]} <= set(model.languages)


def test_filter_keeps_texts_with_allowed_majority_language(spark, model):
    rng = random.Random(16)
    north, south, east = (
        corpus.generate_text(rng, 50, lang) for lang in corpus.SYLLABLES
    )
    docs = corpus.documents(
        spark, {1: north, 2: south, 3: f"{north} {south} {east}", 4: "42"}
    )

    def get_retained_ids(*args, **kwargs) -> set:
        return set(
            corpus.collect_by_id(
                language.filter_by_language(docs, *args, **kwargs), "text"
            )
        )

    assert get_retained_ids(model) == {1, 2}
    assert get_retained_ids(model, languages=["south"]) == {2}
    assert get_retained_ids(language.LanguageModel([], [])) == {1, 2, 3}


def test_training_does_not_truncate_long_texts(spark):
    rng = random.Random(17)
    rows = [
        (
            corpus.generate_text(rng, 900)
            + " "
            + corpus.generate_text(rng, 90, "east"),
            "far",
        )
    ]
    rows += [(corpus.generate_text(rng, 3_000, "south"), "near")]
    training_df = corpus.table(spark, rows, "text string, lang string")
    model = language.fit_language_model(training_df, language_chars=10)
    predictions = model.predict(pa.array([corpus.generate_text(rng, 5, "east")]))
    assert (
        predictions["lang_pred"].to_pylist() == ["far"]
        and predictions["score"][0] > 0.95
    )


def test_score_is_mean_marginal_probability_over_all_paths(model):
    words = "kar mio ne сть vik zzz".split()
    # A single-word sequence's probabilities depend only on its emission and start transition scores.
    sequences = crf.Sequences(np.arange(6), 6, np.arange(7))
    features = model._features(Texts.of(pa.array([f" {word} " for word in words])))
    transitions = model.crf.transitions.astype(float)
    emissions = (
        np.log(model.crf.probabilities(features, sequences)) - transitions[-1][:, None]
    )
    label_weights = np.zeros(3)
    for path in product(range(3), repeat=6):
        weight = np.exp(
            (emissions[path, range(6)] + transitions[(3, *path[:-1]), path]).sum()
        )
        label_weights += weight * np.bincount(path, minlength=3)
    predictions = model.predict(pa.array([" ".join(words)]))
    assert predictions["lang_pred"].to_pylist() == [
        model.languages[label_weights.argmax()]
    ]
    assert predictions["score"][0] == pytest.approx(
        label_weights.max() / label_weights.sum(), abs=1e-4
    )


def test_ties_are_broken_by_language_sort_order(model, monkeypatch):
    monkeypatch.setattr(
        model.crf, "probabilities", lambda *_: np.array([[0], [0.5], [0.5]])
    )
    assert model.predict(pa.array(["word"]))["lang_pred"].to_pylist() == ["north"]
