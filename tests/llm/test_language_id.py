"""Test language identification on synthetic languages and the sample corpus's 25% holdout set."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import SYLLABLES, documents, edge_case_rows, generate_text
from tests.support.compare import texts, tuples
from tillwise.llm import language_id, queries
from tillwise.llm.linear_models import Ftrl, fit_temperature, softmax


def generate_labelled_rows(num_rows: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 3, 1], k=num_rows)
    return [
        (n, generate_text(rng, rng.randint(3, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark,
        [
            *generate_labelled_rows(600, seed=1),
            (None, None, "north"),
            (0, "123", "digits"),
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return language_id.fit_language_model(training, max_examples=150)


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample):
    labelled_df = spark.read.parquet(f"{sample}/documents.parquet")
    predictions = (
        queries.document_languages(spark, sample).join(labelled_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang == held_out.lang_pred).mean()
    assert (
        len(predictions) == labelled_df.count()
        and 0.2 < predictions.held_out.mean() < 0.3
    )
    assert accuracy > 0.98 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.05
    )


def test_classifies_unseen_texts_including_minority_language(spark, model):
    rows = generate_labelled_rows(300, seed=2)
    predictions = language_id.predict_languages(documents(spark, rows), model)
    assert model.languages == sorted(SYLLABLES)
    assert sorted(tuples(predictions.drop("score"))) == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = language_id.fit_language_model(
        training.repartition(3), max_examples=150
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    rows = edge_case_rows(1)
    predictions = language_id.predict_languages(documents(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == Counter(expected)
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und")
        for _, lang, score in predictions
    )


def test_filter_drops_non_alphabetic_and_unknown_language_texts(spark, model):
    docs = documents(
        spark,
        [
            *generate_labelled_rows(2, seed=3),
            (7, "42"),
            (8, None),
            (9, "漢字" * 50 + "かな"),
        ],
    )
    filtered_df = language_id.filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes and texts(
        filtered_df.select("doc_id")
    ) == ["0", "1"]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "unlabelled")], ["1 und 0"]),
        ([(1, "alone", "only")], ["1 only 1"]),
    ],
)
def test_handles_empty_unlabelled_and_single_class_training_data(spark, rows, expected):
    docs = documents(spark, rows)
    predictions = language_id.predict_languages(
        docs, language_id.fit_language_model(docs)
    )
    assert texts(predictions) == expected


def test_chunked_ngram_counts_match_unchunked_counts(monkeypatch):
    text = generate_text(random.Random(4), 300).encode()
    ngrams = language_id.Ngrams()
    unchunked = ngrams.count(text)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 97)
    assert np.array_equal(ngrams.count(text), unchunked)
    assert unchunked[1].sum() == 3 * (len(text.decode()) + 2) - 3


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=400)
    features = [
        (np.array([label, rng.integers(2, 200)]), np.ones(2, np.float32))
        for label in labels
    ]
    weights = Ftrl(l1=2.0).fit(features, labels, (200, 2))
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2:].any()
    assert Ftrl(l1=0.0).fit(features, labels, (200, 2))[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(3_000, 3)) * 2
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
