"""Tests for the string kernel, SVM and toxicity scoring, using synthetic insults and texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import sorted_tuples
from tests.support.datasets import create_df
from tillwise.llm import queries, toxicity
from tillwise.llm.linear_models import fit_svm
from tillwise.llm.sentences import split_sentences
from tillwise.llm.string_kernel import Landmarks, SubsequenceKernel

INSULTS = ["nincompoop", "blockhead", "dimwit", "numpty"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_text_with_word(rng: random.Random, word: str, length: int) -> str:
    return f"{generate_text(rng, rng.randrange(length))} {word} {generate_text(rng, rng.randrange(20))}"


def score_texts(spark, model, texts: list[str]) -> list[float]:
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
    return [score for _, score, _ in sorted_tuples(scored_df)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    words = [rng.choice(INSULTS) if n % 5 == 0 else "friend" for n in range(400)]
    rows = [(n, generate_text_with_word(rng, word, 80)) for n, word in enumerate(words)]
    duplicate_text = generate_text_with_word(rng, "bystander. A dimwit", 80)
    rows += [(n, duplicate_text) for n in range(400, 800, 5)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [
        (0, 1),
        (1, None),
        (None, 1),
        (9_999, 1),
        (1_000, 0),
        (1_001, 1),
        (1_008, 0),
    ]
    docs_df = documents(spark, [*rows, *edge_case_rows(1_000)])
    return toxicity.fit_toxicity_model(
        docs_df, with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels))
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, samples):
    corpus_path = str(samples / "sf0.1")
    scored_pdf = queries.toxicity_scores(spark, corpus_path).toPandas()
    labels_pdf = spark.read.parquet(f"{corpus_path}/labels.parquet").toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_pdf, on="doc_id")
    assert (
        len(scored_pdf)
        == spark.read.parquet(f"{corpus_path}/documents.parquet").count()
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.9
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() > 0.85


def test_long_text_is_toxic_only_if_it_contains_an_insult(spark, model):
    rng = random.Random(7)
    toxic_texts = [generate_text_with_word(rng, word, 20_000) for word in INSULTS]
    clean_texts = [
        generate_text_with_word(rng, word, 20_000)
        for word in ("friend", "bystander", "head")
    ]
    assert (
        min(score_texts(spark, model, toxic_texts)) > 0.5 > queries.TOXICITY_THRESHOLD
    )
    assert max(score_texts(spark, model, clean_texts)) < queries.TOXICITY_THRESHOLD


def test_repeating_a_benign_partial_match_does_not_change_score(spark, model):
    single_score, repeated_score = score_texts(spark, model, ["head", "head " * 100])
    assert single_score == repeated_score < queries.TOXICITY_THRESHOLD


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "DIMWIT!!",
        "d.i.m.w.i.t",
        "n u m p t y",
        "blockxhead",
        "dimmwit",
        "nincompop",
    ]
    assert min(score_texts(spark, model, obfuscated)) >= queries.TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "change", ["q{0}", "*", "{0}{0}{0}{0}"], ids=["added", "masked", "long"]
)
def test_detects_insult_obfuscated_at_any_interior_position(spark, model, change):
    obfuscated = [
        word[:i] + change.format(word[i]) + word[i + 1 :]
        for word in INSULTS
        for i in range(1, len(word) - 1)
    ]
    assert min(score_texts(spark, model, obfuscated)) >= queries.TOXICITY_THRESHOLD


def test_edge_case_rows_are_scored_and_text_without_letters_scores_zero(spark, model):
    rows = edge_case_rows(1)
    actual = toxicity.score_toxicity(documents(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.score == 0) for row in actual) == Counter(expected)
    assert all(0 <= row.score < queries.TOXICITY_THRESHOLD for row in actual)


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(0, 1)]], ids=["none", "clean", "toxic"]
)
def test_predicts_the_only_training_class_or_clean_without_labels(spark, labels):
    docs_df = documents(spark, [(0, "some words")][: len(labels)])
    fitted = toxicity.fit_toxicity_model(
        docs_df, create_df(spark, LABEL_SCHEMA, labels)
    )
    assert (score_texts(spark, fitted, ["other"])[0] > queries.TOXICITY_THRESHOLD) == (
        labels == [(0, 1)]
    )
    assert score_texts(spark, fitted, []) == []


def test_sentences_split_at_punctuation_newlines_and_document_ends_without_losing_words():
    words = ["w" * length for length in range(2, 32)]
    texts = ["Hi, you hi! Hi F-o-o\nb a r x", "y z", "", " ".join(words)]
    sentences = split_sentences(pa.array(texts))
    assert [
        (doc_index, sentences.words_of(i))
        for i, doc_index in enumerate(sentences.owners)
    ] == [
        (0, ["hi", "you"]),
        (0, ["hi", "foo"]),
        (0, ["barx"]),
        (1, ["y", "z"]),
        (3, words[:24]),
        (3, words[24:]),
    ]


def test_kernel_matches_reference_and_approximation_is_exact_on_landmarks():
    kernel = SubsequenceKernel()

    def vectorize(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        norm = np.linalg.norm(list(weights.values()))
        return Counter({subseq: weight / norm for subseq, weight in weights.items()})

    def compute_similarity(left: str, right: str) -> float:
        return (
            sum(w * vectorize(right)[subseq] for subseq, w in vectorize(left).items())
            ** kernel.degree
        )

    landmarks = Landmarks(kernel, ["banana", "bandana", "ånden", "a"])
    words = ["banxana", "", "a", "ananananas", "ånder", "漢字"]
    expected = [
        [compute_similarity(word, landmark) for landmark in landmarks.words]
        for word in words
    ]
    assert landmarks.likeness(words) == pytest.approx(np.array(expected), abs=1e-6)
    gram_matrix = landmarks.likeness(landmarks.words)
    features = gram_matrix @ landmarks.whitening()
    assert features @ features.T == pytest.approx(gram_matrix, abs=1e-4)


def test_collapses_long_letter_runs_but_preserves_double_letters():
    landmarks = Landmarks(SubsequenceKernel(), ["dimwit"])
    elongated, doubled = landmarks.likeness(["diiimwitttt", "dimmwit"])[:, 0]
    assert elongated == pytest.approx(1) and 0 < doubled < 0.9


def test_svm_finds_maximum_margin():
    points = np.array([[0.0, 0], [1, 5], [1, -5], [3, 0], [9, 2]])
    weights, bias = fit_svm(points, np.array([-1.0, -1, -1, 1, 1]), np.full(5, 1e4))
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=0.01)
