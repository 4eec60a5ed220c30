"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over their word pairs. It uses a
Nystroem approximation with a few hundred landmark words, so a sentence's margin is a sum over its
words, and a task evaluates each distinct word once per batch. A document's score is that of its
most toxic sentence.

Labels may be given for sentences or for whole documents. Every sentence of a clean document is
clean, and the highest-scoring sentence of a toxic document is treated as toxic. Training alternates
between selecting sentences and fitting the SVM, as in multiple-instance learning (Andrews,
Tsochantaridis and Hofmann, 2002).
"""

import math
import random
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    log,
    log1p,
    sequence,
    substring,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.llm.batches import slice_batches, list_column
from tillwise.llm.documents import sanitize_text
from tillwise.llm.linear_models import fit_svm
from tillwise.llm.sentences import Sentences, split_sentences
from tillwise.llm.simhash import hash_shingles
from tillwise.llm.string_kernel import Landmarks, SubsequenceKernel
from tillwise.llm.training import balanced_sample
from tillwise.workspace import stage

_SCORING_BATCH_BYTES = 12 << 20
_TRAINING_BATCH_BYTES = 4 << 20
_SENTENCE_BATCH_SIZE = 512
_NEAR_DUPLICATE_SHINGLE_WORDS = 3
_STEM_LENGTH = 5
_STEMS_PER_LANDMARK = 16
_MIN_STEM_ODDS = 2
_MAX_LANDMARK_LENGTH = 40

# Sample weight of a synthetic obfuscated example, relative to its source toxic sentence.
_OBFUSCATION_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM whose sentence margin is the bias plus the weighted word-to-landmark similarities."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def worst_sentences(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and margin of each document's highest-margin sentence.

        Ties go to the first sentence. Documents without words are skipped.
        """
        if not len(sentences.owners):
            return np.empty(0, np.intp), np.empty(0)
        word_scores = self.landmarks.weigh(sentences.vocabulary, self.coefficients)
        margins = (
            np.add.reduceat(word_scores[sentences.words], sentences.bounds[:-1])
            + self.bias
        )
        ranked = np.lexsort((-margins, sentences.owners))
        worst_indices = ranked[np.diff(sentences.owners, prepend=-1) != 0]
        return worst_indices, margins[worst_indices]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    num_landmarks: int = 384,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 64.0,
    num_iterations: int = 3,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    ``max_examples`` caps the number of labelled documents used, half for each class. Each iteration
    collects at most two vectors of length ``num_landmarks`` per document. Null ids and labels are
    dropped, and a document with both labels is treated as toxic. If no toxic words are found, the
    model classifies everything as clean.
    """
    sample = _sample_labelled_docs(docs, labels, max_examples, seed)
    initial_weights = _select_landmarks(sample, num_landmarks)
    basis = Landmarks(kernel, list(initial_weights))
    model = ToxicityModel(basis, np.array(list(initial_weights.values())), bias=-1.0)
    if not initial_weights:
        return model

    whitening = basis.whitening()
    features = np.empty((0, whitening.shape[1]), np.float32)
    signed_weights = np.empty(0)
    for iteration in range(num_iterations):
        similarities, new_signed_weights = _build_training_set(
            sample, model, seed + iteration
        )
        # Keep examples from earlier iterations so the highest-scoring toxic words do not dominate.
        features = np.vstack([features, similarities @ whitening])
        signed_weights = np.append(signed_weights, new_signed_weights)
        coefficients, bias = fit_svm(
            features, np.sign(signed_weights), cost * np.abs(signed_weights)
        )
        model = ToxicityModel(basis, whitening @ coefficients, bias)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and the words of the ``worst_sentence`` for each input row.

    Scores range from 0 to 1, with 0.5 on the decision boundary. The full text is scored. Text that
    is null or contains no letters gets a score of 0 and a null sentence. Duplicate rows and null
    ids are preserved, and empty input gives empty output. If sentences tie, the first is returned.
    Other columns are ignored, regardless of their names.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    schema = "doc_id long, score double, worst_sentence string"
    return texts.mapInArrow(partial(_score_batches, model), schema)


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SCORING_BATCH_BYTES):
        sentences = split_sentences(batch["text"])
        worst_indices, margins = model.worst_sentences(sentences)
        scores = np.zeros(len(batch))
        excerpts = np.full(len(batch), None)
        # Under squared hinge loss a margin estimates 2p - 1; tanh keeps that within bounds.
        # Rounding removes floating-point noise that depends on a word's position in the batch.
        scores[sentences.owners[worst_indices]] = np.round(
            (1 + np.tanh(margins)) / 2, 9
        )
        excerpts[sentences.owners[worst_indices]] = [
            " ".join(sentences.words_of(i)) for i in worst_indices
        ]
        columns = [batch["doc_id"], scores, pa.array(excerpts, pa.string())]
        yield pa.record_batch(columns, ["doc_id", "score", "worst_sentence"])


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample documents with a signed weight, ``stake``: positive if toxic, negative if clean.

    The weight is split among near-duplicates. Otherwise every word of a heavily duplicated toxic
    document would appear toxic.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = balanced_sample(
        stage(valid_labels), "toxic", col("doc_id"), size, seed
    )

    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles = (
            hash_shingles(text.as_py().encode(), _NEAR_DUPLICATE_SHINGLE_WORDS)
            for text in texts
        )
        return pa.array(
            [min(hashes, default=0) >> 1 for hashes in shingles], pa.int64()
        )

    sample = stage(
        docs.select("doc_id", sanitize_text())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(col("doc_id").cast("long").alias("doc_id"), "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("family", compute_minhash("text"))
    )
    cluster_sizes = broadcast(sample.groupBy("family", "toxic").count())
    signed_weight = (2 * col("toxic") - 1) / col("count")
    return sample.join(cluster_sizes, ["family", "toxic"]).select(
        "doc_id", "text", signed_weight.alias("stake")
    )


def _select_landmarks(sample: DataFrame, num_landmarks: int) -> dict[str, float]:
    """Return the words whose stems best predict toxicity, mapped to their initial weights.

    Stems pool the evidence across rare variants of a toxic word. A third of the landmarks are hard
    negatives: clean words with the same stems, which the SVM needs to distinguish similar words.
    """
    word_counts = sample.mapInArrow(
        _count_words, "word string, toxic double, clean double"
    )
    stemmed = _sum_class_weights(word_counts, "word").withColumn(
        "stem", explode(_extract_stems(col("word")))
    )
    predictive_stems = _select_predictive_stems(
        _sum_class_weights(stemmed, "stem"), num_landmarks * _STEMS_PER_LANDMARK
    )
    candidates = stage(
        stemmed.join(broadcast(predictive_stems), "stem")
        .groupBy("word", "toxic", "clean")
        .agg(F.max("stem_odds").alias("stem_odds"))
    )

    def select_top_words(score: Column, limit: int) -> dict[str, float]:
        ranked = (
            candidates.filter(score > 0)
            .orderBy(F.round(score, 6).desc(), "word")
            .limit(limit)
        )
        # Round coarsely so that clearly toxic words tie and each can be selected for training.
        return dict(
            ranked.select(
                "word", F.round(_toxic_odds() / (1 + _toxic_odds()), 1)
            ).collect()
        )

    toxic_words = select_top_words(
        _toxic_odds() * col("stem_odds"), num_landmarks - num_landmarks // 3
    )
    hard_negatives = select_top_words(
        when(_toxic_odds() < 1, log1p("clean") * col("stem_odds")), num_landmarks // 3
    )
    return dict.fromkeys(hard_negatives, 0.0) | toxic_words


def _select_predictive_stems(stems: DataFrame, limit: int) -> DataFrame:
    """Return the highest-odds stems among those significantly associated with toxic documents.

    With so many stems tested, some are associated by chance and would let the SVM overfit to noisy
    labels. Each threshold is capped at half the best observed value, in case there are too few
    labels for any stem to be significant.
    """
    toxic, clean = col("toxic"), col("clean")
    toxic_share = zeroifnull(try_divide(F.sum(toxic), F.sum(toxic + clean)))
    num_stems, base_rate = stems.agg(count("*"), toxic_share).first()

    def log_likelihood_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(
            observed * log(try_divide(observed, expected_rate * (toxic + clean)))
        )

    log_likelihood_ratio = log_likelihood_term(toxic, base_rate) + log_likelihood_term(
        clean, 1 - base_rate
    )
    scored = stems.select(
        "stem",
        _toxic_odds().alias("stem_odds"),
        F.round(log_likelihood_ratio, 6).alias("evidence"),
    )
    for metric, threshold in (
        ("stem_odds", _MIN_STEM_ODDS),
        ("evidence", math.log(num_stems + 1)),
    ):
        max_value = scored.agg(zeroifnull(F.max(metric))).first()[0]
        scored = scored.filter(col(metric) >= min(threshold, max_value / 2))
    return scored.orderBy(desc("stem_odds"), "stem").limit(limit)


def _sum_class_weights(counts: DataFrame, key: str) -> DataFrame:
    return stage(
        counts.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean"))
        )
    )


def _toxic_odds() -> Column:
    return F.round(col("toxic") / (col("clean") + 1), 6)


def _extract_stems(word: Column) -> Column:
    """Return the character 5-grams of a word padded with start and end markers."""
    padded = concat(lit("^"), word, lit("$"))
    starts = sequence(lit(1), greatest(length(padded) - _STEM_LENGTH + 1, lit(1)))
    return transform(starts, lambda start: substring(padded, start, _STEM_LENGTH))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the weighted toxic and clean document frequencies of each candidate landmark word."""
    for batch in slice_batches(batches, "text", _TRAINING_BATCH_BYTES):
        sentences = split_sentences(batch["text"])
        vocab_size = len(sentences.vocabulary)
        doc_indices = np.repeat(
            sentences.owners.astype(np.int64), np.diff(sentences.bounds)
        )
        doc_word_keys = np.sort(doc_indices * vocab_size + sentences.words)
        doc_indices, word_ids = np.divmod(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) != 0], vocab_size
        )
        signed_weights = batch["stake"].to_numpy()[doc_indices]
        toxic, clean = (
            np.bincount(word_ids, np.maximum(w, 0), vocab_size)
            for w in (signed_weights, -signed_weights)
        )
        schema = pa.schema(
            {"word": pa.string(), "toxic": pa.float64(), "clean": pa.float64()}
        )
        counts = pa.record_batch([sentences.vocabulary, toxic, clean], schema=schema)
        yield counts.filter(
            [0 < len(word) <= _MAX_LANDMARK_LENGTH for word in sentences.vocabulary]
        )


def _build_training_set(
    sample: DataFrame, model: ToxicityModel, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the kernel values and signed weight of each document's highest-margin sentence.

    Each toxic document also contributes an obfuscated example.
    """
    schema = "doc_id long, stake double, likeness array<float>"
    examples = sample.mapInArrow(
        partial(_select_training_sentences, model, seed), schema
    ).toArrow()
    order = np.lexsort((examples["stake"].to_numpy(), examples["doc_id"].to_numpy()))
    similarities = examples["likeness"].combine_chunks().flatten().to_numpy()
    return (
        similarities.reshape(len(examples), -1)[order],
        examples["stake"].to_numpy()[order],
    )


def _select_training_sentences(
    model: ToxicityModel, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _TRAINING_BATCH_BYTES):
        sentences = split_sentences(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        signed_weights = batch["stake"].to_pylist()
        examples = []
        for sentence_idx in model.worst_sentences(sentences)[0]:
            doc_idx, words = sentences.owners[sentence_idx], sentences.words_of(
                sentence_idx
            )
            examples.append((doc_ids[doc_idx], signed_weights[doc_idx], words))
            if signed_weights[doc_idx] > 0:
                obfuscated = _obfuscate_toxic_word(
                    words, model, random.Random(f"{seed} {doc_ids[doc_idx]}")
                )
                examples.append(
                    (
                        doc_ids[doc_idx],
                        signed_weights[doc_idx] * _OBFUSCATION_WEIGHT,
                        [obfuscated],
                    )
                )
        for start in range(0, len(examples), _SENTENCE_BATCH_SIZE):
            ids, weights, word_lists = zip(
                *examples[start : start + _SENTENCE_BATCH_SIZE]
            )
            word_similarities = model.landmarks.likeness(
                [word for words in word_lists for word in words]
            )
            parts = np.split(
                word_similarities,
                np.cumsum([len(words) for words in word_lists[:-1]], dtype=int),
            )
            similarities = list_column([part.sum(axis=0) for part in parts])
            yield pa.record_batch(
                [ids, weights, similarities], ["doc_id", "stake", "likeness"]
            )


def _obfuscate_toxic_word(
    words: list[str], model: ToxicityModel, rng: random.Random
) -> str:
    """Return one of a toxic sentence's highest-scoring words with a random letter inserted.

    The result is used as a one-word training sentence. Otherwise the SVM would learn to expect as
    many toxic words as the labelled sentences contain, and miss a single obfuscated one.
    """
    word_scores = model.landmarks.weigh(words, model.coefficients).clip(min=0)
    toxic_word = rng.choice(list(compress(words, word_scores >= word_scores.max() / 2)))
    position = rng.randint(1, max(1, len(toxic_word) - 1))
    return (
        toxic_word[:position]
        + rng.choice(string.ascii_lowercase)
        + toxic_word[position:]
    )
