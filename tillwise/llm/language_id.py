"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted to a bounded
sample with follow-the-regularised-leader (FTRL), and a fifth of that sample is held out to
calibrate the probabilities by temperature scaling. Prediction does not require a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, when, xxhash64

from tillwise.llm.batches import slice_batches, list_column
from tillwise.llm.documents import text_bytes
from tillwise.llm.linear_models import Ftrl, SparseRow, fit_temperature, softmax
from tillwise.llm.training import balanced_sample
from tillwise.workspace import stage

UNDETERMINED = "und"

_BATCH_BYTES = 4 << 20
_CHARACTERS_AT_ONCE = 1 << 20
_CALIBRATE_EVERY = 5
_HASH_MULTIPLIER = np.uint32(2654435761)

# Map ASCII digits, punctuation and control characters to spaces, as they carry no language signal.
_BLANKS = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class Ngrams:
    """Character n-grams of one to ``longest`` characters, hashed to ``2**bits`` features."""

    longest: int = 3
    bits: int = 18

    def count(self, text: bytes) -> SparseRow:
        """Return the sorted feature indices of the full text and their counts."""
        normalised = f" {text.translate(_BLANKS).decode(errors='replace').lower()} "
        code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
        if len(code_points) <= _CHARACTERS_AT_ONCE:
            return np.unique(self._hashes(code_points), return_counts=True)
        counts = sum(
            np.bincount(self._hashes(code_points[start:]), minlength=2**self.bits)
            for start in range(0, len(code_points), _CHARACTERS_AT_ONCE)
        )
        return np.flatnonzero(counts), counts[counts > 0]

    def _hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the n-grams that start within the first `_CHARACTERS_AT_ONCE` characters."""
        hashes_by_length = [code_points[:_CHARACTERS_AT_ONCE] * _HASH_MULTIPLIER]
        for offset in range(1, self.longest):
            last_chars = code_points[offset : offset + _CHARACTERS_AT_ONCE]
            hashes_by_length.append(
                (hashes_by_length[-1][: len(last_chars)] + last_chars)
                * _HASH_MULTIPLIER
            )
        return np.concatenate(hashes_by_length) >> (32 - self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` holds a row of zeros, then one row per active feature."""

    languages: list[str]
    ngrams: Ngrams
    idf: np.ndarray
    row_of_feature: np.ndarray
    weights: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if text is None or not self.languages:
            return UNDETERMINED, 0.0
        features, values = _tf_idf(self.ngrams.count(text), self.idf)
        logits = values @ self.weights.take(self.row_of_feature.take(features), axis=0)
        probabilities = softmax(logits.astype(np.float64))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 6_000,
    ngrams: Ngrams = Ngrams(),
    optimiser: Ftrl = Ftrl(),
    seed: int = 42,
) -> LanguageModel:
    """Fit a model predicting ``lang`` from ``text``, skipping rows with no label or no letters.

    ``max_examples`` caps the number of texts whose n-gram counts are collected for training,
    balanced across languages. With no examples, the model predicts ``und`` for every text.
    """
    texts = labelled_docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", text_bytes()
    )
    idf = _inverse_document_frequencies(texts, ngrams)
    label_names, vectors = _sample_training_examples(
        texts, ngrams, idf, max_examples, seed
    )
    languages = sorted(set(label_names))
    labels = np.array([languages.index(name) for name in label_names], np.intp)

    holdout_mask = np.zeros(len(vectors), bool)
    for label in range(len(languages)):
        class_indices = np.flatnonzero(labels == label)
        holdout_mask[class_indices[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]] = True
    train_vectors = [
        vector for vector, is_holdout in zip(vectors, holdout_mask) if not is_holdout
    ]
    weights = optimiser.fit(
        train_vectors, labels[~holdout_mask], (len(idf), len(languages))
    )
    logits = np.zeros((holdout_mask.sum(), len(languages)))
    for holdout_index, example_index in enumerate(np.flatnonzero(holdout_mask)):
        features, values = vectors[example_index]
        logits[holdout_index] = values @ weights[features]
    temperature = fit_temperature(logits, labels[holdout_mask])

    is_active = weights.any(axis=1)
    calibrated_weights = np.pad(weights[is_active] / temperature, [(1, 0), (0, 0)])
    row_of_feature = np.cumsum(is_active, dtype=np.int32) * is_active
    return LanguageModel(languages, ngrams, idf, row_of_feature, calibrated_weights)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each input row.

    Predictions use only the text, without truncation. Text that is null or has no letters gets
    ``und`` with score 0. Duplicate rows and null ids are preserved, and empty input gives empty
    output. Ties are broken alphabetically. Other columns are ignored regardless of their names.
    """
    return docs.select("doc_id", _predict_language(model).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a known language scoring at least ``min_score``, preserving all columns."""
    predictions = docs.select(
        struct("*").alias("row"), _predict_language(model).alias("guess")
    )
    is_known = col("guess.lang_pred") != UNDETERMINED
    return predictions.filter(is_known & (col("guess.score") >= min_score)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    # Mark the UDF nondeterministic so Catalyst does not inline it into every filter and field access.
    return predict.asNondeterministic()(when(_has_letter(), text_bytes()))


def _tf_idf(term_counts: SparseRow, idf: np.ndarray) -> SparseRow:
    """Compute an L2-normalised TF-IDF vector with sublinear term frequency."""
    features, counts = term_counts
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _inverse_document_frequencies(texts: DataFrame, ngrams: Ngrams) -> np.ndarray:
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_document_frequencies, ngrams), "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(2**ngrams.bits + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _count_document_frequencies(
    ngrams: Ngrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's document frequencies. An extra final feature holds the document count."""
    doc_freqs = np.zeros(2**ngrams.bits + 1, np.int64)
    for batch in batches:
        doc_freqs[-1] += len(batch)
        for text in batch["text"]:
            np.add.at(doc_freqs, ngrams.count(text.as_py())[0], 1)
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _sample_training_examples(
    texts: DataFrame, ngrams: Ngrams, idf: np.ndarray, size: int, seed: int
) -> tuple[list[str], list[SparseRow]]:
    """Sample distinct texts and return their languages and TF-IDF vectors, ordered by hash."""
    keyed_texts = texts.withColumn("key", xxhash64("text", "lang"))
    distinct_keys = stage(keyed_texts.select("lang", "key").distinct())
    sampled_keys = balanced_sample(distinct_keys, "lang", col("key"), size, seed)
    sample = keyed_texts.join(
        broadcast(sampled_keys), ["lang", "key"], "left_semi"
    ).distinct()
    ngram_counts = sample.mapInArrow(
        partial(_count_ngram_batches, ngrams),
        "lang string, key long, features array<int>, n array<int>",
    )
    table = ngram_counts.toArrow()
    order = np.argsort(table["key"].to_numpy()).tolist()
    vectors = [
        _tf_idf(
            (table["features"][i].values.to_numpy(), table["n"][i].values.to_numpy()),
            idf,
        )
        for i in order
    ]
    return [table["lang"][i].as_py() for i in order], vectors


def _count_ngram_batches(
    ngrams: Ngrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        features, counts = zip(*map(ngrams.count, batch["text"].to_pylist()))
        features, n = (
            list_column(rows).cast(pa.list_(pa.int32())) for rows in (features, counts)
        )
        yield batch.drop_columns("text").append_column(
            "features", features
        ).append_column("n", n)
