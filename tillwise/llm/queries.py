"""Predefined queries that each run one operator on a full corpus table with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tillwise.errors import ConfigurationError
from tillwise.llm import (
    exact_dedup,
    html_text,
    language_id,
    mixing,
    neighbours,
    pieces,
    secret_scan,
    simhash,
    toxicity,
)
from tillwise.llm.corpus import read_corpus_table
from tillwise.llm.training import in_fold

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
QUERY_SAMPLE_INTERVAL = 100
NUM_NEIGHBOURS = 10
TOKENIZER_FILE = "piece_bpe_32k.model"


def held_out() -> Column:
    """Flag documents in the 25% holdout set that is excluded from classifier training."""
    return in_fold(2, 4).alias("held_out")


def load_tokenizer(model_dir: str | None = None) -> pieces.Tokenizer:
    """Load the production tokenizer from ``model_dir``, falling back to ``$TOKENIZER_DIR``."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return pieces.Tokenizer.from_file(Path(model_dir, TOKENIZER_FILE))


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_corpus_table(spark, corpus, "documents")
    model = language_id.fit_language_model(docs.filter(~held_out()))
    predictions_df = language_id.predict_languages(docs, model)
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, corpus, "documents")
    return simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the holdout labels."""
    docs = read_corpus_table(spark, corpus, "documents")
    train_labels_df = read_corpus_table(spark, corpus, "labels").filter(~held_out())
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels_df)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out(), "score", predicted)


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return how many words to take from each document for a mix the same size as the corpus."""
    docs = read_corpus_table(spark, corpus, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def exact_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, corpus, "documents")
    )


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of 100."""
    vectors_df = read_corpus_table(spark, corpus, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.find_nearest_neighbours(vectors_df, queries_df, NUM_NEIGHBOURS)


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for base rules, and spans for all."""
    findings_df = secret_scan.find_secrets(
        read_corpus_table(spark, corpus, "documents")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return findings_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, corpus, "documents")
    return compute_token_digests(pieces.round_trip(docs, load_tokenizer())).drop("ids")


def compute_token_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from ``ids`` and ``text``.

    ``doc_id`` and ``ids`` are passed through.
    """
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each web page's title and visible text."""
    return html_text.extract_text(read_corpus_table(spark, corpus, "pages"))
