"""From raw documents to training tokens: filter by language, deduplicate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the
full output of the previous stage. Results are materialised to the cluster's shared storage, so
losing an executor only requires recomputing part of one stage.

Every stage processes untruncated text and returns empty output for empty input. All but the last
preserve the input schema, including extra columns of any name. IDs may be null or duplicated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import exact_dedup, language_id, mixing, pieces, queries, simhash
from tillwise.llm.corpus import read_corpus_table
from tillwise.session import build_session
from tillwise.workspace import stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose top language probability is below 0.5.

    The model is trained on the documents' own labels; if there are none, all rows are dropped. A
    row's ``lang`` may be null. Null and empty texts are dropped, and duplicate rows are either all
    kept or all dropped.
    """
    model = language_id.fit_language_model(docs.filter(~queries.held_out()))
    return language_id.filter_by_language_score(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID (nulls last).

    Null text is treated as empty. Duplicate rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of SimHash fingerprints.

    Null IDs sort last, and only one row is kept when IDs tie. Null texts and texts with no words
    all have fingerprint zero.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled rows keep their ID.

    A null source forms its own group, null text has zero words, and duplicate rows each count.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, max_epochs=queries.MAX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the IDs and the decoded text.

    Null or empty text encodes to just the EOS token. Upsampled documents yield one row per copy.
    """
    return queries.compute_token_digests(
        pieces.round_trip(docs, queries.load_tokenizer())
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. An empty corpus yields an empty DataFrame."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    for _, transform in intermediate_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write its tokens as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
