"""Test the full pipeline, stage by stage, on a synthetic corpus with injected edge cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import documents, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows
from tillwise.workspace import stage

CLEAN_DOC_IDS = set(range(90))
EXACT_COPY, NEAR_COPY, LETTERLESS = 100, 101, 102


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng, rows = random.Random(11), []
    for doc_id in CLEAN_DOC_IDS:
        language = ("north", "south")[doc_id % 2]
        source = "ab"[doc_id >= 70]
        rows.append((doc_id, generate_text(rng, 100, language), language, source))
    rows += [
        (EXACT_COPY, *rows[0][1:]),
        (NEAR_COPY, rows[1][1].replace(" ", "\n"), "south", "a"),
    ]
    rows += [(LETTERLESS, "1 2 3", "north", "a"), rows[2]]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_rows_and_run_chains_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, corpus))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    filtered, exact_deduped, near_deduped, mixed, tokenized = id_counts_by_stage
    assert filtered == Counter([*CLEAN_DOC_IDS, 2, EXACT_COPY, NEAR_COPY])
    assert exact_deduped == Counter(CLEAN_DOC_IDS - {0} | {EXACT_COPY, NEAR_COPY})
    assert near_deduped == Counter(CLEAN_DOC_IDS - {0} | {EXACT_COPY})
    assert all(mixed[doc_id] == 3 for doc_id in range(70, 90)) and mixed.total() == 90
    assert tokenized == mixed
    assert_same_rows(corpus_pipeline.run(spark, corpus), docs)


@pytest.mark.parametrize("rows", [[], edge_case_rows(1)], ids=["none", "odd"])
def test_handles_empty_and_edge_case_corpora(spark, tmp_path, rows):
    labelled_df = documents(spark, [(*row, "north") for row in rows])
    labelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    texts_with_letters = {text for _, text in rows if any(map(str.isalpha, text or ""))}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(texts_with_letters)
