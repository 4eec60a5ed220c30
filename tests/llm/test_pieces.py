"""Test token IDs, byte spans and decoded text against the sentencepiece library."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from tests.llm.made_up import EDGE_CASE_TEXTS, documents, edge_case_rows
from tests.support.compare import sorted_tuples, tuples
from tests.support.datasets import create_df
from tillwise.llm import pieces, queries

# Fragments that NFKC normalisation shortens, expands, deletes or composes, and unusual whitespace.
FRAGMENTS = [
    *"the ing ▁ <s> </s> <0x41> ﬁ ㍿ Ａ ｶﾞ ｶ e \u0301 \u0323 \u0302 ᄒ ᅡ ᆫ ½ ´ 𝔘 漢 123".split(),
    *[" ", " ", "   ", "\n", "\t", "\0", "\x01", "\xa0", "\u3000", "\u200b", "\ufffd"],
]

# Protobuf fields that override whitespace or byte fallback settings when appended to a model.
REMOVE_EXTRA_WHITESPACES = bytes([0x1A, 2, 0x20, 1])
NO_DUMMY_PREFIX = bytes([0x1A, 2, 0x18, 0])
NO_BYTE_FALLBACK = bytes([0x12, 3, 0x98, 0x02, 0])


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_bytes()


def reference_digests(reference, doc_id: int | None, text: str | None) -> tuple:
    ids = reference.encode(text or "", add_eos=True)
    joined_ids = " ".join(map(str, ids))
    decoded = reference.decode(ids)
    return (
        doc_id,
        len(ids),
        *(hashlib.sha256(t.encode()).hexdigest() for t in (joined_ids, decoded)),
    )


@pytest.mark.parametrize("spacing", [b"", REMOVE_EXTRA_WHITESPACES, NO_DUMMY_PREFIX])
@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_spans_and_text_match_sentencepiece_across_normalisers(
    model, rule, spacing
):
    if rule:
        model += sentencepiece.SentencePieceNormalizer(
            rule_name=rule
        ).serialized_model_proto()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model + spacing)
    tokenizer = pieces.Tokenizer(model + spacing)
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(600)]
    texts = [text.encode() for text in (*texts, *EDGE_CASE_TEXTS[1:])]

    for text, (ids, offsets) in zip(texts, tokenizer.encode(texts), strict=True):
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == expected["ids"], text
        assert list(zip(offsets[:-1], offsets[1:])) == expected["offsets"], text
        assert tokenizer.decode(ids) == reference.decode(expected["ids"]), text

    edge_case_pieces = (
        "<unk> <s> </s> ▁ ▁▁ ▁the ing <0x20> <0xE2> <0x96> <0x81> <0xFF>".split()
    )
    for _ in range(600):
        ids = reference.piece_to_id(rng.choices(edge_case_pieces, k=rng.randint(1, 5)))
        assert tokenizer.decode(np.array(ids)) == reference.decode(
            ids
        ), reference.id_to_piece(ids)


def test_query_matches_sentencepiece_on_sample_dataset(spark, sample, model):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = tuples(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = sorted(reference_digests(reference, *doc) for doc in docs)
    assert sorted_tuples(queries.token_round_trip(spark, sample)) == expected


@pytest.mark.parametrize("rows", [[], edge_case_rows(1)], ids=["none", "odd"])
def test_tokenizes_every_edge_case_row(spark, model, rows):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    decoded_df = pieces.round_trip(documents(spark, rows), pieces.Tokenizer(model))
    result_df = queries.compute_token_digests(decoded_df).drop("ids")
    assert Counter(tuples(result_df)) == Counter(
        reference_digests(reference, *row) for row in rows
    )


def test_spans_are_byte_offsets_into_original_text(spark, model):
    docs = documents(spark, [(1, "Café 𝔘")])
    row = pieces.encode_texts(docs, pieces.Tokenizer(model), add_start=True).first()
    parts = [
        "Café 𝔘".encode()[start:end].decode()
        for start, end in zip(row.starts, row.ends)
    ]
    assert (row.ids[0], row.ids[-1], len(row.ids)) == (1, 2, len(parts))
    assert "".join(parts) == "Café 𝔘" and parts[-6:] == [" ", "", "", "", "𝔘", ""]


def test_invalid_utf8_bytes_are_replaced(spark, model):
    tokenizer = pieces.Tokenizer(model)
    # Deliberately inject an invalid UTF-8 byte.
    docs = documents(spark, [(1, "")]).withColumn("text", lit(b"a\xffb").cast("string"))
    assert pieces.round_trip(docs, tokenizer).first().text == "a\ufffdb"


def test_invalid_token_ids_decode_to_null(spark, model):
    ids_df = create_df(
        spark, "n int, ids array<int>", enumerate([None, [None], [32_000], [-1], []])
    )
    decoded_df = pieces.decode_ids(ids_df, pieces.Tokenizer(model)).drop("ids")
    assert sorted_tuples(decoded_df) == list(enumerate([None, None, None, None, ""]))


def test_rejects_model_without_byte_fallback(model):
    with pytest.raises(ValueError, match="byte fallback"):
        pieces.Tokenizer(model + NO_BYTE_FALLBACK)
