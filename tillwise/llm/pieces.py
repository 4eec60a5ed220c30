"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

The normaliser records the source offset of every normalised byte. Each distinct word in a batch is
then tokenized once with the model's own merges, and the piece boundaries are mapped back through
that alignment. Ids, spans and decoded texts match the SentencePiece library's output. Neither
encoding nor decoding requires a shuffle.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.llm.batches import slice_batches, list_column, offsets
from tillwise.llm.documents import sanitize_text
from tillwise.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    Normaliser,
    disable_normaliser,
)

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 8 << 20
_BATCH_IDS = 1 << 19
_SPACE = ord(" ")

# Map Python's surrogate escapes to U+FFFD, which SentencePiece emits for each undecodable byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


class Tokenizer:
    """A model with byte fallback, in a form that travels to the executors."""

    def __init__(self, model: bytes) -> None:
        self._normaliser = Normaliser.of(model)
        self._merges = disable_normaliser(model)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(ids)
        self.start_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._is_control = np.array(processor.is_control(ids))
        self._starts_word = np.array(
            [piece.startswith(WORD_BOUNDARY_MARKER) for piece in pieces]
        )
        self._spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )

        surfaces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode() for piece in pieces
        ]
        for byte_id in np.flatnonzero(processor.is_byte(ids)):
            surfaces[byte_id] = bytes.fromhex(
                re.fullmatch("<0x(..)>", pieces[byte_id])[1]
            )
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._widths = np.array([len(surface) for surface in surfaces], np.int32)

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a ``.model`` file. The file only needs to exist on the submitting machine."""
        return cls(Path(path).read_bytes())

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's ids and the source offsets of its piece boundaries, ends included."""
        normalised_texts, alignments = zip(*map(self._normaliser.apply, texts))
        text_bounds = offsets([len(text) for text in normalised_texts])
        joined = np.concatenate(normalised_texts)
        is_boundary = np.zeros(len(joined) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (joined[1:] == _SPACE) & (joined[:-1] != _SPACE)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_bounds) - 1, buffers)

        ids_by_word = self._cut(words.dictionary_encode())
        id_bounds = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ]
        for ids, alignment in zip(
            np.split(ids_by_word.values.to_numpy(), id_bounds[1:-1]), alignments
        ):
            yield ids, alignment[offsets(self._widths[ids])]

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode ids to text, or return ``None`` if any id is outside the vocabulary."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._widths):
            return None
        normaliser = self._normaliser
        strip_prefix = normaliser.dummy_prefix or normaliser.squeeze_spaces
        parts = []
        stops = [*np.flatnonzero(self._is_control[ids]), len(ids)]
        for start, stop in zip([0, *(stop + 1 for stop in stops)], stops):
            skip_bytes = 0
            while strip_prefix and start + skip_bytes < stop:
                piece_id = ids[start + skip_bytes]
                skip_bytes += self._starts_word[piece_id]
                is_marker_only = (
                    self._starts_word[piece_id] and self._widths[piece_id] == 1
                )
                strip_prefix = normaliser.squeeze_spaces and is_marker_only
            if start < stop:
                parts.append(self._spell(ids[start:stop], skip_bytes))
        return "".join(parts)

    def _cut(self, words: pa.DictionaryArray) -> pa.ListArray:
        """Return the piece ids of each word, tokenizing each distinct word once."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self._merges)
        id_chunks = [pa.array([], pa.list_(pa.int32()))]
        for batch in slice_batches(
            [pa.record_batch({"word": words.dictionary})], "word", _BATCH_IDS
        ):
            ids = processor.encode(batch["word"].to_pylist(), num_threads=1)
            id_chunks.append(pa.array(ids, id_chunks[0].type))
        return pa.concat_arrays(id_chunks).take(words.indices)

    def _spell(self, ids: np.ndarray, skip_bytes: int) -> str:
        surfaces = self._surfaces.take(ids)
        data = surfaces.buffers()[2][
            int(skip_bytes) : surfaces.total_values_length
        ].to_pybytes()
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, add_start: bool = False, add_end: bool = True
) -> DataFrame:
    """Tokenize texts, returning ``doc_id``, ``ids``, ``starts`` and ``ends`` for each input row.

    Piece ``i`` covers bytes ``starts[i]:ends[i]`` of the UTF-8 text. When several pieces share a
    character, the last gets its span and the others get empty spans, as do the BOS and EOS ids.
    Texts are never truncated, and null text is treated as empty. Duplicate rows and null document
    ids are preserved. Empty input gives empty output. Other columns are ignored regardless of name.
    """
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return _prepare_texts(docs).mapInArrow(
        _make_encoder(tokenizer, add_start, add_end), schema
    )


def decode_ids(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    Control ids produce no text. A null list, or one with a null or out-of-vocabulary id, decodes
    to null.
    """
    input_df = encoded_df.drop("text")
    schema = input_df.withColumn("text", lit(None).cast("string")).schema
    return input_df.mapInArrow(partial(_decode_batches, tokenizer), schema)


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one Python worker, returning ``doc_id``, ``ids`` and ``text``.

    The values match those of `encode_texts` followed by `decode_ids`.
    """
    encode = _make_encoder(tokenizer, add_start=False, add_end=True)

    def encode_and_decode(batches: Batches) -> Batches:
        encoded = (batch.select(["doc_id", "ids"]) for batch in encode(batches))
        return _decode_batches(tokenizer, encoded)

    return _prepare_texts(docs).mapInArrow(
        encode_and_decode, "doc_id long, ids array<int>, text string"
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )


def _make_encoder(
    tokenizer: Tokenizer, add_start: bool, add_end: bool
) -> Callable[[Batches], Batches]:
    before = np.array([tokenizer.start_id] * add_start, np.int32)
    after = np.array([tokenizer.end_id] * add_end, np.int32)
    if min([0, *before, *after]) < 0:
        raise ValueError("The model has no such start or end id")
    return partial(_encode_batches, tokenizer, before, after)


def _encode_batches(
    tokenizer: Tokenizer, before: np.ndarray, after: np.ndarray, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        encoded = tokenizer.encode(batch["text"].to_pylist())
        for chunk in slice_batches([batch], "text", _BATCH_IDS):
            ids, starts, ends = [], [], []
            for _, (piece_ids, bounds) in zip(range(len(chunk)), encoded):
                bos_bounds = bounds[:1].repeat(len(before))
                eos_bounds = bounds[-1:].repeat(len(after))
                bounds = np.concatenate([bos_bounds, bounds, eos_bounds])
                ids.append(np.concatenate([before, piece_ids, after]))
                starts.append(bounds[:-1])
                ends.append(bounds[1:])
            columns = [chunk["doc_id"], *map(list_column, (ids, starts, ends))]
            yield pa.record_batch(columns, ["doc_id", "ids", "starts", "ends"])


def _decode_batches(tokenizer: Tokenizer, batches: Batches) -> Batches:
    invalid_id = pa.scalar(-1, pa.int32())
    for batch in slice_batches(batches, "ids", _BATCH_IDS):
        texts = [
            (
                tokenizer.decode(ids.values.fill_null(invalid_id).to_numpy())
                if ids.is_valid
                else None
            )
            for ids in batch["ids"]
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))
