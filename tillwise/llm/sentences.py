"""Sentence splitting for batches of texts, with lower-cased, dictionary-encoded words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import concat_ranges

# Start a new sentence after this many words without terminal punctuation.
_MAX_SENTENCE_WORDS = 24
_MIN_SPELLED_OUT_LETTERS = 3


@dataclass(frozen=True)
class Sentences:
    """A batch of dictionary-encoded sentences.

    Sentence ``i`` belongs to text ``owners[i]`` and consists of ``words[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: list[str]
    words: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    def words_of(self, sentence_index: int) -> list[str]:
        """Return the words of one sentence."""
        word_ids = self.words[
            self.bounds[sentence_index] : self.bounds[sentence_index + 1]
        ]
        return [self.vocabulary[word_id] for word_id in word_ids]


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at newlines and after ``.``, ``!`` and ``?``, deduplicating words per sentence.

    Non-letters are stripped from words and runs of single letters are merged, so both ``f-o-o-l``
    and ``f o o l`` become ``fool``.
    """
    tokens = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", ". "))
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), tokens.value_lengths().to_numpy()
    )
    tokens = tokens.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    is_end = pc.match_substring_regex(tokens.dictionary, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )
    sentence_ids = (
        np.cumsum(is_end[token_ids], dtype=np.int32) - is_end[token_ids] + text_ids
    )

    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", ""
    )
    lengths = pc.utf8_length(cleaned).to_numpy()[token_ids]
    cleaned = cleaned.dictionary_encode()
    vocabulary, word_ids = (
        cleaned.dictionary.to_pylist(),
        cleaned.indices.to_numpy()[token_ids],
    )
    is_word = lengths > 0
    for start, stop in _find_single_letter_runs(lengths == 1, text_ids):
        vocabulary.append(
            "".join(vocabulary[letter_id] for letter_id in word_ids[start:stop])
        )
        word_ids[start] = len(vocabulary) - 1
        is_word[start + 1 : stop] = False

    word_ids, text_ids = word_ids[is_word], text_ids[is_word]
    starts = _split_long_sentences(
        np.flatnonzero(np.diff(sentence_ids[is_word], prepend=-1)), len(word_ids)
    )
    bounds = np.append(starts, len(word_ids))
    duplicate_indices = _find_duplicate_words(word_ids, bounds)
    bounds -= np.searchsorted(duplicate_indices, bounds)
    return Sentences(
        vocabulary, np.delete(word_ids, duplicate_indices), bounds, text_ids[starts]
    )


def _find_single_letter_runs(is_letter: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the start and stop of each single-letter run within a text long enough to merge."""
    joins_next = is_letter[:-1] & is_letter[1:] & (text_ids[:-1] == text_ids[1:])
    runs = np.flatnonzero(np.diff(joins_next, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    return runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_OUT_LETTERS]


def _split_long_sentences(starts: np.ndarray, end: int) -> np.ndarray:
    num_chunks = -(-np.diff(starts, append=end) // _MAX_SENTENCE_WORDS)
    return (
        np.repeat(starts, num_chunks)
        + concat_ranges(np.zeros_like(num_chunks), num_chunks) * _MAX_SENTENCE_WORDS
    )


def _find_duplicate_words(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices of words that already occurred in the same sentence.

    Repetition alone should not increase a sentence's toxicity score.
    """
    lengths = np.diff(bounds)
    positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint8)
    is_duplicate = np.zeros(len(word_ids), bool)
    for lag in range(1, _MAX_SENTENCE_WORDS):
        is_duplicate[lag:] |= (word_ids[lag:] == word_ids[:-lag]) & (
            positions[lag:] >= lag
        )
    return np.flatnonzero(is_duplicate)
