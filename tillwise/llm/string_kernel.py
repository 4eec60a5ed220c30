"""The subsequence string kernel (Lodhi et al., 2002) between words and a set of landmark words.

Two words are similar if they share subsequences of letters, each down-weighted by the number of
letters it skips. An inserted or deleted letter therefore reduces similarity without eliminating it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from tillwise.llm.batches import concat_ranges, split_by_size

# Each subsequence is packed into a 64-bit sort key: word index, then hash, then gap count.
_GAP_BITS = 4
_HASH_BITS = 44
_PREFILTER_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTER_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' ``length``-letter subsequences, raised to ``degree``.

    Each skipped letter multiplies a subsequence's weight by ``decay``, and subsequences that skip
    more than ``max_gaps`` letters are ignored. The start and end of a word count as letters. A
    degree above one stops the many weak similarities of ordinary words from accumulating. Runs of
    three or more identical letters are collapsed to one.
    """

    length: int = 5
    max_gaps: int = 2
    decay: float = 0.8
    degree: int = 3

    def embed(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embed words as sparse unit vectors: arrays of word index, subsequence hash and weight."""
        code_points, word_ids = _encode_words(words)
        patterns = combinations(range(1, self.length + self.max_gaps), self.length - 1)
        packed = np.sort(
            np.concatenate(
                [self._pick(code_points, word_ids, offsets) for offsets in patterns]
            )
        )

        keys = packed >> _GAP_BITS
        is_first = np.diff(keys, prepend=-1) != 0
        decays = self.decay ** np.arange(2**_GAP_BITS)
        weights = np.bincount(
            np.cumsum(is_first) - 1, decays[packed & (2**_GAP_BITS - 1)]
        )
        keys = keys[is_first]
        word_ids = keys >> _HASH_BITS
        norms = np.sqrt(np.bincount(word_ids, weights * weights))
        return word_ids, keys & (2**_HASH_BITS - 1), weights / norms[word_ids]

    def _pick(
        self, code_points: np.ndarray, word_ids: np.ndarray, offsets: tuple[int, ...]
    ) -> np.ndarray:
        """Return the packed subsequences made of each letter and those at ``offsets`` after it."""
        num_starts = max(0, len(code_points) - offsets[-1])
        hashes = code_points[:num_starts] * _HASH_MULTIPLIER
        for offset in offsets:
            hashes = (
                hashes + code_points[offset : offset + num_starts]
            ) * _HASH_MULTIPLIER
        keys = word_ids[:num_starts] << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(
            np.int64
        )
        within_word = word_ids[:num_starts] == word_ids[offsets[-1] :]
        return keys[within_word] << _GAP_BITS | (offsets[-1] - len(offsets))


class Landmarks:
    """Reference words that other words are compared against, indexed by subsequence hash."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]) -> None:
        self.kernel, self.words = kernel, list(words)
        word_ids, hashes, weights = kernel.embed(self.words)
        order = np.argsort(hashes, kind="stable")
        self._owners = word_ids[order]
        self._hashes = hashes[order]
        self._weights = weights[order]

    def likeness(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        kernel_matrix = np.zeros((len(words), len(self.words)), np.float32)
        for word_ids, landmark_ids, values in self._nonzero_values(words):
            kernel_matrix[word_ids, landmark_ids] = values
        return kernel_matrix

    def weigh(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``likeness(words) @ coefficients`` without materialising the kernel matrix."""
        scores = np.zeros(len(words))
        for word_ids, landmark_ids, values in self._nonzero_values(words):
            np.add.at(scores, word_ids, values * coefficients[landmark_ids])
        return scores

    def whitening(self) -> np.ndarray:
        """Return the Nyström map from kernel values to features (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.likeness(self.words).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        return (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])).astype(
            np.float32
        )

    @cached_property
    def _sieve(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash prefix index: each bucket's start offset, size and non-empty flag."""
        sizes = np.bincount(
            self._hashes >> (_HASH_BITS - _PREFILTER_BITS), minlength=2**_PREFILTER_BITS
        )
        return (
            (np.cumsum(sizes) - sizes).astype(np.int32),
            sizes.astype(np.int32),
            sizes > 0,
        )

    def _nonzero_values(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield word indices, landmark indices and kernel values of pairs sharing a subsequence."""
        bucket_starts, bucket_sizes, is_occupied = self._sieve
        padded_lengths = np.fromiter(map(len, words), np.int64) + 2
        for start, stop in split_by_size(padded_lengths, _LETTER_BATCH_SIZE):
            word_ids, hashes, weights = self.kernel.embed(words[start:stop])
            buckets = hashes >> (_HASH_BITS - _PREFILTER_BITS)
            hits = np.flatnonzero(is_occupied[buckets])
            query_entries = np.repeat(hits, bucket_sizes[buckets[hits]])
            landmark_entries = concat_ranges(
                bucket_starts[buckets[hits]], bucket_sizes[buckets[hits]]
            )
            is_match = hashes[query_entries] == self._hashes[landmark_entries]
            query_entries = query_entries[is_match]
            landmark_entries = landmark_entries[is_match]
            pair_keys = (
                word_ids[query_entries] * len(self.words)
                + self._owners[landmark_entries]
            )
            pair_keys, pair_indices = np.unique(pair_keys, return_inverse=True)
            cosines = np.bincount(
                pair_indices, weights[query_entries] * self._weights[landmark_entries]
            )
            matched_word_ids, landmark_ids = np.divmod(pair_keys, len(self.words))
            yield start + matched_word_ids, landmark_ids, cosines**self.kernel.degree


def _encode_words(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' code points and the word index of each.

    Words are wrapped in ``^`` and ``$``, and runs of three or more equal letters collapse to one.
    """
    padded_text = "".join(f"^{word}$" for word in words)
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    word_ids = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    triple_starts = np.flatnonzero(
        (code_points[:-2] == code_points[1:-1]) & (code_points[:-2] == code_points[2:])
    )
    repeat_indices = np.append(triple_starts + 1, triple_starts + 2)
    return np.delete(code_points, repeat_indices).astype(np.uint64), np.delete(
        word_ids, repeat_indices
    )
