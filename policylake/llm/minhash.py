"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from policylake.llm.tasks import sizes_to_offsets, concat_ranges
from policylake.llm.words import split_bytes, flatten_bytes, is_space, split_words

HASH_DTYPE = np.dtype("<u2")

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``threshold``. They become a candidate pair by matching in any of ``bands`` bands
    of ``band_hashes`` MinHash values. A pair is pruned once its posterior probability of meeting the
    threshold falls below ``tolerance``. With the defaults, the false negative rate is about 1 in
    100,000 for pairs exactly at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 5
    hashes_per_step: int = 32
    tolerance: float = 1e-6

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def posterior(self, matches: np.ndarray, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) given the match counts, assuming a uniform prior."""
        similarity = (np.arange(4000) + 0.5) / 4000
        match_prob = similarity + (1 - similarity) / 256**HASH_DTYPE.itemsize
        log_likelihood = np.outer(matches, np.log(match_prob)) + np.outer(
            num_compared - matches, np.log1p(-match_prob)
        )
        density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        meets_threshold = similarity >= min(self.threshold, similarity[-1])
        return density[:, meets_threshold].sum(axis=1) / density.sum(axis=1)

    @cached_property
    def steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step."""
        steps = []
        for start in range(0, self.hashes, self.hashes_per_step):
            num_compared = min(start + self.hashes_per_step, self.hashes)
            is_candidate = (
                self.posterior(np.arange(num_compared + 1), num_compared)
                >= self.tolerance
            )
            steps.append((slice(start, num_compared), int(np.argmax(is_candidate))))
        return steps

    def hopeful_pairs(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs left after BayesLSH pruning (Satuluri and Parthasarathy, 2012)."""
        matches = np.zeros(len(left), np.int64)
        for hash_slice, min_matches in self.steps:
            is_match = signatures[left, hash_slice] == signatures[right, hash_slice]
            matches += np.einsum("ij->i", is_match.view(np.uint8), dtype=np.int32)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def signature_rows(self, signatures: pa.Array) -> np.ndarray:
        return flatten_bytes(signatures)[0].view(HASH_DTYPE).reshape(-1, self.hashes)


def _build_shingles(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, an array of word codes per shingle position, and per-text offsets.

    A text with fewer than ``width`` words produces one shingle, padded with the code -1.
    """
    data, text_offsets = flatten_bytes(texts)
    words = split_words(data, text_offsets, ~is_space(data))
    lengths = np.diff(words.offsets)
    padded_lengths = np.maximum(lengths, width)
    codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], padded_lengths - lengths), -1
    )
    shingle_starts = concat_ranges(
        sizes_to_offsets(padded_lengths)[:-1], padded_lengths - width + 1
    )
    columns = [codes[position:][shingle_starts] for position in range(width)]
    return words.vocabulary, columns, sizes_to_offsets(padded_lengths - width + 1)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle and the offsets marking text boundaries."""
    vocabulary, columns, offsets = _build_shingles(texts, width)
    words = [*vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for codes in columns:
        hashes ^= word_hashes[codes]
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> 32
    return hashes, offsets


def _deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    for text_hashes in map(np.sort, np.split(hashes, offsets[1:-1])):
        yield text_hashes[np.append(True, text_hashes[1:] != text_hashes[:-1])]


def hash_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return the list of distinct shingle hashes for each text."""
    shingle_sets = list(_deduplicate_hashes(*_hash_shingles(texts, width)))
    offsets = sizes_to_offsets(list(map(len, shingle_sets))).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(shingle_sets).view(np.int64)
    )


def compute_sketches(texts: pa.Array, config: MinHashConfig) -> dict[str, pa.Array]:
    """Compute each text's ``shingle_set`` digest, shingle count and MinHash signature."""
    hashes, offsets = _hash_shingles(texts, config.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(text_hashes.tobytes())
        for text_hashes in _deduplicate_hashes(hashes, offsets)
    ]

    # Multiplying by an odd number permutes the odd 32-bit values.
    odd_hashes = hashes.astype(np.uint32) | 1
    min_hashes = np.empty((config.hashes, len(texts)), np.uint32)
    for hash_index, row in enumerate(min_hashes):
        multiplier = np.uint32(xxhash.xxh32_intdigest(b"", seed=hash_index) | 1)
        np.minimum.reduceat(odd_hashes * multiplier, offsets[:-1], out=row)
    signatures = np.ascontiguousarray(min_hashes.T * _GOLDEN_RATIO >> 48, HASH_DTYPE)
    byte_offsets = np.arange(len(texts) + 1) * signatures[0].nbytes
    return {
        "shingle_set": pa.array(digests, pa.binary()),
        "shingles": pa.array(np.diff(offsets)),
        "signature": split_bytes(signatures.ravel(), byte_offsets).cast(pa.binary()),
    }


class ShingleSets:
    """Dictionary-encoded shingle sets for exact Jaccard similarity without hash collisions."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        _, columns, offsets = _build_shingles(texts, width)
        shingles = np.stack(columns, axis=1)
        encoded = split_bytes(
            shingles.ravel(), np.arange(len(shingles) + 1) * shingles[0].nbytes
        )
        encoded = encoded.dictionary_encode()
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        entries = np.sort(text_indices << 32 | encoded.indices.to_numpy())
        entries = entries[np.append(True, entries[1:] != entries[:-1])]
        bounds = np.searchsorted(entries >> 32, np.arange(len(texts) + 1))
        self._sizes = np.diff(bounds)
        self._sets = np.split(entries & 0xFFFFFFFF, bounds[1:-1])
        self._marks = np.zeros(len(encoded.dictionary), np.int32)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's Jaccard similarity. For speed, pairs should be grouped by ``left``."""
        intersection_sizes = np.empty(len(left), np.int64)
        bounds = np.append(
            np.flatnonzero(np.diff(left, prepend=-1)), len(left)
        ).tolist()
        for start, end in zip(bounds, bounds[1:]):
            left_shingles, right_indices = self._sets[left[start]], right[start:end]
            self._marks[left_shingles] = 1
            in_left = self._marks[
                np.concatenate([self._sets[index] for index in right_indices.tolist()])
            ]
            intersection_sizes[start:end] = np.add.reduceat(
                in_left, sizes_to_offsets(self._sizes[right_indices])[:-1]
            )
            self._marks[left_shingles] = 0
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )
