"""Word shingling of texts, and Jaccard distance between shingle sets.

Texts are split on ASCII whitespace, and only ``A-Z`` is lower-cased. Each shingle is represented by its 64-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adshelf.llm.arrays import lengths_to_offsets, concat_ranges, lengths_to_starts

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardMetric:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` %."""

    width: int = SHINGLE_WORDS
    percent: int = SIMILARITY_PERCENT

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the similarity must be from 1 to 100 percent"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching texts, with a tolerance for rounding errors."""
        return 1 - self.percent / 100 + 1e-9

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle sets and their sizes. Non-empty texts under ``width`` words get one shingle."""
        word_hashes, word_counts = _hash_words(texts)
        padded_lengths = np.where(
            word_counts > 0, np.maximum(word_counts, self.width), 0
        )
        padded = np.zeros(padded_lengths.sum() + self.width, np.uint64)
        padded[concat_ranges(lengths_to_starts(padded_lengths), word_counts)] = (
            word_hashes
        )
        hashes = np.zeros(padded_lengths.sum(), np.uint64)
        for offset in range(self.width):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> 32
        shingle_counts = np.maximum(padded_lengths - self.width + 1, 0)
        return _deduplicate_per_text(
            hashes[concat_ranges(lengths_to_starts(padded_lengths), shingle_counts)],
            lengths_to_offsets(shingle_counts),
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    word_counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ]
    )
    return hashes[encoded.indices.to_numpy()[is_word]], word_counts


def _deduplicate_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], np.diff(lengths_to_offsets(is_new)[offsets])


class ShingleSetIndex:
    """An index of one task's shingle sets for one-to-all comparisons. The sets must be non-empty."""

    def __init__(self, texts: pa.Array, metric: JaccardMetric) -> None:
        hashes, self._sizes = metric.sets(texts)
        unique_hashes, self._members = np.unique(hashes, return_inverse=True)
        self._bounds = lengths_to_offsets(self._sizes)
        self._universe = len(unique_hashes)
        self._percent = metric.percent

    def compare(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's Jaccard distance to the set at index ``pivot``, and a match mask using integer arithmetic."""
        in_pivot = np.zeros(self._universe, np.int32)
        in_pivot[self._members[self._bounds[pivot] : self._bounds[pivot + 1]]] = 1
        intersection = np.add.reduceat(
            in_pivot[self._members], self._bounds[:-1]
        ).astype(np.int64)
        union = self._sizes + self._sizes[pivot] - intersection
        return 1 - intersection / union, 100 * intersection >= self._percent * union
