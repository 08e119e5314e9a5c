"""A support vector machine on words, with the subsequence string kernel (Lodhi et al., 2002) and Nystroem landmarks.

Word similarity is measured by shared short character subsequences, including start and end markers. Subsequences may
contain gaps, with a decay factor per skipped character, so ``idxiot`` stays close to ``idiot``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from adshelf.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_starts,
    slice_by_weight,
)

SUBSEQUENCE_LENGTH = 4
MAX_GAPS = 2
GAP_DECAY = 0.7
# The margin of a word that resembles no landmark. Fixed below zero so that unknown words default to the negative class.
BIAS = -1.25

HASH_BITS = 21
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
NUM_FEATURES = 2**HASH_BITS
CHARACTERS_PER_BLOCK = 20_000
NEWTON_STEPS = 20
MIN_SCALE = 1e-4


@dataclass(frozen=True, eq=False)
class Spectra:
    """Words as sparse unit vectors over hashed subsequences. The kernel of two words is their dot product.

    Words are stored in CSR ``blocks`` of offsets, column indices and values, which keeps temporary arrays small.
    """

    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, words: Sequence[str]) -> "Spectra":
        """Build the feature vectors of ``words``, preserving their order."""
        padded_words = [f"^{word}$".ljust(SUBSEQUENCE_LENGTH, "$") for word in words]
        lengths = np.fromiter(map(len, padded_words), np.int64)
        return cls(
            [
                _build_feature_block(padded_words[rows], lengths[rows])
                for rows in slice_by_weight(lengths, CHARACTERS_PER_BLOCK)
            ]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's dot product with a dense vector."""
        products = (
            np.add.reduceat(weights[columns] * values, offsets[:-1])
            for offsets, columns, values in self.blocks
        )
        return np.concatenate([np.empty(0), *products])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's margin for the fitted SVM ``weights``."""
        return self.dot(weights) + BIAS

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the dense sum of the words' feature vectors, weighted by ``coefficients``."""
        total, start = np.zeros(NUM_FEATURES), 0
        for offsets, columns, values in self.blocks:
            sizes = np.diff(offsets)
            block_coefficients = coefficients[start : start + len(sizes)].astype(float)
            np.add.at(total, columns, np.repeat(block_coefficients, sizes) * values)
            start += len(sizes)
        return total.astype(np.float32)

    def kernel(self, landmarks: "Spectra") -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        landmark_vectors = list(landmarks._vectors())
        used_columns = np.unique(
            np.concatenate([columns for columns, _ in landmark_vectors])
        )
        feature_to_row = np.zeros(NUM_FEATURES, np.int32)
        dense = np.zeros((len(used_columns) + 1, len(landmark_vectors)), np.float32)
        feature_to_row[used_columns] = np.arange(len(used_columns)) + 1
        for landmark_idx, (columns, values) in enumerate(landmark_vectors):
            dense[feature_to_row[columns], landmark_idx] = values
        return np.array(
            [
                values @ dense[feature_to_row[columns]]
                for columns, values in self._vectors()
            ]
        )

    def _vectors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offsets, columns, values in self.blocks:
            yield from zip(
                np.split(columns, offsets[1:-1]),
                np.split(values.astype(np.float32), offsets[1:-1]),
            )


def _build_feature_block(
    padded_words: Sequence[str], lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    max_span = SUBSEQUENCE_LENGTH + MAX_GAPS
    code_points = np.frombuffer(
        ("".join(padded_words) + " " * max_span).encode("utf-32-le"), np.uint32
    )
    word_indices = lengths_to_parent_indices(lengths)
    remaining_chars = lengths_to_offsets(lengths)[1:][word_indices] - np.arange(
        len(word_indices)
    )
    entry_chunks = []
    for char_offsets in combinations(range(1, max_span), SUBSEQUENCE_LENGTH - 1):
        hashes = np.zeros(len(word_indices), np.uint32)
        for offset in (0, *char_offsets):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[offset : offset + len(word_indices)]
            ) * HASH_MULTIPLIER
        entries = (
            word_indices << HASH_BITS | hashes >> 32 - HASH_BITS
        ) << 8 | char_offsets[-1] + 1 - SUBSEQUENCE_LENGTH
        entry_chunks.append(entries[remaining_chars > char_offsets[-1]])
    entries = np.sort(np.concatenate(entry_chunks))
    run_starts = find_run_starts(entries >> 8)
    values = np.add.reduceat(
        (GAP_DECAY ** np.arange(MAX_GAPS + 1))[entries & 255], run_starts
    )
    word_indices = entries[run_starts] >> 8 + HASH_BITS
    columns = entries[run_starts] >> 8 & NUM_FEATURES - 1
    values /= np.sqrt(np.bincount(word_indices, values**2))[word_indices]
    return (
        lengths_to_offsets(np.bincount(word_indices)),
        columns.astype(np.int32),
        values.astype(np.float16),
    )


def fit_kernel_svm(
    words: Sequence[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: Sequence[str],
) -> np.ndarray:
    """Fit an SVM on ``words`` with ``labels`` of +1 or -1, and return the weights for ``Spectra.margins``.

    Words are mapped to their kernel values against the landmarks, whitened by the landmark kernel matrix (Williams and
    Seeger, 2001), and the squared hinge loss is minimised in that space by Newton's method (Chapelle, 2007). The solution
    is a weighted sum of landmark kernels that reduces to one vector, so scoring cost is independent of the landmark count.
    """
    landmark_vectors = Spectra.of(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmark_vectors.kernel(landmark_vectors)
    )
    whitening = eigenvectors[:, eigenvalues > MIN_SCALE] / np.sqrt(
        eigenvalues[eigenvalues > MIN_SCALE]
    )
    features = Spectra.of(words).kernel(landmark_vectors) @ whitening
    support_mask = np.ones(len(words), bool)
    for _ in range(NEWTON_STEPS):
        weighted_features = features[support_mask].T * sample_weights[
            support_mask
        ].astype(np.float32)
        hessian = weighted_features @ features[support_mask] + np.eye(
            len(weighted_features)
        )
        solution = np.linalg.solve(
            hessian, weighted_features @ (labels[support_mask] - BIAS)
        )
        previous_mask = support_mask
        support_mask = labels * (features @ solution + BIAS) < 1
        if (previous_mask == support_mask).all():
            break
    return landmark_vectors.combine(whitening @ solution)
