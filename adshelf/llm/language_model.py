"""Byte trigram model for scoring the likelihood of a text in each language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adshelf.llm.arrays import to_byte_buffer, slice_by_weight

# Language code for any language the model was not trained on.
UNDETERMINED = "und"

HASH_BITS = 17
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
NUM_BUCKETS = 2**HASH_BITS
# Weight of the uniform distribution mixed into each language to allow for names, quotations and noise.
NOISE_SHARE = 0.05
NGRAM_SIZE = 3
# Each byte of text needs about 30 bytes of temporary arrays.
BATCH_BYTES = 2**18

SPACE = ord(" ")
LETTER_LOOKUP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint32,
)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and each text's start offset.

    Non-letters map to a sentinel bucket.
    """
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    letters = LETTER_LOOKUP[data]
    codes = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    return (
        np.where(
            letters == SPACE,
            np.int64(NUM_BUCKETS),
            codes * HASH_MULTIPLIER >> 32 - HASH_BITS,
        ),
        offsets[:-1],
    )


@dataclass(frozen=True, eq=False)
class TrigramModel:
    """Log-likelihood ratios per language and trigram, relative to a uniform background distribution.

    The last entry in ``languages`` is ``und``, which represents the background and has no row in ``log_ratios``.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def count(cls, texts: pa.Array, labels: pa.Array) -> "TrigramModel":
        """Fit a model by counting trigrams in texts labelled with their language."""
        languages = sorted(set(labels.to_pylist()) - {UNDETERMINED})
        log_ratios = np.zeros((len(languages), NUM_BUCKETS + 1), np.float32)
        for row, language in zip(log_ratios, languages):
            samples = texts.filter(pc.equal(labels, language))
            slices = slice_by_weight(pc.binary_length(samples).to_numpy(), BATCH_BYTES)
            counts = sum(
                np.bincount(
                    _hash_trigrams(samples[rows])[0], minlength=NUM_BUCKETS + 1
                )[:NUM_BUCKETS]
                for rows in slices
            )
            row[:NUM_BUCKETS] = np.log(
                (1 - NOISE_SHARE) * NUM_BUCKETS * counts / max(counts.sum(), 1)
                + NOISE_SHARE
            )
        return cls((*languages, UNDETERMINED), log_ratios)

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood per language, up to a constant, and whether it contains any letters."""
        buckets, starts = _hash_trigrams(texts)
        sums = [
            np.add.reduceat(row[buckets], starts, dtype=np.float64)
            for row in self.log_ratios
        ]
        # Each byte appears in three trigrams, so divide to count it only once.
        log_likelihoods = np.column_stack([*sums, np.zeros(len(starts))]) / NGRAM_SIZE
        return log_likelihoods, np.minimum.reduceat(buckets, starts) < NUM_BUCKETS
