"""Split texts into sentences and normalised words, undoing common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adshelf.llm.arrays import lengths_to_parent_indices, find_run_starts

MAX_WORD_LENGTH = 160
OVERLONG_WORD_PATTERN = rf"[^\t-\r\x1c-\x1f\x85\pZ]{{{MAX_WORD_LENGTH}}}"
# Minimum number of consecutive single-character tokens that are merged into one word.
SPELT_OUT = 4


class Sentences(NamedTuple):
    """Tokenised texts: each word's ``vocabulary`` index, ``text`` index and ``sentence`` id, in reading order."""

    vocabulary: np.ndarray
    word: np.ndarray
    text: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenise into lower-case alphanumeric words, so ``I.d*iot`` and ``i d i o t`` both become ``idiot``.

        A sentence ends at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace. Overlong words are split.
        """
        texts = pc.replace_substring(pc.utf8_lower(texts), "\n", " . ")
        token_lists = pc.utf8_split_whitespace(texts)
        if (
            pc.max(pc.binary_length(token_lists.flatten())).as_py() or 0
        ) > MAX_WORD_LENGTH:
            token_lists = pc.utf8_split_whitespace(
                pc.replace_substring_regex(texts, OVERLONG_WORD_PATTERN, r"\0 ")
            )
        encoded = token_lists.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        text_ids = lengths_to_parent_indices(
            pc.list_value_length(token_lists).to_numpy()
        )
        is_sentence_end = pc.match_substring_regex(
            encoded.dictionary, "[.!?]$"
        ).to_numpy(False)[token_ids]
        normalized = pc.replace_substring_regex(
            encoded.dictionary, r"[^\pL\pM\pN]+", ""
        ).dictionary_encode()
        vocabulary = normalized.dictionary.to_pylist()
        word_ids = normalized.indices.to_numpy()[token_ids]
        lengths = pc.utf8_length(normalized.dictionary).to_numpy()[word_ids]

        run_starts = find_run_starts(2 * text_ids + (lengths == 1))
        run_sizes = np.diff(run_starts, append=len(word_ids))
        is_spelt_out = (
            (lengths[run_starts] == 1)
            & (run_sizes >= SPELT_OUT)
            & (run_sizes <= MAX_WORD_LENGTH)
        )
        for start, size in zip(run_starts[is_spelt_out], run_sizes[is_spelt_out]):
            vocabulary.append(
                "".join(
                    vocabulary[letter_id]
                    for letter_id in word_ids[start : start + size]
                )
            )
            word_ids[start], lengths[start + 1 : start + size] = len(vocabulary) - 1, 0
        sentence_ids = np.cumsum(is_sentence_end) - is_sentence_end + text_ids
        return cls(
            np.array(vocabulary, object),
            word_ids[lengths > 0],
            text_ids[lengths > 0],
            sentence_ids[lengths > 0],
        )

    def worst_words(self, scores: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return the position of the first highest-scoring word in each sentence or text, as given by ``group_ids``."""
        group_starts = find_run_starts(group_ids)
        word_scores = scores[self.word]
        max_scores = np.repeat(
            np.maximum.reduceat(word_scores, group_starts),
            np.diff(group_starts, append=len(word_scores)),
        )
        positions = np.flatnonzero(word_scores == max_scores)
        return positions[find_run_starts(group_ids[positions])]
