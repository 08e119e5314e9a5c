"""Encode texts into the token ids that a ``tokenizers`` file produces with ``add_special_tokens=False``."""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from adshelf.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
)

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary files.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# tiktoken needs quadratic time and an unbounded stack for a very long word.
MAX_WORD_BYTES = 1_000

EncodedBatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Encoder:
    """Encodes whole texts with any tokenizer, which is built lazily from ``definition`` on first use in a task."""

    definition: str
    highest_id: int

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[EncodedBatch]:
        """Yield the concatenated token ids and the per-text offsets for each batch of texts."""
        for texts in batches:
            ids = list(map(self._ids_of, texts.to_pylist()))
            yield np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True, eq=False)
class WordEncoder(Encoder):
    """Fast path for plain byte-level BPE that produces the same ids as ``Encoder`` several times faster.

    Tokens never span from a visible character into whitespace, so texts are split at those boundaries and each distinct
    word is encoded once. The merges run in ``tiktoken``, using the same vocabulary.
    """

    ranks: dict[bytes, int]
    added_tokens: dict[str, int]

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[EncodedBatch]:
        words, text_offsets = zip(*map(_split_words, batches))
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        token_ids, id_offsets = self._encode_words(dict_encoded.dictionary)
        id_counts = np.diff(id_offsets)
        word_indices = dict_encoded.indices.to_numpy()
        for indices, offsets in zip(
            np.split(word_indices, lengths_to_offsets(list(map(len, words)))[1:-1]),
            text_offsets,
        ):
            yield token_ids[
                concat_ranges(id_offsets[indices], id_counts[indices])
            ], lengths_to_offsets(id_counts[indices])[offsets]

    def _encode_words(self, words: pa.Array) -> EncodedBatch:
        """Encode adjacent words in one call if they re-split identically, recovering offsets from token byte lengths."""
        data, offsets = to_byte_buffer(words)
        is_long = np.diff(offsets, append=offsets[-1]) > MAX_WORD_BYTES
        chunk_bounds = np.flatnonzero(
            ~_is_word_boundary(data)[offsets] | is_long | np.roll(is_long, 1)
        )
        chunks = [np.empty(0, np.uint32)]
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            text = data[offsets[start] : offsets[end]].tobytes().decode()
            chunks.append(self._ids_of(text) if is_long[start] else self._merge(text))
        ids = np.concatenate(chunks)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    @cached_property
    def _merge(self) -> Callable[[str], np.ndarray]:
        vocabulary = {
            "mergeable_ranks": self.ranks,
            "special_tokens": self.added_tokens,
        }
        encoding = tiktoken.Encoding(
            "words", pat_str=BYTE_LEVEL_SPLIT_PATTERN, **vocabulary
        )
        return partial(encoding.encode_to_numpy, allowed_special="all")

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        tokens = self.ranks | self.added_tokens
        return np.bincount(list(tokens.values()), list(map(len, tokens))).astype(
            np.int32
        )


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a known non-whitespace character.

    These characters are visible ASCII and U+00C0 to U+07FF. Missing a boundary does not change the token ids.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_boundary


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = _is_word_boundary(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer applies only the standard byte-level split and merges, with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    base_tokens = sorted(
        model["vocab"].keys() - {token["content"] for token in added_tokens},
        key=model["vocab"].get,
    )
    return (
        pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and base_tokens[256:] == list(map("".join, model["merges"]))
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
    )


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a local ``tokenizers`` file. The encoder can be serialised and sent to executors."""
    tokenizer = Tokenizer.from_file(path)
    definition = tokenizer.to_str()
    highest_id = max(tokenizer.get_vocab().values())
    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        return Encoder(definition, highest_id)
    unprintable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
    return WordEncoder(definition, highest_id, ranks, added_tokens)
