"""Packed sequences contain exactly the token IDs the tokenizer produces, with little padding."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adshelf.llm import pack_plan
from adshelf.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from adshelf.llm.queries import packed_sequences, read_table
from adshelf.llm.tokens import WordEncoder, load_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_texts_df
from tests.support import to_multiset, create_session

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2028\u3000aZé×1.'",
    "'s",
    "'ll",
    "<|endoftext|>",
    "字",
    "\U0001f45f",
    "ab" * 600,
]


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(path, documents):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in documents], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def get_sequence_lengths(chunks, max_length):
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(get_tokenizer_path())


def encode_to_token_ids(encoder, documents):
    batches = encoder.encode(
        [pa.array(documents[:1]), pa.array(documents[1:], pa.string())]
    )
    return [
        token_ids.tolist()
        for ids, offsets in batches
        for token_ids in np.split(ids, offsets[1:])[:-1]
    ]


@settings(max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_word_encoder_matches_tokenizer(encoder, documents):
    assert isinstance(encoder, WordEncoder)
    assert encode_to_token_ids(encoder, documents) == [
        encoder._ids_of(text).tolist() for text in documents
    ]


def test_word_encoder_matches_tokenizer_across_unicode_code_points(encoder):
    documents = [
        f"{chr(code)}'s 1{chr(code)}"
        for code in range(0x20000)
        if not 0xD800 <= code < 0xE000
    ]
    assert encode_to_token_ids(encoder, documents) == get_reference_token_ids(
        get_tokenizer_path(), documents
    )


@pytest.mark.parametrize(
    "name, end_id", [(TOKENIZER_FILE, 1), ("word_bpe_49k.json", 70_000)]
)
def test_documents_can_be_reconstructed_from_chunks(spark, name, end_id):
    documents = EDGE_CASE_TEXTS + [
        generate_text(n_words, n_words) for n_words in range(150)
    ]
    chunks = pack_documents(
        create_texts_df(spark, enumerate(documents)),
        get_tokenizer_path(name),
        300,
        end_id,
    ).collect()
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += np.frombuffer(
            chunk.ids, "<u2" if end_id == 1 else "<u4", chunk.length
        ).tolist()
    assert reconstructed == {
        doc_id: [*ids, end_id]
        for doc_id, ids in enumerate(
            get_reference_token_ids(get_tokenizer_path(name), documents)
        )
    }
    assert all(chunk.doc_tokens == len(reconstructed[chunk.doc_id]) for chunk in chunks)
    assert sorted(get_sequence_lengths(chunks, 300))[1] >= 296


def test_sample_corpus_packs_densely_with_valid_checksums_and_few_splits(
    spark, medium_tables
):
    documents = dict(
        read_table(spark, medium_tables, "documents").select("doc_id", "text").collect()
    )
    token_ids_by_doc = dict(
        zip(
            documents, get_reference_token_ids(get_tokenizer_path(), documents.values())
        )
    )
    chunks = packed_sequences(spark, medium_tables).collect()
    for chunk in chunks:
        token_ids = [*token_ids_by_doc[chunk.doc_id], 1][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *token_ids)
        )
    lengths = get_sequence_lengths(chunks, 2048)
    assert (
        sum(lengths)
        == sum(len(token_ids) + 1 for token_ids in token_ids_by_doc.values())
        > 0.99 * 2048 * len(lengths)
    )
    assert sum(chunk.start % 2048 > 0 for chunk in chunks) < 0.03 * len(documents)


def test_packing_duplicates_and_null_ids_is_independent_of_partitioning(spark):
    rows = (
        [(7, "one text, given often")] * 40
        + [(None, "no id")]
        + [(n, "one text, given often") for n in range(60)]
    )
    results = [
        pack_documents(
            create_texts_df(
                create_session(spark, {"spark.sql.shuffle.partitions": n_partitions}),
                rows[::step],
            ),
            window=16,
        )
        for n_partitions, step in [("1", 1), ("5", -1)]
    ]
    assert to_multiset(results[0]) == to_multiset(results[1])
    assert sum(get_sequence_lengths(results[0].collect(), 16)) == 100 * 6 + 3


def test_least_squares_satisfies_optimality_conditions():
    combinations = pack_plan.enumerate_bin_combinations(24)
    assert len(combinations) == round((24 + 3) ** 2 / 12) and set(
        combinations.sum(axis=1)
    ) == {24}
    histogram = np.append(0, np.random.default_rng(0).integers(0, 10**6, 24))
    repeats = pack_plan.solve_repeat_counts(combinations, histogram)
    residual = histogram - np.bincount(combinations.ravel(), np.repeat(repeats, 3))
    gradient = np.append(0, residual[1:])[combinations].sum(axis=1)
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_least_squares_finds_optimal_packing_that_greedy_misses():
    histogram = {45: 10**9, 30: 10**9, 25: 10**9}
    assert pack_plan.plan_packing_patterns(histogram, 100) == [
        (Counter(histogram.keys()), 10**9)
    ]
    assert (
        sum(
            pattern.repeats
            for pattern in pack_plan._plan_greedy_patterns(Counter(histogram), 100)
        )
        > 1.08 * 10**9
    )


@settings(max_examples=30)
@given(
    st.dictionaries(st.integers(1, 515), st.integers(1, 10**12)),
    st.sampled_from([515, 700, 2048]),
)
def test_plan_assigns_each_chunk_exactly_once(histogram, max_length):
    assigned_counts = Counter()
    for length_counts, repeats in pack_plan.plan_packing_patterns(
        histogram, max_length
    ):
        assert sum(length_counts.elements()) <= max_length and repeats > 0
        assigned_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert assigned_counts == histogram


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_assembled_sequences_preserve_documents_and_are_padded(spark, end_id, id_type):
    documents = [
        (None, None),
        (0, ""),
        (0, ""),
        *((n_words, generate_text(n_words, n_words)) for n_words in range(1, 20)),
    ]
    chunks = pack_documents(
        create_texts_df(spark, documents),
        window=100,
        end_id=end_id,
        max_padding_share=1.0,
    )
    reconstructed = []
    for sequence in assemble_sequences(chunks, 100, pad_id=50_256).collect():
        ids = np.frombuffer(sequence.ids, id_type)
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert ids[sequence.n_tokens :].tolist() == [50_256] * padding
        reconstructed += zip(
            sequence.doc_ids,
            map(
                np.ndarray.tolist,
                np.split(ids[: sequence.n_tokens], sequence.offsets[1:]),
            ),
        )
    doc_ids, texts = zip(*documents)
    assert to_multiset(reconstructed) == to_multiset(
        zip(
            doc_ids,
            (
                [*ids, end_id]
                for ids in get_reference_token_ids(get_tokenizer_path(), texts)
            ),
        )
    )
    assert assemble_sequences(chunks.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "empty_texts, ids", [(3, [1, 1, 1, 0, 0, 0, 0, 0]), (4, [1, 1, 1, 1])]
)
def test_padding_is_skipped_only_for_power_of_two_lengths(spark, empty_texts, ids):
    chunks = pack_documents(
        create_texts_df(spark, enumerate([""] * empty_texts)), window=8
    )
    [sequence] = assemble_sequences(chunks, 8, pad_id=0).collect()
    assert np.frombuffer(sequence.ids, "<u2").tolist() == ids
