"""Tests for the subsequence kernel and the classifier's robustness to obfuscation. All toxic examples are synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adshelf.llm import queries, string_kernel
from adshelf.llm.string_kernel import Spectra
from adshelf.llm.toxicity import fit_toxicity, score_toxicity
from adshelf.schemas import INT, LONG, build_schema
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_texts_df
from tests.support import to_multiset, create_df

LABELS = build_schema(doc_id=LONG, label=INT)
INSULTS = ["numbskull", "blockhead", "nincompoop"]


def subsequences(word):
    padded_word, weights = f"^{word}$", Counter()
    for indices in combinations(
        range(len(padded_word)), string_kernel.SUBSEQUENCE_LENGTH
    ):
        gaps = indices[-1] - indices[0] + 1 - len(indices)
        if gaps <= string_kernel.MAX_GAPS:
            weights["".join(padded_word[index] for index in indices)] += (
                string_kernel.GAP_DECAY**gaps
            )
    return {
        subseq: weight / np.linalg.norm(list(weights.values()))
        for subseq, weight in weights.items()
    }


def test_kernel_matches_brute_force_subsequence_counts():
    words = ["numbskull", "numbxskull", "skull", "aaaaaa", "ab", "größe", "groß"]
    vectors = list(map(subsequences, words))
    expected = [
        [
            sum(left[subseq] * right[subseq] for subseq in left.keys() & right)
            for right in vectors
        ]
        for left in vectors
    ]
    assert Spectra.of(words).kernel(Spectra.of(words)) == pytest.approx(
        np.array(expected), abs=2e-3
    )


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        f"{generate_text(n, 4)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(-n, n % 9)}."
        for n in range(400)
    ]
    labels = create_df(
        spark,
        LABELS,
        [(n, int(n % 4 == 0)) for n in range(400)] + [(1, None), (2, 7), (None, 1)],
    )
    return fit_toxicity(create_texts_df(spark, enumerate(sentences)), labels)


def test_flags_obfuscated_insults_but_not_benign_words(spark, model):
    obfuscated = [
        "NumbSkull!",
        "numbxskull",
        "bloockhead",
        "nincmpoop",
        "b.l.o.c.k-h*e*a*d",
        "n u m b s k u l l",
    ]
    benign = ["number", "ahead", "compost", "a b c d e"]
    sentences = [
        f"{generate_text(1, 5)} {word} {generate_text(2, 5)}"
        for word in obfuscated + benign
    ]
    rows = (
        score_toxicity(create_texts_df(spark, enumerate(sentences)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1] * len(obfuscated) + [0] * len(benign)
    assert (
        rows[0].witness == rows[5].witness == "numbskull" and rows[-1].witness is None
    )


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    text_with_toxic_suffix = generate_text(1, 20_000) + " blockhead." * 10
    documents = [*enumerate(EDGE_CASE_TEXTS), (None, text_with_toxic_suffix), (0, None)]
    rows = score_toxicity(create_texts_df(spark, documents), model).collect()
    assert to_multiset((row.doc_id, row.predicted) for row in rows) == to_multiset(
        (doc_id, int(doc_id is None)) for doc_id, _ in documents
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_single_class_training_gives_constant_score(spark):
    documents = create_texts_df(spark, [(1, "some words"), (2, "others")])
    scored_df = score_toxicity(
        documents, fit_toxicity(documents, create_df(spark, LABELS, [(1, 0)]))
    )
    assert to_multiset(scored_df.select("score", "predicted")) == to_multiset(
        [(0.05, 0)] * 2
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_tables, monkeypatch
):
    training_labels = []
    monkeypatch.setattr(
        queries,
        "fit_toxicity",
        lambda *tables: training_labels.append(tables[1]) or fit_toxicity(*tables),
    )
    scored_df = queries.toxicity_scores(spark, medium_tables).where(F.col("held_out"))
    assert scored_df.join(training_labels[0], "doc_id").isEmpty()
    labels = queries.read_table(spark, medium_tables, "labels")
    confusion_matrix = to_multiset(
        scored_df.join(labels, "doc_id").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.7 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
