"""Tests for fitting sampling rates to domain targets, including soft memberships and infeasible targets."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from adshelf.llm import mixing, queries
from adshelf.llm.domains import DomainClassifier
from adshelf.llm.mixing import fit_sampling_rates, mix_domains
from adshelf.schemas import DOUBLE, LONG, STRING, build_schema
from tests.llm.corpus import generate_text, create_texts_df
from tests.support import to_multiset, create_df

MEMBERSHIP_SCHEMA = build_schema(n_tokens=LONG, posterior=ArrayType(DOUBLE))
LABELS = build_schema(doc_id=LONG, label=STRING)


def fitted(spark, rows, *args):
    memberships_df = create_df(spark, MEMBERSHIP_SCHEMA, rows)
    rate_rows = memberships_df.select(
        "n_tokens", "posterior", fit_sampling_rates(memberships_df, *args)
    ).collect()
    tokens, posteriors, rates = map(np.array, zip(*rate_rows))
    return rates, rates * tokens @ posteriors / tokens.sum()


def test_rates_meet_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(0)
    rows = zip(
        rng.integers(0, 500, 400).tolist(),
        rng.dirichlet([0.6, 0.15, 0.1], 400).tolist(),
    )
    rates, shares = fitted(spark, rows, [2, 1, 1], 0.5, 4.0)
    assert (
        shares == pytest.approx([0.25, 0.125, 0.125], abs=1e-3)
        and 0 <= rates.min() < rates.max() <= 4
    )


def test_fit_converges_quickly_with_near_uniform_memberships(spark, monkeypatch):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([60, 60, 60], 400)
    feasible_targets = (
        np.where(posteriors[:, 0] > posteriors[:, 1], 1.8, 0.2)
        * tokens
        @ posteriors
        / tokens.sum()
    )
    monkeypatch.setattr(mixing, "MOST_STEPS", 30)
    _, shares = fitted(
        spark,
        zip(tokens.tolist(), posteriors.tolist()),
        feasible_targets.tolist(),
        float(feasible_targets.sum()),
    )
    assert shares == pytest.approx(feasible_targets, abs=mixing.TOLERANCE)


def test_fit_stops_early_for_infeasible_target(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_measured = mixing._measured
    passes = []
    monkeypatch.setattr(
        mixing, "_measured", lambda *args: passes.append(1) or original_measured(*args)
    )
    tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.01, 0.01, 0.01], 400)
    _, shares = fitted(
        spark, zip(tokens.tolist(), posteriors.tolist()), [8, 1, 1], 1.0, 1.0
    )
    assert (
        shares
        == pytest.approx([tokens @ posteriors[:, 0] / tokens.sum(), 0.1, 0.1], abs=0.01)
        and len(passes) < 20
    )


def test_rates_are_clipped_to_bounds(spark):
    rows = [(80, [1.0, 0.0, 0.0]), (10, [0.0, 1.0, 0.0]), (10, [0.0, 0.0, 1.0])]
    assert fitted(spark, rows, [0.4, 0.6, 0.0], 1.0, 2.0)[0] == pytest.approx(
        [0.5, 2.0, 0.0]
    )
    with pytest.raises(ValueError, match="negative"):
        fitted(spark, rows, [1, -1, 1])


def test_sample_corpus_is_classified_and_mixed_to_targets(spark, medium_tables):
    documents, labels = (
        queries.read_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    rows = (
        queries.domain_mix(spark, medium_tables)
        .join(documents, "doc_id")
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert (
        np.mean([row.domain == row.lang for row in rows if row.quality is None]) > 0.97
    )
    assert all(
        row.n_tokens == len(row.text.split()) and abs(row.copies - row.rate) < 1
        for row in rows
    )
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, target in queries.LANGUAGE_TARGETS.items():
        token_shares = np.array(
            [row.n_tokens * row.posterior[domain] / total_tokens for row in rows]
        )
        assert token_shares @ [row.rate for row in rows] == pytest.approx(
            target, abs=1e-3
        )
        assert token_shares @ [row.copies for row in rows] == pytest.approx(
            target, abs=0.04
        )


def test_handles_mixed_language_empty_duplicate_and_null_id_documents(spark):
    training_rows = [
        (doc_id, generate_text(doc_id, 200, language), language)
        for doc_id, language in enumerate(["en", "de"] * 5)
    ]
    labels = create_df(
        spark,
        LABELS,
        [(doc_id, language) for doc_id, _, language in training_rows]
        + [(None, "en"), (1, None)],
    )
    classifier = DomainClassifier.fit(
        create_texts_df(spark, [row[:2] for row in training_rows]), labels
    )
    documents = [
        (1, "th sch"),
        (2, None),
        (3, " "),
        (4, generate_text(4, 30)),
        (4, generate_text(4, 30)),
        (None, generate_text(5, 30, "de")),
    ]
    rows = {
        row.doc_id: row
        for row in mix_domains(
            create_texts_df(spark, documents), classifier, {"en": 1, "xx": 9}
        ).collect()
    }
    assert {doc_id: row.n_tokens for doc_id, row in rows.items()} == {
        1: 2,
        2: 0,
        3: 0,
        4: 30,
        None: 30,
    }
    assert 0.2 < rows[1].posterior["en"] < 0.8 and rows[2].posterior == rows[
        3
    ].posterior == {"de": 0.5, "en": 0.5}
    assert (
        rows[2].domain == "de"
        and rows[None].copies == 0
        and rows[4].rate == pytest.approx(2, abs=0.1)
    )


def test_rates_are_uniform_without_labels(spark):
    documents = create_texts_df(spark, [(1, "some words"), (2, "more")])
    mixed_df = mix_domains(
        documents,
        DomainClassifier.fit(documents, create_df(spark, LABELS, [])),
        {"en": 1},
        volume=2,
    )
    assert to_multiset(mixed_df.select("domain", "rate", "copies")) == to_multiset(
        [("unknown", 2.0, 2)] * 2
    )
