"""Bayesian language identification from text content and page metadata.

``P(language | all) ~ P(text | language) * P(declared | language) * P(language | suffix, domain, host)``

Only the text model needs labels. The other two factors are estimated from the whole corpus by summing the text-only
probabilities per declared language, domain suffix, domain and host. The prior is smoothed hierarchically: a host with
few pages backs off to its domain, the domain to its suffix, and the suffix to the corpus. A declaration that is usually
wrong, such as a template's ``lang="en"``, therefore has little weight. Each row is excluded from its own priors.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from adshelf.llm.arrays import rebatch_by_text_size, texts_of
from adshelf.llm.columns import argmax_label, normalise_weights, softmax
from adshelf.llm.language_model import BATCH_BYTES, UNDETERMINED, TrigramModel
from adshelf.llm.samples import sample_training_documents
from adshelf.llm.urls import extract_host
from adshelf.operators.joins import join_lookup
from adshelf.schemas import DOUBLE, extend_schema
from adshelf.sources.files import materialize

SAMPLE_DOCUMENTS = 4_000
SAMPLE_BYTES = 8 * 2**20
MIN_CONFIDENCE = 0.5

HOST_HIERARCHY = ("suffix", "domain", "host")
GROUPINGS = ("declared", *HOST_HIERARCHY)
# Pseudo-count, in rows, given to the parent distribution when smoothing a group's estimate.
PRIOR_ROWS = 10.0
# Prior probability that a declared language is correct, before updating on the corpus.
DECLARED_LANGUAGE_WEIGHT = 0.9

HTML_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)"""


def fit_text_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> TrigramModel:
    """Fit a trigram model on the output of ``sample_training_documents``.

    ``labels`` has ``doc_id`` and the language as ``label``.
    """
    sample = sample_training_documents(
        documents, labels, sample_documents, sample_bytes
    ).toArrow()
    return TrigramModel.count(texts_of(sample), sample["label"].combine_chunks())


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the visible text and metadata from raw ``page_id, url, html`` as ``page_id, text, declared, host``."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", HTML_MARKUP_PATTERN, " ").alias("text"),
        F.lower(F.regexp_extract("html", HTML_LANG_PATTERN, 1)).alias("declared"),
        F.regexp_replace(extract_host(F.col("url")), r"\A.*@|:\d*\z", "").alias("host"),
    )


def _score_texts(df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``text`` with its per-language ``log_likelihood`` and text-only probabilities, ``belief``.

    ``belief`` is all zeros for a text without letters.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            log_likelihood, has_letters = model.evidence(texts_of(batch))
            probs = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            probs *= has_letters[:, None] / probs.sum(axis=1, keepdims=True)
            scored = batch.drop_columns("text").append_column(
                "log_likelihood", pa.array(log_likelihood.tolist())
            )
            yield scored.append_column("belief", pa.array(probs.tolist()))

    scores_type = ArrayType(DOUBLE)
    return df.mapInArrow(
        score_batches,
        extend_schema(
            df.drop("text").schema, log_likelihood=scores_type, belief=scores_type
        ),
    )


def _with_host_hierarchy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    host = F.nullif(F.col("host"), F.lit(""))
    return df.select(
        F.struct(*keys).alias("key"),
        "text",
        F.nullif(F.col("declared"), F.lit("")).alias("declared"),
        F.when(host.contains("."), F.substring_index(host, ".", -1)).alias("suffix"),
        F.when(host.contains("."), F.substring_index(host, ".", -2)).alias("domain"),
        host.alias("host"),
    )


def _with_group_probability_sums(scored: DataFrame, num_languages: int) -> DataFrame:
    """Add ``belief`` summed over each of a row's groups as ``<grouping>_mass`` and over all rows as ``corpus_mass``."""

    def sum_vectors(column: str) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0))
                for i in range(num_languages)
            )
        )

    memberships = scored.unpivot("belief", list(GROUPINGS), "grouping", "name")
    totals = memberships.groupBy("grouping", "name").agg(
        sum_vectors("belief").alias("mass"), F.count("*").alias("rows")
    )
    groups = materialize(totals, "groups")
    for grouping in GROUPINGS:
        # The null key never matches, but stays in the lookup so that the join can detect its skew and salt it.
        lookup = (
            groups.where(F.col("grouping") == grouping)
            .drop("grouping")
            .toDF(grouping, f"{grouping}_mass", "rows")
        )
        scored = join_lookup(scored, lookup, [grouping], "left", weight="rows").drop(
            "rows"
        )
    [(corpus_mass,)] = (
        groups.where(F.col("grouping") == "suffix").agg(sum_vectors("mass")).collect()
    )
    return scored.withColumn("corpus_mass", F.lit(corpus_mass))


def _smoothed_group_prior(group: str, parent: Column) -> Column:
    """Return a group's leave-one-out language distribution, smoothed toward ``parent``.

    Falls back to ``parent`` if the group is null or has no other rows.
    """
    mass = F.coalesce(f"{group}_mass", "belief")
    other_mass = F.zip_with(
        mass, "belief", lambda total, row_prob: F.greatest(total - row_prob, F.lit(0.0))
    )
    return normalise_weights(
        F.zip_with(
            other_mass, parent, lambda observed, prior: observed + PRIOR_ROWS * prior
        )
    )


def _posterior(languages: Sequence[str]) -> Column:
    corpus_prior = prior = _smoothed_group_prior(
        "corpus", F.lit([1 / len(languages)] * len(languages))
    )
    for level in HOST_HIERARCHY:
        prior = _smoothed_group_prior(level, prior)

    def build_declared_prior(language: Column, corpus_prob: Column) -> Column:
        weight = F.when(
            F.col("declared").isin(*languages), DECLARED_LANGUAGE_WEIGHT
        ).otherwise(0.0)
        return (
            F.when(language == F.col("declared"), weight).otherwise(0.0)
            + (1 - weight) * corpus_prob
        )

    given_declared = _smoothed_group_prior(
        "declared",
        F.zip_with(F.lit(list(languages)), corpus_prior, build_declared_prior),
    )
    declared_likelihood = F.zip_with(
        given_declared,
        corpus_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    metadata_scores = F.zip_with(
        declared_likelihood, prior, lambda likelihood, prob: F.log(likelihood * prob)
    )
    return softmax(
        F.zip_with(
            "log_likelihood", metadata_scores, lambda text, metadata: text + metadata
        )
    )


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Identify the language of every row of ``text, declared, host``.

    Returns ``keys`` followed by ``language, confidence, text_language, accepted``. ``language`` has the highest
    posterior, reported as ``confidence``, with ties broken by name. ``text_language`` is the text-only prediction.
    Either is ``und`` for a language unknown to the model. A row is ``accepted`` if it has letters and a known language
    with at least ``min_confidence``. Null or empty features are ignored. Duplicate rows are each classified, and each
    contributes to the priors.
    """
    scored = materialize(
        _score_texts(_with_host_hierarchy(df, keys), model), "evidence"
    )
    posteriors = _with_group_probability_sums(scored, len(model.languages)).withColumn(
        "posterior", _posterior(model.languages)
    )
    has_letters = F.array_max("belief") > 0
    predictions = posteriors.withColumns(
        {
            "language": argmax_label(model.languages, F.col("posterior")),
            "confidence": F.array_max("posterior"),
            "text_language": F.when(
                has_letters, argmax_label(model.languages, F.col("belief"))
            ).otherwise(UNDETERMINED),
        }
    )
    accepted = (
        has_letters
        & (F.col("language") != UNDETERMINED)
        & (F.col("confidence") >= min_confidence)
    )
    return predictions.select(
        "key.*", "language", "confidence", "text_language", accepted.alias("accepted")
    )
