"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence is scored by its most toxic word, so this is a multiple-instance SVM (Andrews, Tsochantaridis and Hofmann,
2002): all words of a clean sentence are negative examples, and the top-scoring word of a toxic one (the witness) is a
positive example. Labelled texts may have many sentences. All sentences of a clean text are clean. In a toxic text, the
few top-scoring sentences count as toxic, and training alternates between selecting them and fitting the SVM.

A text is scored by its most toxic passage, so surrounding clean text cannot dilute it. The score is a logistic function
of the count and fraction of high-margin words in that passage, fitted on held-out texts.
Training reads a bounded sample; scoring reads every word of every text, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_starts,
    rebatch_by_text_size,
    texts_of,
)
from adshelf.llm.samples import sample_training_documents
from adshelf.llm.sentences import Sentences
from adshelf.llm.string_kernel import NUM_FEATURES, Spectra, fit_kernel_svm

SAMPLE_DOCUMENTS = 4_000
SAMPLE_BYTES = 8 * 2**20
THRESHOLD = 0.3

NUM_FOLDS = 3
NUM_TRAINING_ROUNDS = 3
NUM_LANDMARKS = 512
NUM_CLEAN_EXAMPLES = 3_000
TOXIC_SENTENCE_SHARE = 0.1
MARGIN_COST = 1.0
# Data augmentation: each toxic word gets down-weighted variants with this character inserted at each inner position.
INSERTION_CHAR = "_"
INSERTION_SHARE = 0.5
# Additive smoothing: the mass a subsequence needs before its association with toxic texts outweighs the prior.
CUE_PRIOR = 0.3
MARGIN_SHARPNESS = 8.0
PASSAGE_WORDS = 512
WORD_UNITS = 2**30
CALIBRATION_RIDGE = 0.1
CALIBRATION_STEPS = 30


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _build_calibration_features(
    sentences: Sentences, margins: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return an intercept and the log-scaled count and fraction of toxic words in each text's most toxic passage."""
    lengths = np.bincount(sentences.text, minlength=num_texts)
    max_counts = np.zeros(num_texts)
    # Use fixed-point prefix sums so that rounding errors from earlier texts cannot affect a text's score.
    prefix_sums = lengths_to_offsets(
        np.rint(WORD_UNITS * _sigmoid(MARGIN_SHARPNESS * margins)).astype(np.int64)[
            sentences.word
        ]
    )
    ends = np.arange(1, len(prefix_sums))
    starts = np.maximum(
        ends - PASSAGE_WORDS, lengths_to_starts(lengths)[sentences.text]
    )
    np.maximum.at(
        max_counts,
        sentences.text,
        (prefix_sums[ends] - prefix_sums[starts]) / WORD_UNITS,
    )
    fractions = max_counts / np.clip(lengths, 1, PASSAGE_WORDS)
    return np.column_stack(
        [np.ones(num_texts), np.log1p(max_counts), np.log1p(PASSAGE_WORDS * fractions)]
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """SVM ``weights`` and the ``calibration`` coefficients that map a text's margins to its score."""

    weights: np.ndarray
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and its most toxic word, or None if no word has a positive margin."""
        sentences = Sentences.of(texts)
        margins = Spectra.of(sentences.vocabulary).margins(self.weights)
        witnesses = np.full(len(texts), None)
        positions = sentences.worst_words(margins, sentences.text)
        positions = positions[margins[sentences.word[positions]] > 0]
        witnesses[sentences.text[positions]] = sentences.vocabulary[
            sentences.word[positions]
        ]
        return (
            _sigmoid(
                _build_calibration_features(sentences, margins, len(texts))
                @ self.calibration
            ),
            witnesses,
        )


def _count_texts_per_word(sentences: Sentences, positions: np.ndarray) -> np.ndarray:
    """Return the document frequency of each vocabulary word, counting only occurrences at ``positions``."""
    vocab_size = len(sentences.vocabulary)
    pairs, _ = np.unique(
        sentences.text[positions] * vocab_size + sentences.word[positions],
        return_counts=True,
    )
    return np.bincount(pairs % vocab_size, minlength=vocab_size)


def _compute_initial_scores(
    spectra: Spectra, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by how overrepresented its subsequences are in toxic texts.

    The log ratio is squared so that one strongly predictive stem outweighs the many weak signals of a long, rare word.
    """
    observed = spectra.combine(toxic_counts)
    expected = spectra.combine(toxic_counts + clean_counts) * (
        toxic_counts.sum() / (toxic_counts + clean_counts).sum()
    )
    return spectra.dot(
        np.log((observed + CUE_PRIOR) / (expected + CUE_PRIOR)).clip(min=0) ** 2
    )


def _count_witnesses(
    sentences: Sentences, scores: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Count, for each word, the toxic texts in which it is the witness of one of the top-scoring sentences."""
    positions = sentences.worst_words(scores, sentences.sentence)
    positions = positions[is_toxic[sentences.text[positions]]]
    positions = positions[
        np.lexsort([-scores[sentences.word[positions]], sentences.text[positions]])
    ]
    counts = np.bincount(sentences.text[positions])
    is_selected = concat_ranges(
        np.zeros_like(counts), counts
    ) <= TOXIC_SENTENCE_SHARE * np.repeat(counts, counts)
    return _count_texts_per_word(sentences, positions[is_selected])


def _top_k_indices(values: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    indices = np.flatnonzero(eligible)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _fit_word_classifier(
    sentences: Sentences, spectra: Spectra, is_toxic: np.ndarray, is_clean: np.ndarray
) -> np.ndarray:
    """Fit the SVM on the texts in either mask. Negative examples are the most frequent clean words plus hard negatives."""
    vocabulary = sentences.vocabulary
    toxic_counts, clean_counts = (
        _count_texts_per_word(sentences, mask[sentences.text])
        for mask in (is_toxic, is_clean)
    )
    if not toxic_counts.any() or not clean_counts.any():
        return np.zeros(NUM_FEATURES, np.float32)
    scores = _compute_initial_scores(spectra, toxic_counts, clean_counts)
    negatives = _top_k_indices(
        clean_counts, clean_counts, NUM_CLEAN_EXAMPLES // NUM_TRAINING_ROUNDS
    )
    for _ in range(NUM_TRAINING_ROUNDS):
        witness_counts = _count_witnesses(sentences, scores, is_toxic)
        positives = _top_k_indices(witness_counts, witness_counts, NUM_LANDMARKS // 2)
        hard_negatives = _top_k_indices(
            scores, clean_counts, NUM_CLEAN_EXAMPLES // NUM_TRAINING_ROUNDS
        )
        negatives = np.union1d(negatives, hard_negatives)
        examples = [
            (word, -1, count)
            for word, count in zip(vocabulary[negatives], clean_counts[negatives])
        ]
        for word, sample_weight in zip(
            vocabulary[positives], witness_counts[positives]
        ):
            variants = (
                word[:i] + INSERTION_CHAR + word[i:] for i in range(1, len(word))
            )
            examples += [
                (word, 1, sample_weight),
                *(
                    (variant, 1, INSERTION_SHARE * sample_weight / len(word))
                    for variant in variants
                ),
            ]
        words, labels, sample_weight = zip(*examples)
        landmarks = vocabulary[
            np.union1d(positives, hard_negatives[: NUM_LANDMARKS - len(positives)])
        ]
        weights = fit_kernel_svm(
            words, np.array(labels), MARGIN_COST * np.array(sample_weight), landmarks
        )
        scores = spectra.margins(weights)
    return weights


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit a logistic regression, shifting its intercept from the sample's class balance to ``toxic_prior``."""
    ridge = CALIBRATION_RIDGE * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    if 0 < is_toxic.sum() < len(is_toxic):
        for _ in range(CALIBRATION_STEPS):
            probabilities = _sigmoid(features @ coefficients)
            hessian = (
                features.T * (probabilities * (1 - probabilities)) @ features + ridge
            )
            coefficients += np.linalg.solve(
                hessian, features.T @ (is_toxic - probabilities) - ridge @ coefficients
            )
        coefficients[0] -= np.log(is_toxic.sum() / (~is_toxic).sum())
    coefficients[0] += np.log(toxic_prior / (1 - toxic_prior))
    return coefficients


def _fit_sample(
    texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float
) -> ToxicityModel:
    """Fit one SVM per fold and calibrate on the out-of-fold predictions.

    The final weights average the mean fold model with an SVM fitted on all texts, reducing overfitting to any one text.
    """
    sentences = Sentences.of(texts)
    spectra = Spectra.of(sentences.vocabulary)
    folds = (
        np.argsort(np.lexsort([np.random.default_rng(0).random(len(texts)), is_toxic]))
        % NUM_FOLDS
    )
    fold_weights = [
        _fit_word_classifier(
            sentences, spectra, is_toxic & (folds != f), ~is_toxic & (folds != f)
        )
        for f in range(NUM_FOLDS)
    ]
    features = np.array(
        [
            _build_calibration_features(sentences, spectra.margins(weights), len(texts))
            for weights in fold_weights
        ]
    )
    calibration = _calibrate(
        features[folds, np.arange(len(texts))], is_toxic, toxic_prior
    )
    return ToxicityModel(
        (
            _fit_word_classifier(sentences, spectra, is_toxic, ~is_toxic)
            + sum(fold_weights) / NUM_FOLDS
        )
        / 2,
        calibration,
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on sentences or longer texts sampled by ``sample_training_documents``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other labels are ignored. If either class is missing, the model
    scores every text with the smoothed fraction of toxic labels.
    """
    labels = labels.where(F.col("label").isin(0, 1))
    [(toxic_prior,)] = labels.agg(
        (F.count_if(F.col("label") == 1) + 0.1) / (F.count("*") + 1)
    ).collect()
    sample = (
        sample_training_documents(documents, labels, sample_documents, sample_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit_sample(texts_of(sample), sample["label"].to_numpy() == 1, toxic_prior)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted, witness`` for every row, including duplicates and null ids.

    Each row is scored on its text alone. ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if
    it is at least ``threshold``. ``witness`` is the word with the highest positive margin, if any; ties go to the first
    occurrence. A null or empty text has no witness.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            scores, witnesses = model.score(texts_of(batch))
            columns = [batch["doc_id"], scores, pa.array(witnesses, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "score", "witness"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    scored = texts.mapInArrow(
        score_batches, "doc_id long, score double, witness string"
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "witness",
    )
