"""A naive Bayes domain classifier for documents, using only DataFrame operations for training and inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.columns import softmax, text_or_empty
from adshelf.llm.samples import sample_training_documents
from adshelf.sources.files import materialize

SAMPLE_DOCUMENTS = 4_000
SAMPLE_BYTES = 16 * 2**20
VOCABULARY_SIZE = 30_000
PSEUDO_COUNT = 0.5
# Fallback domain for a classifier trained without any labelled documents.
UNKNOWN_DOMAIN = "unknown"


def _explode_word_hashes(df: DataFrame, key_col: str) -> DataFrame:
    """Explode text into ``key_col``, ``place`` and hashed ``word``. Every row emits position 0, possibly a null word."""
    words_df = df.select(
        key_col,
        F.posexplode_outer(F.split(text_or_empty(), r"\s")).alias("place", "word"),
    )
    return words_df.withColumn("word", F.when(F.col("word") != "", F.xxhash64("word")))


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """A model whose ``weights`` hold a log probability per domain (``in_<index>``) for each vocabulary ``word``."""

    domains: tuple[str, ...]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels_df: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> "DomainClassifier":
        """Fit on the most frequent words of a training sample. ``labels_df`` maps ``doc_id`` to a domain ``label``."""
        sample_df = sample_training_documents(
            documents, labels_df, sample_documents, sample_bytes
        )
        domains = tuple(
            sorted(row.label for row in sample_df.select("label").distinct().collect())
        ) or (UNKNOWN_DOMAIN,)
        columns = [f"in_{index}" for index in range(len(domains))]
        domain_counts = (
            F.count_if(F.col("label") == domain).alias(name)
            for domain, name in zip(domains, columns)
        )
        counts_df = (
            _explode_word_hashes(sample_df, "label")
            .dropna()
            .groupBy("word")
            .agg(F.count("*").alias("uses"), *domain_counts)
        )
        vocabulary_df = materialize(
            counts_df.orderBy(F.desc("uses"), "word").limit(vocabulary_size),
            "vocabulary",
        )
        smoothed = [F.col(name) + PSEUDO_COUNT for name in columns]
        [totals] = vocabulary_df.agg(*map(F.sum, smoothed)).collect()
        weights = (
            F.log(count / (total or 1)).alias(name)
            for name, count, total in zip(columns, smoothed, totals)
        )
        return cls(domains, vocabulary_df.select("word", *weights))

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """Return the word count (``n_tokens``) and domain ``posterior`` per ``doc_id``, uniform if no word is known.

        Words are strongly correlated, so log likelihoods are divided by the square root of the known word count. Rows
        with the same id, including null, are averaged into one document. Word scores are summed before the shuffle.
        """
        columns = self.weights.columns[1:]
        num_rows = F.count_if(F.col("place") == 0)
        num_known = F.count(columns[0])
        scores = (
            F.coalesce(
                F.try_divide(F.sum(name), F.sqrt(num_known * num_rows)), F.lit(0.0)
            )
            for name in columns
        )
        scores_df = (
            _explode_word_hashes(documents, "doc_id")
            .join(F.broadcast(self.weights), "word", "left")
            .groupBy("doc_id")
            .agg(
                F.floor(F.count("word") / num_rows).alias("n_tokens"),
                F.array(*scores).alias("evidence"),
            )
        )
        return scores_df.select(
            "doc_id", "n_tokens", softmax(F.col("evidence")).alias("posterior")
        )
