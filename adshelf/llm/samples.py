"""Size-limited stratified sampling of labelled documents for fitting classifiers."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.functions.draws import Draws
from adshelf.sources.files import materialize

MAX_LABELS = 256
MIN_DOCUMENTS = 16


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample ``doc_id, label, text`` for up to ``max_documents`` documents, totalling at most ``max_bytes`` of text.

    ``labels`` has columns ``doc_id, label``. The sample is balanced across labels as far as their sizes allow. Sampling
    hashes the ids, so it is deterministic. Documents without a label or text are excluded, as is any document larger
    than a sixteenth of ``max_bytes``. Raises ``ValueError`` if there are more than 256 distinct labels.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    class_size = (
        F.create_map(*(F.lit(value) for row in label_counts for value in row))[
            F.col("label")
        ]
        if label_counts
        else F.lit(1)
    )
    sort_key = (Draws.keyed(0, "doc_id").uniform() * class_size).alias("turn")
    sampled_labels = (
        labels.select("*", sort_key)
        .distinct()
        .orderBy("turn", "doc_id", "label")
        .limit(max_documents)
    )

    text_bytes = F.octet_length("text")
    eligible_df = documents.select("doc_id", "text").where(
        text_bytes.between(1, max_bytes // MIN_DOCUMENTS)
    )
    labelled_df = (
        eligible_df.join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumn("size", text_bytes)
    )
    sample_df = materialize(labelled_df, "sample")
    sorted_rows = sorted(sample_df.select("turn", "size").collect())
    keys_in_budget = [
        row.turn
        for row, total in zip(sorted_rows, accumulate(row.size for row in sorted_rows))
        if total <= max_bytes
    ]
    return sample_df.where(F.col("turn") <= max(keys_in_budget, default=-1.0)).select(
        "doc_id", "label", "text"
    )
