"""Initial pivot selection and region assignment for the Jaccard similarity join.

Pivots sampled from the whole corpus do not partition it: almost every text is at distance 1 from all of them, falls in
every window, and would be replicated to every region. The initial pivots come from prefix filtering instead. A
shingle's pivot is the smallest ID of the documents containing it, and a document is assigned to the regions of its
rarest shingles' pivots. At a 75% similarity threshold, two matching sets always share a shingle from their rarest
quarter, so they share a region and no match is missed. Documents whose rarest shingles occur nowhere else, which make
up most of a corpus, are not assigned to any region.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adshelf.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    find_run_starts,
    rebatch_by_text_size,
    texts_of,
)
from adshelf.llm.shingles import JaccardMetric
from adshelf.session import get_shuffle_partitions

POSTINGS_PER_BUCKET = 1_000_000
# A shingle is hot if its document frequency reaches HOT_HOLDERS, counting only batches where it occurs at least
# REPEATS_IN_SLICE times. Only the most frequent hot shingles are collected.
REPEATS_IN_SLICE = 4
HOT_HOLDERS = 1_000
MOST_HOT_SHINGLES = 100_000


class HotShingles(NamedTuple):
    """Shingles too frequent for a single task, sorted by key, with precomputed document frequencies and pivots.

    A key is the low 32 bits of a shingle's hash. Colliding shingles are treated as one, which can only add candidates.
    """

    keys: np.ndarray
    holders: np.ndarray
    pivots: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hot ``keys`` and their indices in this table."""
        indices = np.searchsorted(self.keys, keys)
        is_hot = np.append(self.keys, -1)[indices] == keys
        return is_hot, indices[is_hot]


def _group_postings(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each key's document count and minimum document ID, and all IDs sorted by key."""
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    keys = (packed >> 32).astype(np.uint32)
    doc_ids = doc_ids[packed.astype(np.uint32)]
    starts = find_run_starts(keys)
    return (
        keys[starts],
        np.diff(starts, append=len(keys)),
        np.minimum.reduceat(doc_ids, starts),
        doc_ids,
    )


def _build_postings(
    batch: pa.RecordBatch, metric: JaccardMetric
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, sizes = metric.sets(texts_of(batch))
    return hashes, np.repeat(batch["doc_id"].fill_null(0).to_numpy(), sizes), sizes


def count_shingles(texts: DataFrame, metric: JaccardMetric) -> DataFrame:
    """Return shingle counts as ``doc_id, key, amount``.

    Where ``key`` is null, ``amount`` is the row's shingle set size. Otherwise it is the document frequency of a
    repeated key within one batch.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "key", "amount"]
        for batch in rebatch_by_text_size(batches):
            hashes, doc_ids, sizes = _build_postings(batch, metric)
            keys, doc_freqs, pivots, _ = _group_postings(
                hashes.astype(np.uint32), doc_ids
            )
            repeated = doc_freqs >= REPEATS_IN_SLICE
            yield pa.record_batch(
                [batch["doc_id"], pa.nulls(len(batch), pa.int64()), sizes], names
            )
            yield pa.record_batch(
                [
                    pivots[repeated],
                    keys[repeated].astype(np.int64),
                    doc_freqs[repeated],
                ],
                names,
            )

    return texts.mapInArrow(count_batches, "doc_id long, key long, amount long")


def _collect_hot_shingles(counts: DataFrame) -> HotShingles:
    hot_df = (
        counts.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum("amount").alias("holders"), F.min("doc_id").alias("pivot"))
        .where(F.col("holders") >= HOT_HOLDERS)
        .orderBy(F.desc("holders"), "key")
        .limit(MOST_HOT_SHINGLES)
    )
    keys, doc_freqs, pivots = (
        column.to_numpy() for column in hot_df.toArrow().sort_by("key").columns
    )
    return HotShingles(keys.astype(np.uint32), doc_freqs, pivots)


def _count_shared_shingles(
    texts: DataFrame, metric: JaccardMetric, hot_shingles: HotShingles, buckets: int
) -> DataFrame:
    """Count each document's shared shingles by rarity and pivot, returning ``doc_id, rarity, pivot, amount``.

    Postings are shuffled in packed blocks and bucketed by shingle, which co-locates all documents containing it. Hot
    shingles are already aggregated, so they are bucketed by document instead. ``rarity`` is the document frequency on
    a logarithmic scale.
    """

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, doc_ids, _ = _build_postings(batch, metric)
            keys = hashes.astype(np.uint32)
            bucket = (
                np.where(
                    hot_shingles.find(keys)[0], doc_ids, (hashes >> 32).astype(np.int64)
                )
                % buckets
            )
            order = np.argsort(
                bucket.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            starts = find_run_starts(bucket[order])
            blocks = (
                to_binary_array(column[order], np.append(starts, len(order)))
                for column in (keys, doc_ids)
            )
            yield pa.record_batch(
                [bucket[order[starts]].astype(np.int32), *blocks],
                ["bucket", "keys", "doc_ids"],
            )

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        keys, doc_ids = (
            to_byte_buffer(blocks[name].combine_chunks())[0]
            for name in ("keys", "doc_ids")
        )
        keys, local_counts, pivots, doc_ids = _group_postings(
            keys.view(np.uint32), doc_ids.view(np.int64)
        )
        is_hot, hot_indices = hot_shingles.find(keys)
        doc_freqs = local_counts.copy()
        doc_freqs[is_hot], pivots[is_hot] = (
            hot_shingles.holders[hot_indices],
            hot_shingles.pivots[hot_indices],
        )
        is_shared = doc_freqs > 1
        shingle_stats = {
            "rarity": np.log2(doc_freqs[is_shared] - 1).astype(np.int32),
            "pivot": pivots[is_shared],
        }
        stat_columns = {
            name: np.repeat(values, local_counts[is_shared])
            for name, values in shingle_stats.items()
        }
        postings = pa.table(
            {"doc_id": doc_ids[np.repeat(is_shared, local_counts)], **stat_columns}
        )
        counts = postings.group_by(postings.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.rename_columns({"count_all": "amount"})

    blocks = texts.mapInArrow(
        bucket_postings, "bucket int, keys binary, doc_ids binary"
    )
    partitioned = blocks.repartitionById(
        get_shuffle_partitions(texts.sparkSession), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(
        aggregate_bucket, "doc_id long, rarity int, pivot long, amount long"
    )


def build_seed_regions(
    texts: DataFrame, counts: DataFrame, metric: JaccardMetric
) -> DataFrame:
    """Assign documents to regions so that every matching pair shares at least one.

    Returns ``region, doc_id, size``. ``counts`` is the output of ``count_shingles``.
    """
    sizes = counts.where(F.col("key").isNull()).select("doc_id", "amount").dropna()
    [(num_postings,)] = sizes.agg(F.sum("amount")).collect()
    buckets = (
        max(
            (num_postings or 0) // POSTINGS_PER_BUCKET,
            get_shuffle_partitions(texts.sparkSession),
        )
        | 1
    )
    shared = _count_shared_shingles(
        texts.where(F.col("doc_id").isNotNull()),
        metric,
        _collect_hot_shingles(counts),
        buckets,
    )

    doc_window = Window.partitionBy("doc_id")
    frequency_window = doc_window.orderBy(F.desc_nulls_last("rarity"), F.desc("pivot"))
    is_size_row = F.col("pivot").isNull()
    return (
        shared.unionByName(sizes, allowMissingColumns=True)
        .groupBy("doc_id", "rarity", "pivot")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("as_common", F.sum("amount").over(frequency_window))
        .withColumn(
            "size", F.max(F.when(is_size_row, F.col("amount"))).over(doc_window)
        )
        .where(
            ~is_size_row & (100 * F.col("as_common") >= metric.percent * F.col("size"))
        )
        .select(F.col("pivot").alias("region"), "doc_id", "size")
        .distinct()
    )
