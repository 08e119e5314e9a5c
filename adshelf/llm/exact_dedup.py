"""Incremental exact deduplication against a persistent index of text digests."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.llm.columns import text_or_empty
from adshelf.operators.frames import union_all
from adshelf.operators.joins import join_lookup
from adshelf.session import get_shuffle_partitions, temporary_defaults
from adshelf.sources import files
from adshelf.sources.files import materialize

# Lets Spark use the sort order of single-file buckets. Otherwise it sorts the index for every join.
BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def _deduplicate_by_digest(batch: DataFrame) -> DataFrame:
    """Return one row per digest, materialized so Spark cannot push the anti-join down and shuffle every duplicate."""
    deduped_df = batch.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return materialize(deduped_df, "offered")


@dataclass(frozen=True)
class DigestIndex:
    """An index with one ``digest, keep_id`` row per distinct text, stored as Parquet bucketed and sorted by digest.

    Bucketing lets a sort-merge join shuffle only the incoming digests, regardless of the index size. Each batch adds a
    file to every bucket, and multi-file buckets must be sorted on read, so periodically switch to a ``compacted``
    index. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int | None = None
    ) -> "DigestIndex":
        """Open or create the index at ``path``. ``buckets`` is fixed at creation (default: shuffle partition count)."""
        if buckets is not None and buckets < 1:
            raise ValueError(f"an index needs at least one bucket, not {buckets}")
        metadata_path = f"{path}/buckets"
        # A crash right after creating the file leaves it empty. No digests have been stored at that point.
        if not files.exists(spark, metadata_path) or not files.read_text(
            spark, metadata_path
        ):
            files.make_folder(spark, f"{path}/digests")
            files.write_text(
                spark, metadata_path, str(buckets or get_shuffle_partitions(spark))
            )
        return cls(spark, path, int(files.read_text(spark, metadata_path)))

    def deduplicate(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Index batches of ``doc_id, text`` in order and return a deduplication decision for each row.

        An already indexed text keeps its existing document; for a new text, the largest ``doc_id`` in the batch is
        kept. Texts must match exactly, except that null equals empty. The result has one row per input row:
        ``doc_id``, ``keep_id``, ``group_size`` (input rows with that text, including duplicates), ``kept`` and
        ``text_sha256``. Rows with a null id are never kept. The operation is idempotent, so retries are safe.
        """
        digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
        digest_dfs = [
            materialize(documents.select("doc_id", digest), "digests")
            for documents in batches
        ]
        if not digest_dfs:
            raise ValueError(
                "there must be at least one delivery, though it may be empty"
            )
        deduped_dfs = list(map(_deduplicate_by_digest, digest_dfs))
        with self._registered() as table:
            for deduped_df in deduped_dfs:
                self._unseen(table, deduped_df).write.insertInto(table)
            sizes_df = (
                union_all(deduped_dfs)
                .groupBy("digest")
                .agg(F.sum("group_size").alias("group_size"))
            )
            groups_df = materialize(
                self._merged_with(table, sizes_df, "left"), "groups"
            )
        return join_lookup(
            union_all(digest_dfs), groups_df, ["digest"], weight="group_size"
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a copy to ``path`` with one sorted file per bucket, so joins need not shuffle or sort it.

        Pass a larger ``buckets`` to rebucket a growing index. The source index is not modified. Retrying an interrupted
        call appends only the missing digests.
        """
        new_index = DigestIndex.open(self.spark, path, buckets or self.buckets)
        with self._registered() as source, new_index._registered() as target:
            new_index._unseen(target, self.spark.table(source)).write.insertInto(target)
        return new_index

    def _unseen(self, table: str, incoming_df: DataFrame) -> DataFrame:
        """Return digests not yet indexed, with one partition per bucket so an append adds one file to each."""
        return self._merged_with(
            table, incoming_df.select("digest", "keep_id").dropna(), "left_anti"
        )

    def _merged_with(self, table: str, digests_df: DataFrame, how: str) -> DataFrame:
        return digests_df.repartition(self.buckets, "digest").join(
            self.spark.table(table).hint("merge"), "digest", how
        )

    @contextmanager
    def _registered(self) -> Iterator[str]:
        """Temporarily register an external table so Spark knows the bucketing. Dropping it preserves the files."""
        table = f"digest_index_{uuid.uuid4().hex}"
        location = f"{self.path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            with temporary_defaults(self.spark, BUCKET_ORDERING_CONF):
                yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
