"""Shared streaming helpers for starting queries and detecting duplicate keys."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adshelf.session import is_local, temporary_defaults

# Use RocksDB with changelog checkpointing for state that grows with advertisers, products or requests.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


def start_foreach_batch(
    stream: DataFrame, folder: str, on_batch: BatchHandler, output_mode: str = "append"
) -> StreamingQuery:
    """Start a query that calls ``on_batch(batch_df, batch_id)`` per micro-batch, checkpointing under ``folder``.

    After a restart the last batch may be replayed with the same id and rows, so ``on_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(on_batch).start()


def materialize_batch(
    spark: SparkSession, batch_df: DataFrame, folder: str
) -> DataFrame:
    """Write a micro-batch to Parquet, overwriting the previous one, and read it back so that its size is known."""
    batch_df.write.mode("overwrite").parquet(f"{folder}/last_batch")
    return spark.read.schema(batch_df.schema).parquet(f"{folder}/last_batch")


def start_stateful_query(
    stream: DataFrame,
    folder: str,
    on_batch: BatchHandler,
    output_mode: str = "update",
    settings: Mapping[str, str] = LARGE_STATE_SETTINGS,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on a stateful stream. ``on_batch`` may read its rows several times, or not at all.

    Evaluating a batch updates the state, so each batch is fully evaluated exactly once and materialized.
    """
    spark = stream.sparkSession
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        settings = {
            **settings,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(materialize_batch(spark, batch_df, folder), batch_id)

    # A query copies the session's settings when it starts, so they are needed only until then.
    with temporary_defaults(spark, settings):
        return start_foreach_batch(stream, folder, process_batch, output_mode)


def count_occurrences(stream: DataFrame) -> DataFrame:
    """In update mode, emit each distinct row of a batch with its running count (``sightings``) and an ``is_new`` flag.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, while an aggregation combines them map-side.
    The current timestamp is fixed per batch, even on replay, so a row is new if it has only one batch timestamp.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            F.count("*").alias("sightings"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
