"""Skew-aware repartitioning for writes, so low-volume days produce few files and high-volume days produce many.

Adaptive execution sizes tasks by compressed shuffle bytes, so it underestimates partitions with millions of duplicate
rows. Only small writes rely on it alone.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.session import (
    MAX_TASKS,
    planned_bytes,
    get_shuffle_partitions,
    source_bytes,
)

SMALL_WRITE_BYTES = 16 * 2**20
BYTES_PER_TASK = 32 * 2**20
# Maximum source bytes per core for which a write can be sorted with a fixed number of tasks.
SORTED_BYTES_PER_CORE = 4 * 2**20
SALTS = 8
BUSY_ROWS = 500_000
# Minimum salt buckets per BUSY_ROWS rows of a hot key, so that one task can safely receive several buckets.
BUSY_PARTS = 16


def _estimate_write_tasks(df: DataFrame) -> int | None:
    """Estimate the number of tasks needed to write ``df``, or return None for a small write."""
    spark = df.sparkSession
    size_bytes = planned_bytes(df)
    if size_bytes <= SMALL_WRITE_BYTES:
        return None
    return min(
        max(size_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int | None:
    """Estimate one task per ``bytes_per_task`` of source data, or return None if one task per core is enough."""
    num_tasks = min(source_bytes(df) // bytes_per_task, MAX_TASKS)
    return (
        num_tasks
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], bytes_per_task: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` before a fan-out step, so larger inputs produce more tasks, not larger ones."""
    num_tasks = estimate_task_count(df, bytes_per_task)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def _count_hot_keys(
    df: DataFrame, column: str, weight: str | None = None
) -> dict[object, int]:
    count = F.sum(weight) if weight else F.count("*")
    return dict(
        df.groupBy(column)
        .agg(count.alias("count"))
        .where(F.col("count") > BUSY_ROWS)
        .collect()
    )


def is_hot_key(df: DataFrame, column: str) -> Column:
    """Return a predicate matching values of ``column`` with too many rows for one task. Triggers a count job."""
    hot_keys = _count_hot_keys(df, column)
    in_hot_keys = F.col(column).isin([key for key in hot_keys if key is not None])
    return (
        F.when(F.col(column).isNull(), None in hot_keys).otherwise(in_hot_keys)
        if hot_keys
        else F.lit(False)
    )


def compute_salt_buckets(
    df: DataFrame, column: str, weight: str | None = None
) -> Column:
    """Return the number of salt buckets for each non-null value of ``column``: one unless it is a hot key.

    Triggers a job to count the rows of ``df``, weighted by the ``weight`` column if given.
    """
    # Powers of two limit the expression to a few set lookups, regardless of the number of hot keys.
    keys_by_buckets = defaultdict(list)
    for key, count in _count_hot_keys(df, column, weight).items():
        keys_by_buckets[2 ** (BUSY_PARTS * count // BUSY_ROWS).bit_length()].append(key)
    return F.coalesce(
        *(
            F.when(F.col(column).isin(keys_by_buckets[n]), n)
            for n in sorted(keys_by_buckets)
        ),
        F.lit(1),
    )


def presort_and_repartition(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Sort each partition by ``sort_columns`` to improve shuffle compression, then repartition by ``keys``."""
    # Spark eliminates a sort before a shuffle unless an operator in between depends on row order.
    sorted_df = df.sortWithinPartitions(*sort_columns).where(
        F.monotonically_increasing_id() >= 0
    )
    return sorted_df.repartition(*keys)


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` by ``columns``, so each key spans a few partitions, or as many as its size requires."""
    num_tasks = _estimate_write_tasks(df)
    if num_tasks is None:
        return df.hint("rebalance", *columns)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % SALTS)
    if num_tasks <= 3 * SALTS and not estimate_task_count(df, SORTED_BYTES_PER_CORE):
        # Salting alone splits a key with a third of all rows into buckets no larger than an average task.
        return salted_df.repartition(num_tasks, *columns, "_salt").drop("_salt")
    return salted_df.hint("rebalance", *columns, "_salt").drop("_salt")


def sort_globally(
    df: DataFrame, sort_key: Column, min_tasks: int, max_tasks: int
) -> DataFrame:
    """Sort ``df`` within and across range partitions of roughly equal size.

    The input partition ID is a secondary range key, so a hot key can be split even if its rows are duplicates.
    """
    num_tasks = max(
        _estimate_write_tasks(df)
        or min(SALTS, df.sparkSession.sparkContext.defaultParallelism),
        min_tasks,
    )
    ranged_df = df.withColumn("_salt", F.spark_partition_id()).repartitionByRange(
        min(num_tasks, max_tasks), sort_key, "_salt"
    )
    return ranged_df.drop("_salt").sortWithinPartitions(sort_key)
