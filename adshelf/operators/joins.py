"""Skew-resistant joins for data where one key holds a large share of the rows.

The small side is measured, and broadcast if it is within the session's ``spark.sql.autoBroadcastJoinThreshold``.
Otherwise the join is salted; the result is the same. A row's salt is derived from its input partition id, which also
spreads duplicate rows and does not depend on row order, so partitioning is deterministic across task retries. Both
sides of a salted join are plain shuffles, which lets adaptive query execution split any remaining skewed partitions.

Salting blocks predicate pushdown, so filter before joining.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from adshelf.session import MAX_TASKS, get_shuffle_partitions, source_bytes
from adshelf.sources.files import materialize

MEMBERSHIP_SALTS = 16
MAX_HOT_KEYS = 1000
WORD_BYTES = 8
# Source file bytes per partition of a shuffle hash semi join: for the stream side, and for the replicated build side.
STREAM_PARTITION_BYTES = 2**20
BUILD_PARTITION_BYTES = 2 * 2**20


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(WORD_BYTES)
    return WORD_BYTES + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the session's broadcast threshold.

    This scans ``df``. The planner knows only its file size, which can be smaller by a factor of thousands.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    [(size_bytes,)] = df.agg(
        F.sum(sum(map(_estimate_field_bytes, df.schema), WORD_BYTES))
    ).collect()
    return (size_bytes or 0) <= threshold


def estimate_hash_join_partitions(df: DataFrame, keys_df: DataFrame) -> int:
    """Estimate the shuffle partition count for a ``hashed`` semi join without triggering a Spark job.

    The count scales with ``keys_df`` to bound the size of each hash table. It also scales with ``df``, because partitions
    with fewer keys compress better, but only up to Spark's bypass merge threshold, beyond which a task would buffer all
    of its shuffle output.
    """
    bypass_threshold = int(
        df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    stream_partitions = min(
        source_bytes(df) // STREAM_PARTITION_BYTES, bypass_threshold
    )
    build_partitions = min(
        MEMBERSHIP_SALTS * source_bytes(keys_df) // BUILD_PARTITION_BYTES, MAX_TASKS
    )
    return max(stream_partitions, build_partitions)


def semi_join(
    df: DataFrame, keys_df: DataFrame, skewed: bool = True, hashed: bool = False
) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``, joining on all of its columns. Nulls never match.

    Set ``skewed=False`` to skip salting if every key is known to have few rows. Set ``hashed=True`` if ``df`` is much
    larger than ``keys_df``: a shuffle hash join then holds each task's keys in memory and streams ``df`` without a sort.
    """
    return _membership_join(
        df,
        keys_df.distinct(),
        "left_semi",
        skewed,
        "shuffle_hash" if hashed else "merge",
    )


def anti_join(df: DataFrame, keys_df: DataFrame, skewed: bool = True) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``, the complement of ``semi_join``."""
    return _membership_join(df, keys_df.distinct(), "left_anti", skewed)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    weight: Column | str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per key, using an ``inner`` or ``left`` join.

    The lookup may be as large as ``df``, so only hot keys are salted and have their lookup row replicated.
    A lookup row's ``weight`` is proportional to its key's row count. If omitted, ``df`` is materialized and counted by key.

    ``df`` is computed once. ``lookup`` is read several times, so it should be a materialized table.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(join_keys), how)

    key_hash = F.xxhash64(*join_keys)
    if weight is None:
        df = materialize(df, "rows")
        weights = df.groupBy(key_hash).count()
    else:
        weights = lookup.select(key_hash, weight)
    hot_keys = _find_hot_keys(weights.toDF("_hot_key", "weight"))

    def add_salt_counts(side: DataFrame) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
        ).drop("_hot_key")

    return _salted_join(
        add_salt_counts(df),
        add_salt_counts(lookup),
        join_keys,
        F.coalesce("_salts", F.lit(1)),
        how,
    ).drop("_salts")


def _find_hot_keys(weights: DataFrame) -> DataFrame:
    """Return the top keys by weight, with proportional ``_salts`` from a budget of twice the shuffle partition count."""
    num_partitions = get_shuffle_partitions(weights.sparkSession)
    top_keys = (
        weights.where("weight > 0")
        .orderBy(F.desc("weight"), "_hot_key")
        .limit(min(num_partitions, MAX_HOT_KEYS))
    )
    keys_with_total = top_keys.agg(
        F.collect_list(F.struct("*")).alias("keys"), F.sum("weight").alias("total")
    )
    num_salts = F.least(
        F.ceil(2 * num_partitions * F.sum(F.col("weight") / F.col("total"))),
        F.lit(num_partitions),
    ).cast("int")
    return (
        keys_with_total.select(F.inline("keys"), "total")
        .groupBy("_hot_key")
        .agg(num_salts.alias("_salts"))
    )


def _membership_join(
    df: DataFrame, keys_df: DataFrame, how: str, skewed: bool, hint: str = "merge"
) -> DataFrame:
    if fits_broadcast(keys_df):
        joined = df.join(F.broadcast(keys_df), keys_df.columns, how)
    elif not skewed:
        joined = df.join(keys_df.hint(hint), keys_df.columns, how)
    else:
        # The key table is relatively small and narrow, so replicating it is cheaper than a pass to find hot keys.
        num_salts = F.lit(
            min(MEMBERSHIP_SALTS, get_shuffle_partitions(df.sparkSession))
        )
        joined = _salted_join(df, keys_df, keys_df.columns, num_salts, how, hint)
    return joined.select(*df.columns)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    num_salts: Column,
    how: str,
    hint: str = "merge",
) -> DataFrame:
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # The lookup was measured as too large, so the hint stops the planner from broadcasting it based on file size.
    return salted_df.join(
        replicated_lookup.hint(hint), [*join_keys, "_salt"], how
    ).drop("_salt")
