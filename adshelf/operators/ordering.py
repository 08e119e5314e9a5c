"""Top-N selection and row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.sources.files import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies the limit within each task before the shuffle, so a task emits at most ``n`` rows per group.
    This only happens up to ``windowGroupLimitThreshold``; larger limits fall back to ``with_row_number``.
    """
    if n < 1:
        raise ValueError(f"a list needs at least one place, not {n}")
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = with_row_number(df, keys, order_by, output_col).where(
            F.col(output_col) <= n
        )
        return top_rows.withColumn(output_col, F.col(output_col).cast("int"))
    numbered = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.where(F.col(output_col) <= n)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group of non-null ``keys``, or globally if ``keys`` is empty.

    A window function would sort each group in a single task. Range partitioning instead splits a large group across
    consecutive partitions, each offset by the group's row count in the preceding ones. Range bounds are sampled, so
    the sorted rows are materialized once to give both downstream reads the same partitioning.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_piece": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    )
    join_keys = [*keys, "_piece"]
    cumulative_window = Window.partitionBy(*keys).orderBy("_piece")
    offsets = (
        sorted_df.groupBy(*join_keys)
        .agg(F.count("*").alias("_rows"), F.max("_position").alias("_last_position"))
        .select(
            *join_keys,
            (F.sum("_rows").over(cumulative_window) - F.col("_last_position")).alias(
                "_shift"
            ),
        )
    )
    return sorted_df.join(offsets, join_keys).select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )
