"""Tests that core operators return exact results and keep partitions balanced under key skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adshelf.operators import groups
from adshelf.operators.joins import anti_join, fits_broadcast, join_lookup, semi_join
from adshelf.operators.ordering import top_n_per_group, with_row_number
from adshelf.schemas import PRODUCT_CATALOG
from adshelf.session import planned_bytes
from adshelf.sources import balance
from adshelf.sources.tables import Table
from tests.support import (
    to_multiset,
    create_df,
    june,
    get_plan_operators,
    get_physical_plan,
    create_session,
)

ROW_COUNT = 12_000


def skewed_df(spark):
    """Return a DataFrame in which two thirds of the rows have key 0."""
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 500)
    return spark.range(0, ROW_COUNT, numPartitions=16).select(key.alias("key"), "id")


def even_keys_df(spark):
    return spark.range(0, 500, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_join_side_is_broadcast_only_within_threshold(spark):
    small_df = even_keys_df(spark)
    large_df = spark.range(10**6).toDF("key")
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert "_salt" not in get_physical_plan(semi_join(large_df, small_df.select("key")))
    assert "Broadcast" not in get_physical_plan(
        semi_join(large_df, large_df.alias("members"))
    )


def test_semi_join_deduplicates_keys_before_broadcast(spark, base):
    spark.range(5_000_000).select((F.col("id") % 2).alias("key")).write.parquet(
        f"{base}/repeats"
    )
    duplicate_keys_df = spark.read.parquet(f"{base}/repeats")
    assert planned_bytes(duplicate_keys_df) < 2**20 and not fits_broadcast(
        duplicate_keys_df
    )
    matched_df = semi_join(even_keys_df(spark), duplicate_keys_df)
    operators = get_plan_operators(matched_df)
    assert operators.index("HashAggregate") < operators.index("BroadcastExchange")
    assert to_multiset(matched_df) == to_multiset([(0, 0)])


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, base):
    wide_df = spark.range(2000).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 10_000).alias("value")
    )
    wide_df.write.parquet(f"{base}/wide")
    lookup_df = spark.read.parquet(f"{base}/wide")
    assert planned_bytes(lookup_df) < 2**20
    assert "SortMergeJoin" in get_plan_operators(
        join_lookup(skewed_df(spark), lookup_df, ["key"])
    )


@pytest.mark.parametrize("weight", [None, "frequency"])
def test_salted_lookup_evaluates_input_once(large_table_spark, weight):
    call_count = large_table_spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda key: call_count.add(1) or key, "long"
    ).asNondeterministic()
    df = skewed_df(large_table_spark).withColumn("key", counting_udf("key"))
    frequencies_df = (
        skewed_df(large_table_spark).groupBy("key").agg(F.count("*").alias("frequency"))
    )
    lookup_df = even_keys_df(large_table_spark).join(frequencies_df, "key")
    assert (
        max_partition_fraction(join_lookup(df, lookup_df, ["key"], "left", weight))
        < 0.4
    )
    assert call_count.value == ROW_COUNT


def test_salted_semi_join_distributes_identical_rows(large_table_spark):
    df = skewed_df(large_table_spark).drop("id")
    keys_df = even_keys_df(large_table_spark).select("key")
    matched_df = semi_join(df, keys_df.union(keys_df))
    assert to_multiset(matched_df) == to_multiset(df.where("key % 2 = 0"))
    assert to_multiset(anti_join(df, keys_df)) == to_multiset(df.where("key % 2 = 1"))
    assert max_partition_fraction(df.join(keys_df, "key", "left_semi")) > 0.8
    assert max_partition_fraction(matched_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(large_table_spark, how):
    df = skewed_df(large_table_spark)
    lookup_df = even_keys_df(large_table_spark)
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.4


def test_salted_lookup_distributes_null_keys(large_table_spark):
    df = skewed_df(large_table_spark).withColumn("key", F.nullifzero("key"))
    joined_df = join_lookup(df, even_keys_df(large_table_spark), ["key"], "left")
    assert joined_df.count() == ROW_COUNT
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize("keys", [["key"], []])
def test_distributed_row_number_matches_window_function(large_table_spark, keys):
    df = skewed_df(large_table_spark).withColumn("score", F.col("id") % 7)
    order_by = [F.desc("score"), "id"]
    expected_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert to_multiset(with_row_number(df, keys, order_by)) == to_multiset(expected_df)


def test_top_n_is_exact_above_window_group_limit_threshold(spark):
    low_threshold_spark = create_session(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}
    )
    actual, expected = (
        to_multiset(top_n_per_group(skewed_df(session), ["key"], ["id"], 6))
        for session in (low_threshold_spark, spark)
    )
    assert actual == expected


def test_large_write_splits_skewed_date_into_more_partitions_than_salts(
    spark, monkeypatch
):
    monkeypatch.setattr(balance, "planned_bytes", lambda df: 2**40)
    conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    single_day_df = (
        create_session(spark, conf)
        .range(0, 200_000, numPartitions=40)
        .withColumn("date", F.lit(june(2)))
    )
    rebalanced_df = balance.rebalance_by(single_day_df, ["date"]).withColumn(
        "task", F.spark_partition_id()
    )
    num_partitions, id_sum = rebalanced_df.agg(
        F.count_distinct("task"), F.sum("id")
    ).first()
    assert num_partitions > 2 * balance.SALTS and id_sum == sum(range(200_000))


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    advertisers = [f"shop{i:04}" for i in range(2000)]
    chain = [
        (advertiser, slot, f"link{i + slot}")
        for i, advertiser in enumerate(advertisers)
        for slot in (0, 1)
    ]
    star = [(f"star{i:04}", 0, "everywhere") for i in range(3000)]
    catalog = create_df(
        spark,
        PRODUCT_CATALOG,
        random.Random(1).sample(chain + star, 7000) + [("alone", 0, None)],
    )

    materialized_labels = []
    original_materialize = groups.materialize
    monkeypatch.setattr(
        groups,
        "materialize",
        lambda df, label: materialized_labels.append(label)
        or original_materialize(df, label),
    )
    group_sizes_df = (
        groups.find_advertiser_groups(catalog).groupBy("group_id", "group_size").count()
    )
    assert to_multiset(group_sizes_df) == to_multiset(
        [("shop0000", 2000, 2000), ("star0000", 3000, 3000), ("alone", 1, 1)]
    )
    assert materialized_labels.count("merges") <= 15
