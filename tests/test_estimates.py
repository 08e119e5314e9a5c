"""Tests comparing sketch-based estimates with exact counts."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adshelf import Traffic
from adshelf.operators import sketches
from adshelf.queries import shared_sql as sql
from tests.support import query_duckdb, june


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    day = F.date_add(F.lit(june(1)), (F.col("id") % 7).cast("int")).alias("date")
    product = (F.col("id") % 200_000).cast("string").alias("product_id")
    views = spark.range(600_000).select(F.lit("A").alias("advertiser_id"), product, day)
    daily_sketches = sketches.build_daily_product_sketches(Traffic.of(views))
    assert max(len(row.sketch) for row in daily_sketches.collect()) < 17_000
    assert sketches.estimate_product_reach(
        daily_sketches, june(8), june(8)
    ).first().products == pytest.approx(200_000, rel=0.03)


def assert_finds_heavy_hitters(heavy_hitters, exact_counts):
    total = exact_counts.total()
    estimates = {row[:2]: row.impressions for row in heavy_hitters}
    assert len(estimates) == len(heavy_hitters) and {
        row.total for row in heavy_hitters
    } == {total}
    assert {
        key for key, count in exact_counts.items() if count * 1000 >= total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] * 2000 >= total
            and abs(estimate - exact_counts[key]) * 2000 <= total
        )


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = F.col("id")
    product = (
        F.when(row_id % 1000 < 50, row_id % 1000)
        .when(row_id % 2500 < 200, row_id % 2500)
        .otherwise(row_id)
    )
    ads = spark.range(400_000, numPartitions=5).select(
        F.lit("A").alias("advertiser_id"),
        product.cast("string").alias("product_id"),
        F.lit("impression").alias("type"),
    )
    exact_counts = Counter(
        ("A", product) for product in ads.toArrow()["product_id"].to_pylist()
    )
    assert_finds_heavy_hitters(sketches.find_heavy_hitters(ads).collect(), exact_counts)
