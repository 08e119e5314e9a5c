"""Sketch-based approximate queries. The tests compare them with exact counts."""

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import sketches
from adshelf.plans.incremental import product_sketches_table
from adshelf.queries.dataset import FIRST_LIST_DATE, LAST_LIST_DATE, LIST_DATE, Dataset
from adshelf.sources.files import create_scratch_folder


def approx_product_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily sketches per advertiser and use them to estimate the distinct product count in each window."""
    sketch_table = product_sketches_table(spark, create_scratch_folder(spark, "reach"))
    sketch_table.replace(
        sketches.build_daily_product_sketches(Dataset(spark, sf_dir).active_views())
    )
    return sketches.estimate_product_reach(
        sketch_table.read(), FIRST_LIST_DATE, LAST_LIST_DATE
    )


def approx_ranking_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of published advertisers, products and pairs by date."""
    return sketches.estimate_published_distinct_counts(
        Dataset(spark, sf_dir).published()
    )


def approx_heavy_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products with at least 0.1% of all impressions, along with their estimated counts."""
    return sketches.find_heavy_hitters(Dataset(spark, sf_dir)["ads_views"])


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of views, impressions and CTR across all ranked products."""
    return sketches.estimate_score_quantiles(
        Dataset(spark, sf_dir).active_traffic(), LIST_DATE
    )
