"""Approximate aggregations using mergeable, bounded-size sketches, for tables too large to count exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_columns
from adshelf.functions.dates import DateLike, as_date, add_days
from adshelf.functions.rates import click_through_rate
from adshelf.operators.traffic import Traffic
from adshelf.schemas import IMPRESSION, PRODUCT_KEY, WINDOW_DAYS

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

HEAVY_HITTER_ONE_IN = 1000
COUNTERS_PER_HEAVY_HITTER = 10
MERGE_GROUPS = 256

PERCENTILES = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 2000


def _build_hll_sketch(*columns: str) -> Column:
    # Hash first to reduce composite keys to one value and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.xxhash64(*columns), HLL_LG_CONFIG_K)


def build_daily_product_sketches(traffic: Traffic) -> DataFrame:
    """Compute exact ``views`` and an HLL ``sketch`` of the distinct products viewed, per advertiser and date."""
    return traffic.views_only().totals(
        "date", views=F.sum("views"), sketch=_build_hll_sketch("product_id")
    )


def estimate_product_reach(
    sketches: DataFrame,
    start_date: DateLike,
    end_date: DateLike,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Roll up daily sketches into window ``views`` and estimated distinct ``products`` per advertiser and list date."""
    list_dates = F.sequence(
        F.greatest(F.date_add("date", 1), F.lit(as_date(start_date))),
        F.least(F.date_add("date", days), F.lit(as_date(end_date))),
    )
    # Repartition before exploding to shuffle each sketch only once. One row per advertiser per day rules out skew.
    return (
        sketches.where(
            F.col("date").between(add_days(start_date, -days), add_days(end_date, -1))
        )
        .repartition("advertiser_id")
        .withColumn("date", F.explode(list_dates))
        .groupBy("advertiser_id", "date")
        .agg(
            *sum_columns("views"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products"),
        )
    )


def estimate_published_distinct_counts(published: DataFrame) -> DataFrame:
    """Return cumulative counts per model and date: exact rows and estimated distinct advertisers, products and pairs."""
    columns_by_metric = {
        "advertisers": ["advertiser_id"],
        "products": ["product_reco"],
        "pairs": ["advertiser_id", "product_reco"],
    }
    daily_sketches = published.groupBy("model", "date").agg(
        F.count("*").alias("row_count"),
        *(
            _build_hll_sketch(*columns).alias(name)
            for name, columns in columns_by_metric.items()
        ),
    )
    cumulative_window = Window.partitionBy("model").orderBy("date")
    return daily_sketches.select(
        "model",
        F.col("date").alias("as_of"),
        F.sum("row_count").over(cumulative_window).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                name
            )
            for name in columns_by_metric
        ),
    )


def find_heavy_hitters(
    ads_views: DataFrame, inverse_support: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find products with at least ``1 / inverse_support`` of all impressions, with estimated counts and the exact total.

    Each task builds one frequent-items sketch, so no product rows are shuffled. Sketches are merged in two stages so no
    single task receives them all. Estimates never undercount, and overcount by less than half the threshold.
    """
    max_items_tracked = COUNTERS_PER_HEAVY_HITTER * inverse_support
    impressions = ads_views.where(F.col("type") == IMPRESSION).dropna(
        subset=PRODUCT_KEY
    )
    # The length prefix makes the composite key unambiguous, whatever characters the IDs contain.
    composite_key = F.concat(
        F.length("advertiser_id").cast("string"), F.lit(":"), *PRODUCT_KEY
    )
    merged = (
        impressions.select(
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
            composite_key.alias("pair"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        .groupBy(F.lit(0).alias("everything"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            *sum_columns("total"),
        )
    )
    candidates = merged.select(
        "total",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
    )
    length_prefix = F.substring_index("item", ":", 1)
    ids = F.substr("item", F.length(length_prefix) + 2)
    advertiser_id_length = length_prefix.cast("int")
    return candidates.where(F.col("count") * inverse_support >= F.col("total")).select(
        F.left(ids, advertiser_id_length).alias("advertiser_id"),
        F.substr(ids, advertiser_id_length + 1).alias("product_id"),
        F.col("count").alias("impressions"),
        "total",
    )


def estimate_score_quantiles(
    traffic: Traffic,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of views, impressions and click-through rate across all ranked products."""
    metrics = (
        traffic.window(list_date, days)
        .totals("product_id")
        .select(
            F.nullifzero("views").cast("double").alias("views"),
            F.nullifzero("impressions").cast("double").alias("impressions"),
            click_through_rate().alias("ctr"),
        )
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        metrics.unpivot([], metrics.columns, "metric", "value")
        .dropna()
        .groupBy("metric")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("metric", "n", F.explode("estimates").alias("percent", "estimate"))
        .select("metric", "percent", "n", "estimate")
    )
