"""Reports on aggregated traffic: coverage, anomalies and rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_columns
from adshelf.functions.dates import (
    DateLike,
    date_range,
    ranking_window,
    add_days,
    week_start,
)
from adshelf.functions.rates import click_through_rate
from adshelf.operators.frames import union_with_label
from adshelf.operators.sliding import Reach, compute_sliding_totals
from adshelf.operators.traffic import Traffic
from adshelf.schemas import IMPRESSION, LIST_SIZE, MEASURES, PRODUCT_KEY, WINDOW_DAYS

ANOMALY_FACTOR = 3
ANOMALY_MIN_VIEWS = 50
ROLLUP_LEVELS = ["advertiser_week", "advertiser", "week", "total"]


def compute_advertiser_coverage(
    traffic: Traffic,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Report each active advertiser's list coverage (``full``, ``short`` or ``none``) and last-seen date."""
    if traffic.advertisers is None:
        raise ValueError(
            "coverage is reported for an active list, and this traffic has none"
        )
    start_date, end_date = ranking_window(list_date, days)
    # Older events only affect last_seen, so null out their product id to aggregate them to one row per advertiser.
    window_product = F.when(F.col("date") >= start_date, F.col("product_id")).alias(
        "window_product"
    )
    products = traffic.where(
        (F.col("date") <= end_date) & (F.col("views") + F.col("impressions") > 0)
    ).totals(
        window_product,
        views=F.sum("views"),
        impressions=F.sum("impressions"),
        last_seen=F.max("date"),
    )
    in_window = F.col("window_product").isNotNull()
    activity = products.groupBy("advertiser_id").agg(
        F.count_if(in_window & (F.col("views") > 0)).alias("viewed_products"),
        F.count_if(in_window & (F.col("impressions") > 0)).alias("shown_products"),
        F.max("last_seen").alias("last_seen"),
    )
    count_cols = ["viewed_products", "shown_products"]
    coverage = (
        F.when(F.least(*count_cols) >= size, "full")
        .when(F.greatest(*count_cols) == 0, "none")
        .otherwise("short")
    )
    active = traffic.advertisers.select("advertiser_id").dropna().distinct()
    report = active.join(activity, "advertiser_id", "left").fillna(0, count_cols)
    return report.select(
        "advertiser_id", *count_cols, coverage.alias("coverage"), "last_seen"
    )


def compute_catalog_coverage(
    catalog: DataFrame,
    product_views: DataFrame,
    ads_views: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """Count the catalog products ever viewed, shown or recommended, for each advertiser that has a catalog."""
    sources = {
        "listed": catalog,
        "viewed": product_views,
        "shown": ads_views.where(F.col("type") == IMPRESSION),
        "recommended": published.withColumnRenamed("product_reco", "product_id"),
    }
    products = (
        union_with_label(
            "source", {name: df.select(*PRODUCT_KEY) for name, df in sources.items()}
        )
        .groupBy(*PRODUCT_KEY)
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
    )
    in_catalog = F.col("listed") & F.col("product_id").isNotNull()
    advertisers = products.groupBy("advertiser_id").agg(
        F.bool_or("listed").alias("has_catalog"),
        F.count_if(in_catalog).alias("catalog_products"),
        *(
            F.count_if(in_catalog & F.col(name)).alias(name)
            for name in ("viewed", "shown", "recommended")
        ),
        F.count_if(F.col("recommended") & ~F.col("listed")).alias("off_catalog"),
    )
    coverage = F.try_divide("recommended", "catalog_products")
    return (
        advertisers.where("has_catalog")
        .drop("has_catalog")
        .withColumn("coverage", coverage)
    )


def detect_click_anomalies(
    traffic: Traffic, start_date: DateLike, end_date: DateLike, days: int = WINDOW_DAYS
) -> DataFrame:
    """Find products with more clicks than impressions in a list date's ranking window.

    The click-through model excludes those with no impressions (``dropped``) and ranks the rest on an ``inflated`` CTR.
    """
    totals = traffic.ads_only().window_totals(date_range(start_date, end_date), days)
    effect = F.when(F.col("impressions") == 0, "dropped").otherwise("inflated")
    return totals.where(F.col("clicks") > F.col("impressions")).select(
        *PRODUCT_KEY,
        "date",
        "impressions",
        "clicks",
        effect.alias("effect"),
        click_through_rate().alias("ctr"),
    )


def detect_view_anomalies(
    traffic: Traffic,
    start_date: DateLike,
    end_date: DateLike,
    days: int = WINDOW_DAYS,
    factor: int = ANOMALY_FACTOR,
    min_views: int = ANOMALY_MIN_VIEWS,
) -> DataFrame:
    """Find days when an advertiser's views ``spike`` above or ``drop`` below the trailing mean by more than ``factor``.

    Days with no views count as 0. Cases where the day and its trailing window total fewer than ``min_views`` views are
    excluded as too low-volume to report.
    """
    daily = (
        traffic.views_only()
        .between(add_days(start_date, -days), end_date)
        .totals("date")
    )
    window_specs = {
        "views": Reach.same_day("views"),
        "prior_views": Reach.days_before("views", days),
    }
    views = F.col("views")
    prior_views = F.col("prior_views")
    anomaly = F.when(days * views > factor * prior_views, "spike").when(
        days * factor * views < prior_views, "drop"
    )
    classified = compute_sliding_totals(
        daily, ["advertiser_id"], window_specs, start_date, end_date
    ).withColumn("anomaly", anomaly)
    return classified.where(
        (views + prior_views >= min_views) & F.col("anomaly").isNotNull()
    )


def compute_weekly_rollup(traffic: Traffic) -> DataFrame:
    """Aggregate measures, distinct products and CTR by advertiser and week, with subtotals and a grand total."""
    weekly = traffic.totals(week_start(F.col("date")).alias("week_start"), "product_id")
    rollup = weekly.cube("advertiser_id", "week_start").agg(
        F.get(F.lit(ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
        *sum_columns(*MEASURES),
        F.count_distinct("product_id").alias("products"),
    )
    return rollup.select(
        "level",
        "advertiser_id",
        "week_start",
        *MEASURES,
        "products",
        click_through_rate().alias("ctr"),
    )
