"""Evaluate the models' recommendation lists against subsequent traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_if, sum_columns
from adshelf.functions.dates import DateLike, date_range, date_in, add_days
from adshelf.operators.frames import collect_distinct_dates, union_with_label, union_all
from adshelf.operators.ordering import top_n_per_group
from adshelf.operators.rankings import select_top_products, score_products
from adshelf.operators.sliding import Reach
from adshelf.operators.traffic import Traffic
from adshelf.schemas import (
    LIST_KEY,
    LIST_SIZE,
    MEASURES,
    MODELS,
    PRODUCT_KEY,
    TOP_CTR,
    TOP_PRODUCT,
    WINDOW_DAYS,
)

GAIN_COLUMN_BY_MODEL = {TOP_PRODUCT: "views", TOP_CTR: "clicks"}


def measure_tie_break_impact(
    traffic: Traffic,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Count, for each list, the slots decided by the id tie-break and the tied products it excluded.

    Only the number of products at each score matters, and a list spans at most ``size`` distinct scores.
    """
    group_keys = ["advertiser_id", "model"]
    scores = score_products(traffic.window(list_date, days).totals("product_id"))
    score_counts = scores.groupBy(*group_keys, "score").agg(
        F.count("*").alias("products")
    )
    num_products = F.col("products")
    num_higher = (
        F.sum(num_products).over(
            Window.partitionBy(*group_keys).orderBy(F.desc("score"))
        )
        - num_products
    )
    listed_scores = (
        top_n_per_group(score_counts, group_keys, [F.desc("score")], size)
        .withColumn("slots", F.least(num_products, size - num_higher))
        .where(F.col("slots") > 0)
    )
    return listed_scores.groupBy("model", "advertiser_id").agg(
        F.sum("slots").alias("list_size"),
        sum_if(num_products > 1, "slots").alias("tied_slots"),
        sum_if(F.col("score") == 0, "slots").alias("zero_slots"),
        F.sum(num_products - F.col("slots")).alias("left_out_ties"),
    )


def backtest(
    traffic: Traffic,
    start_date: DateLike,
    end_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Compute, per model and date, the share of that day's traffic on the products the model would have recommended.

    Each product's traffic on the list date is computed alongside its window totals, which avoids joining the lists to
    the logs. For large logs, compute the report inside ``small_tasks_for(report)``.
    """
    lookback_windows = {name: Reach.days_before(name, days) for name in MEASURES}
    outcomes = {f"listed_{name}": Reach.same_day(name) for name in MEASURES}
    totals = traffic.between(add_days(start_date, -days), end_date).sliding(
        lookback_windows | outcomes, start_date, end_date
    )
    top_products = select_top_products(
        score_products(totals), "score", size, "date", "model"
    )

    # The date spine ensures that days without traffic get a row of zeros.
    date_spine = totals.sparkSession.tvf.explode(
        F.lit(date_range(start_date, end_date))
    ).toDF("date")
    daily_totals = union_all(
        [
            traffic.between(start_date, end_date)
            .totals("date")
            .select("date", "views", "clicks"),
            date_spine,
        ]
    )
    parts = [
        top_products.select("model", "date", *outcomes),
        daily_totals.withColumn("model", F.explode(F.lit(list(MODELS)))),
    ]
    report = (
        union_all(parts)
        .fillna(0)
        .groupBy("model", "date")
        .agg(*sum_columns("views", "clicks", *outcomes))
    )
    return report.withColumns(
        {
            "view_recall": F.try_divide("listed_views", "views"),
            "listed_ctr": F.try_divide("listed_clicks", "listed_impressions"),
        }
    )


def sweep_windows(
    traffic: Traffic,
    start_date: DateLike,
    end_date: DateLike,
    windows: Sequence[int],
    sizes: Sequence[int],
) -> DataFrame:
    """Compute the next-day view hit rate of the most-viewed lists for each window length and list size.

    All window lengths share one pass over the daily counts, and shorter lists are prefixes of the longest.
    """
    windows, sizes, traffic = (
        sorted(set(windows)),
        sorted(set(sizes)),
        traffic.views_only(),
    )
    lookback_windows = {
        f"last_{days}": Reach.days_before("views", days) for days in windows
    }
    traffic_in_range = traffic.between(add_days(start_date, -windows[-1]), end_date)
    totals = traffic_in_range.sliding(
        lookback_windows | {"hits": Reach.same_day("views")}, start_date, end_date
    )
    window_scores = (
        F.struct(F.lit(days).alias("window_days"), F.col(f"last_{days}").alias("score"))
        for days in windows
    )
    scores = totals.select(
        *PRODUCT_KEY, "date", "hits", F.inline(F.array(*window_scores))
    ).where(F.col("score") > 0)

    list_size = F.explode(F.lit(sizes))
    hits_by_rank = (
        select_top_products(scores, "score", sizes[-1], "date", "window_days")
        .groupBy("window_days", "rank")
        .agg(F.count("*").alias("slots"), *sum_columns("hits"))
        .withColumn("list_size", list_size)
        .where(F.col("rank") <= F.col("list_size"))
    )
    total_views = (
        traffic.between(start_date, end_date).totals().agg(*sum_columns("views"))
    )
    param_grid = total_views.withColumn(
        "window_days", F.explode(F.lit(windows))
    ).withColumn("list_size", list_size)
    grouped = (
        union_all([hits_by_rank, param_grid])
        .fillna(0)
        .groupBy("window_days", "list_size")
    )
    return grouped.agg(*sum_columns("slots", "views", "hits")).withColumn(
        "hit_rate", F.try_divide("hits", "views")
    )


def compute_ndcg(
    published: DataFrame, traffic: Traffic, size: int = LIST_SIZE
) -> DataFrame:
    """Compute the normalised discounted cumulative gain (NDCG) of each published list against same-day traffic.

    Lists are deduplicated and re-ranked first. A product's gain is its views for the most-viewed model and its clicks
    for the click-through model. The ideal list holds the advertiser's top products of that day, listed or not.
    """
    events = traffic.events.where(date_in(collect_distinct_dates(published)))
    gains = {
        model: events.where(F.col(gain_col) > 0).select(
            *PRODUCT_KEY, "date", F.col(gain_col).alias("gain")
        )
        for model, gain_col in GAIN_COLUMN_BY_MODEL.items()
    }
    products = (
        union_all(
            [
                published.withColumnRenamed("product_reco", "product_id"),
                union_with_label("model", gains),
            ]
        )
        .groupBy(*LIST_KEY, "product_id")
        .agg(F.min("rank").cast("long").alias("best_rank"), F.sum("gain").alias("gain"))
    )
    # A product is in the published ranking if it is listed, and in the ideal ranking if it has a gain.
    sort_keys = F.array(
        F.struct(F.lit(False).alias("is_ideal"), F.col("best_rank").alias("order")),
        F.struct(F.lit(True).alias("is_ideal"), (-F.col("gain")).alias("order")),
    )
    entries = products.select("*", F.inline(sort_keys)).where(
        F.col("order").isNotNull()
    )
    ranked = top_n_per_group(
        entries, [*LIST_KEY, "is_ideal"], ["order", "product_id"], size
    )

    is_ideal = F.col("is_ideal")
    scores = (
        ranked.withColumn(
            "discounted", F.coalesce("gain", F.lit(0)) / F.log2(F.col("rank") + 1)
        )
        .groupBy("model", "advertiser_id", "date")
        .agg(
            F.bool_or(~is_ideal).alias("is_stored"),
            sum_if(~is_ideal, "discounted").alias("dcg"),
            sum_if(is_ideal, "discounted").alias("ideal_dcg"),
        )
    )
    return (
        scores.where("is_stored")
        .drop("is_stored")
        .withColumn("ndcg", F.try_divide("dcg", "ideal_dcg"))
    )
