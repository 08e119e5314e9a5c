"""Recommendation models that score each advertiser's products over a window and select the top N.

``top_product`` scores viewed products by view count. ``top_ctr`` scores products with impressions by total clicks
divided by total impressions in the window; rates of 0 or above 1 are ranked normally. Ranks are consecutive from 1,
ties are broken by ascending product ID in code point order, and short lists are not padded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_if
from adshelf.functions.dates import DateLike, as_date, ranking_window
from adshelf.functions.rates import (
    capped_clicks,
    click_through_rate,
    wilson_lower_bound,
)
from adshelf.operators.ordering import top_n_per_group, with_row_number
from adshelf.operators.traffic import Traffic
from adshelf.schemas import (
    LIST_SIZE,
    MODELS,
    PRODUCT_KEY,
    PUBLISHED,
    RANKING_FILE,
    TOP_CTR,
    TOP_PRODUCT,
    WINDOW_DAYS,
    validate_model,
)

LIST_COLUMNS = ("model", *RANKING_FILE.names, "score")
CONFIDENCE_Z = 1.96
SCORE_DECIMALS = 12


def model_score(model: str) -> Column:
    """Return the model's score from a product's window totals, or null if the product is not eligible for ranking."""
    if validate_model(model) == TOP_PRODUCT:
        return F.when(F.col("views") > 0, F.col("views").cast("double"))
    return click_through_rate()


def score_products(totals: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Explode each row of ``totals`` into one row per model that ranks it, adding ``model`` and ``score``."""
    scores = (
        F.struct(F.lit(model).alias("model"), model_score(model).alias("score"))
        for model in models
    )
    return totals.select("*", F.inline(F.array(*scores))).where(
        F.col("score").isNotNull()
    )


def select_top_products(
    scores: DataFrame, score_col: Column | str, size: int, *keys: str
) -> DataFrame:
    """Return the top ``size`` products per advertiser and any additional ``keys``, with their ``rank``."""
    return top_n_per_group(
        scores, ["advertiser_id", *keys], [F.desc(score_col), "product_id"], size
    )


def select_model_traffic(traffic: Traffic, models: Sequence[str]) -> Traffic:
    """Restrict ``traffic`` to the logs required by ``models``."""
    if TOP_CTR not in models:
        return traffic.views_only()
    return traffic if TOP_PRODUCT in models else traffic.ads_only()


def daily_lists(
    traffic: Traffic,
    list_date: DateLike,
    models: Sequence[str] = MODELS,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Build the lists for one date, with columns ``model, advertiser_id, date, product_id, rank, score``."""
    totals = (
        select_model_traffic(traffic, models)
        .window(list_date, days)
        .totals("product_id")
    )
    lists = select_top_products(score_products(totals, models), "score", size, "model")
    return lists.withColumn("date", F.lit(as_date(list_date))).select(*LIST_COLUMNS)


def lists_for_dates(
    traffic: Traffic,
    list_dates: Sequence[DateLike],
    models: Sequence[str] = MODELS,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
    as_received: bool = False,
) -> DataFrame:
    """Build the ``daily_lists`` output for each of ``list_dates`` from a single aggregation of the logs."""
    totals = select_model_traffic(traffic, models).window_totals(
        list_dates, days, as_received
    )
    return select_top_products(
        score_products(totals, models), "score", size, "date", "model"
    ).select(*LIST_COLUMNS)


def top_product(
    product_views: DataFrame,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return each advertiser's most viewed products as ``advertiser_id, date, product_id, rank``."""
    lists = daily_lists(
        Traffic.of(product_views=product_views), list_date, [TOP_PRODUCT], days, size
    )
    return lists.select(*RANKING_FILE.names)


def top_ctr(
    ads_views: DataFrame,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return each advertiser's top products by click-through rate as ``advertiser_id, date, product_id, rank``."""
    lists = daily_lists(
        Traffic.of(ads_views=ads_views), list_date, [TOP_CTR], days, size
    )
    return lists.select(*RANKING_FILE.names)


def to_published_schema(lists: DataFrame) -> DataFrame:
    """Convert lists to the published schema, renaming ``product_id`` to ``product_reco`` and dropping the score."""
    return lists.withColumnRenamed("product_id", "product_reco").select(
        *PUBLISHED.names
    )


def _rank_all(scores: DataFrame, score_col: str) -> DataFrame:
    ranked = with_row_number(
        scores, ["advertiser_id"], [F.desc(score_col), "product_id"]
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def view_scores(
    traffic: Traffic, list_date: DateLike, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return ``views`` and ``rank`` for every viewed product, with no top-N limit."""
    totals = traffic.views_only().window(list_date, days).totals("product_id")
    return _rank_all(totals.select(*PRODUCT_KEY, "views"), "views")


def aggregate_shown_products(
    traffic: Traffic, list_date: DateLike, days: int = WINDOW_DAYS
) -> DataFrame:
    """Sum ``impressions`` and ``clicks`` for every product with impressions in the window."""
    totals = traffic.ads_only().window(list_date, days).totals("product_id")
    return totals.where(F.col("impressions") > 0).select(
        *PRODUCT_KEY, "impressions", "clicks"
    )


def compute_ctr_scores(
    traffic: Traffic, list_date: DateLike, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return ``impressions``, ``clicks``, ``ctr`` and ``rank`` for every product with impressions, with no top-N limit."""
    return _rank_all(
        aggregate_shown_products(traffic, list_date, days).withColumn(
            "ctr", click_through_rate()
        ),
        "ctr",
    )


def rank_by_wilson_lower_bound(
    traffic: Traffic,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
    z: float = CONFIDENCE_Z,
) -> DataFrame:
    """Build lists ranked by the Wilson lower bound of the CTR, so that small samples do not dominate.

    Scores are compared at 12 decimal places to prevent floating-point error from breaking ties.
    """
    score = wilson_lower_bound(capped_clicks(), F.col("impressions"), z)
    scores = aggregate_shown_products(traffic, list_date, days).withColumn(
        "score", score
    )
    lists = select_top_products(scores, F.round("score", SCORE_DECIMALS), size)
    return lists.select(
        "advertiser_id", "rank", "product_id", "impressions", "clicks", "score"
    )


def build_trending_lists(
    traffic: Traffic,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Build lists of the products with the largest increase in views over the previous window."""
    is_recent = F.col("date") >= ranking_window(list_date, days)[0]
    trending_products = (
        traffic.views_only()
        .window(list_date, 2 * days)
        .totals(
            "product_id",
            views=sum_if(is_recent, "views"),
            prior_views=sum_if(~is_recent, "views"),
        )
        .withColumn("growth", F.col("views") - F.col("prior_views"))
        .where(F.col("growth") > 0)
    )
    lists = select_top_products(trending_products, "growth", size)
    return lists.select(
        "advertiser_id", "rank", "product_id", "views", "prior_views", "growth"
    )


def blend_lists(lists: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Merge both models' lists for one date by Borda count: rank 1 scores ``size`` points and rank ``size`` scores 1."""

    def get_model_rank(model: str) -> Column:
        return F.min(F.when(F.col("model") == model, F.col("rank")))

    borda_scores = lists.groupBy(*PRODUCT_KEY).agg(
        get_model_rank(TOP_PRODUCT).alias("view_rank"),
        get_model_rank(TOP_CTR).alias("ctr_rank"),
        F.sum(size + 1 - F.col("rank")).cast("int").alias("points"),
    )
    blended = select_top_products(borda_scores, "points", size)
    return blended.select(
        "advertiser_id", "rank", "product_id", "view_rank", "ctr_rank", "points"
    )
