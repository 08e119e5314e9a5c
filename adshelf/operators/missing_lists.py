"""Build fallbacks for short or missing lists, and diagnose requests that returned no list."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_columns
from adshelf.functions.dates import (
    DateLike,
    as_date,
    date_in,
    next_run_date,
    window_days,
)
from adshelf.operators.frames import collect_distinct_dates, union_all
from adshelf.operators.joins import join_lookup
from adshelf.operators.ordering import top_n_per_group
from adshelf.operators.reads import is_known_model, get_distinct_requests
from adshelf.operators.traffic import Traffic, filter_active
from adshelf.schemas import (
    LIST_KEY,
    LIST_SIZE,
    MODELS,
    PRODUCT_KEY,
    TOP_CTR,
    TOP_PRODUCT,
    WINDOW_DAYS,
)
from adshelf.sources.files import materialize

UNKNOWN_ADVERTISER = "unknown_advertiser"


def _explode_models(df: DataFrame) -> DataFrame:
    return df.withColumn("model", F.explode(F.lit(list(MODELS))))


def _rank_popular_products(
    catalog: DataFrame, product_views: DataFrame, today: date, size: int
) -> DataFrame:
    """Rank each advertiser's top ``size`` catalog products by their views across all advertisers before ``today``."""
    catalog_products = catalog.select(*PRODUCT_KEY).dropna()
    prior_views = product_views.where(F.col("date") < today).select("product_id")
    seller_count = F.count("advertiser_id")
    by_product = union_all([catalog_products, prior_views]).groupBy("product_id")
    popularity = by_product.agg(
        seller_count.alias("sellers"), (F.count("*") - seller_count).alias("views")
    ).where("sellers > 0")
    scored = join_lookup(
        catalog_products.distinct(),
        materialize(popularity, "popularity"),
        ["product_id"],
        weight="sellers",
    )
    return top_n_per_group(
        scored, ["advertiser_id"], [F.desc("views"), "product_id"], size
    )


def fill_short_lists(
    published: DataFrame,
    advertisers: DataFrame,
    catalog: DataFrame,
    product_views: DataFrame,
    today: DateLike,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Build a fallback list for each model and active advertiser with fewer than ``size`` distinct products ``today``.

    Published products come first, ordered by best rank, then the most viewed catalog products; ``source`` records the
    origin. No list needs more than the ``size`` most viewed products, so each catalog is limited to those up front.
    """
    popular_products = _rank_popular_products(
        catalog, product_views, as_date(today), size
    )
    candidates = [
        published.where(F.col("date") == as_date(today)).withColumn(
            "is_filler", F.lit(False)
        ),
        _explode_models(popular_products).withColumns(
            {"product_reco": F.col("product_id"), "is_filler": F.lit(True)}
        ),
    ]
    group_keys = ["model", "advertiser_id"]
    priority = F.min(F.struct("is_filler", "rank")).alias("claim")
    deduplicated = (
        union_all(candidates).groupBy(*group_keys, "product_reco").agg(priority)
    )
    lists = top_n_per_group(
        filter_active(deduplicated, advertisers),
        group_keys,
        ["claim", "product_reco"],
        size,
    )
    is_filler = F.col("claim.is_filler")
    return (
        lists.withColumn(
            "listed", F.count_if(~is_filler).over(Window.partitionBy(*group_keys))
        )
        .where(F.col("listed") < size)
        .withColumn("source", F.when(is_filler, "catalog").otherwise("published"))
        .select(*group_keys, "rank", "product_reco", "source")
    )


def _get_window_events(
    traffic: Traffic, list_dates: Sequence[date], days: int
) -> DataFrame:
    """Explode daily ``events`` counts to every list whose window covers them, with the count received by its run."""
    model = F.when(F.col("views") > 0, TOP_PRODUCT).otherwise(TOP_CTR).alias("model")
    first_run = next_run_date(F.col("received_at")).alias("first_run")
    event_count = F.col("views") + F.col("impressions")
    in_any_window = date_in(
        day for list_date in list_dates for day in window_days(list_date, days)
    )
    return (
        traffic.where(in_any_window & (event_count > 0))
        .totals(model, "date", first_run, events=F.sum(event_count))
        .withColumn(
            "date",
            F.explode(
                F.array(*(F.date_add("date", offset) for offset in range(1, days + 1)))
            ),
        )
        .withColumn(
            "timely_events",
            F.when(F.col("first_run") <= F.col("date"), F.col("events")),
        )
    )


def explain_missing_lists(
    requests: DataFrame,
    published: DataFrame,
    snapshots: DataFrame,
    traffic: Traffic,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the ``cause`` and event counts for each request for a known model that found no list.

    ``events`` counts the advertiser's views or impressions in the window; ``timely_events`` counts those received by
    the start of the run. The cause is the first match among ``unknown_advertiser`` (not in any snapshot), ``no_run``
    (no snapshot for that run), ``not_loaded`` (the model has no lists that day), ``inactive``, ``no_traffic``,
    ``late_traffic`` and ``unexplained``. Each list key is evaluated once, regardless of how often it was requested.
    """
    valid_requests = get_distinct_requests(
        requests, "recommendations", "advertiser_id", "model"
    ).where(is_known_model())
    request_counts = materialize(
        valid_requests.groupBy(*LIST_KEY).agg(F.count("*").alias("requests")),
        "questions",
    )
    list_dates = collect_distinct_dates(request_counts)
    lists = published.where(date_in(list_dates)).select(
        *LIST_KEY, F.lit(1).alias("places")
    )
    runs = snapshots.select(
        "advertiser_id", F.date_add("ds", 1).alias("date"), F.lit(1).alias("listings")
    )
    list_stats = (
        union_all(
            [
                request_counts,
                lists,
                _explode_models(runs),
                _get_window_events(traffic, list_dates, days),
            ]
        )
        .groupBy(*LIST_KEY)
        .agg(*sum_columns("requests", "places", "listings", "events", "timely_events"))
        .fillna(0)
    )

    def was_loaded(model: str) -> Column:
        return (F.col("model") == model) & date_in(
            collect_distinct_dates(lists.where(F.col("model") == model))
        )

    cause = (
        F.when(F.col("advertiser_id").isNull(), UNKNOWN_ADVERTISER)
        .when(
            F.sum("listings").over(Window.partitionBy("advertiser_id")) == 0,
            UNKNOWN_ADVERTISER,
        )
        .when(~date_in(collect_distinct_dates(runs)), "no_run")
        .when(~(was_loaded(TOP_PRODUCT) | was_loaded(TOP_CTR)), "not_loaded")
        .when(F.col("listings") == 0, "inactive")
        .when(F.col("events") == 0, "no_traffic")
        .when(F.col("timely_events") == 0, "late_traffic")
        .otherwise("unexplained")
    )
    diagnostics = materialize(
        list_stats.withColumn("cause", cause).where(F.col("requests") > 0), "findings"
    )
    return (
        join_lookup(valid_requests, diagnostics, LIST_KEY, "left", weight="requests")
        .fillna(
            {"cause": UNKNOWN_ADVERTISER, "places": 0, "events": 0, "timely_events": 0}
        )
        .where(F.col("places") == 0)
        .select("request_id", "cause", "events", "timely_events")
    )
