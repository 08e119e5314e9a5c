"""View forecasting and advertiser segmentation based on day-of-week seasonality."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_if
from adshelf.functions.dates import DateLike, date_range, add_days
from adshelf.operators.frames import collect_distinct_dates
from adshelf.operators.traffic import Traffic
from adshelf.session import map_concurrently
from adshelf.sources.files import materialize

# Weight of the uniform prior, in views. Shrinks the weekday factors of low-traffic advertisers towards 1.
SEASONALITY_PRIOR_VIEWS = 30.0
# Candidate daily decay factors. Higher values give a stable level; lower values adapt faster to level shifts.
DECAY_FACTORS = (0.97, 0.9, 0.75, 0.5)
# Spikes are capped at the baseline views plus this many Poisson standard deviations.
SPIKE_DEVIATIONS = 3.0

NUM_SEGMENTS = 4
SEGMENT_MIN_VIEWS = 50
KMEANS_NUM_INITS = 3
KMEANS_MAX_ITER = 100


def _views_by_weekday() -> Column:
    return F.array(
        *(sum_if(F.weekday("date") == weekday, "views") for weekday in range(7))
    )


def _cap_outliers(daily_df: DataFrame) -> DataFrame:
    """Cap daily views that far exceed both the previous day and the next-highest day of the same weekday."""
    weekday_window = Window.partitionBy("advertiser_id", F.weekday("date")).orderBy(
        F.desc("views"), "date"
    )
    next_highest_views = F.lead("views").over(weekday_window)
    previous_views = F.lag("views").over(
        Window.partitionBy("advertiser_id").orderBy("date")
    )
    baseline = F.col("normal")
    return (
        daily_df.repartition("advertiser_id")
        .withColumn(
            "normal",
            F.greatest(F.coalesce(next_highest_views, "views"), previous_views),
        )
        .withColumn(
            "views",
            F.least("views", F.ceil(baseline + SPIKE_DEVIATIONS * F.sqrt(baseline))),
        )
    )


def _compute_weekday_factors(
    daily_df: DataFrame, logged_days: Sequence[date]
) -> DataFrame:
    """Return each advertiser's views ``by_date``, daily mean (``usual``) and seven weekday ``factors`` with mean 1."""
    day_counts = Counter(day.weekday() for day in logged_days)
    advertisers_df = daily_df.groupBy("advertiser_id").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "views"))).alias("by_date"),
        _views_by_weekday().alias("by_weekday"),
        F.sum("views").alias("views"),
    )
    daily_mean = F.col("views") / len(logged_days)
    weekday_means = [
        F.col("by_weekday")[day] / day_counts[day] if day_counts[day] else daily_mean
        for day in range(7)
    ]
    data_weight = F.col("views") / (F.col("views") + SEASONALITY_PRIOR_VIEWS)
    weekly_total = sum(weekday_means)
    factors = F.array(
        *(
            data_weight * 7 * mean / weekly_total + (1 - data_weight)
            for mean in weekday_means
        )
    )
    return advertisers_df.select(
        "advertiser_id", "by_date", daily_mean.alias("usual"), factors.alias("factors")
    )


def _exponential_smoothing(logged_days: Sequence[date], decay: Column) -> Column:
    """Smooth an advertiser's daily views, returning the total absolute one-day-ahead ``error`` and final ``level``."""

    def build_state(views: Column, exposure: Column, error: Column) -> Column:
        return F.struct(
            views.alias("views"), exposure.alias("exposure"), error.alias("error")
        )

    def update_state(state: Column, day: Column) -> Column:
        factor = F.get("factors", F.weekday(day))
        views = F.coalesce(F.try_element_at("by_date", day), F.lit(0))
        expected = state["views"] / state["exposure"] * factor
        return build_state(
            decay * state["views"] + views,
            decay * state["exposure"] + factor,
            state["error"] + F.abs(views - expected),
        )

    return F.aggregate(
        F.lit(list(logged_days)).cast("array<date>"),
        build_state(F.col("usual"), F.lit(1.0), F.lit(0.0)),
        update_state,
        lambda state: F.struct(
            state["error"].alias("error"),
            (state["views"] / state["exposure"]).alias("level"),
        ),
    )


def forecast_views(
    traffic: Traffic, start: DateLike, end: DateLike, horizon: int = 7
) -> DataFrame:
    """Forecast daily views for ``horizon`` days after ``end``, per advertiser with views from ``start`` to ``end``.

    The ``forecast`` is a smoothed level times a weekday factor. Spikes are capped, and each advertiser uses the decay
    factor with the lowest historical error. Days with no views for any advertiser are skipped as logging outages.
    """
    daily_df = materialize(
        traffic.views_only().between(start, end).totals("date", views=F.sum("views")),
        "daily",
    )
    logged_days = collect_distinct_dates(daily_df) or date_range(start, end)
    fits = F.transform(
        F.lit(list(DECAY_FACTORS)),
        lambda decay: _exponential_smoothing(logged_days, decay),
    )
    levels_df = _compute_weekday_factors(
        _cap_outliers(daily_df), logged_days
    ).withColumn("level", F.array_min(fits)["level"])
    future_df = levels_df.withColumn(
        "date", F.explode(F.lit(date_range(add_days(end, 1), add_days(end, horizon))))
    )
    forecast = F.col("level") * F.get("factors", F.weekday("date"))
    return future_df.select("advertiser_id", "date", forecast.alias("forecast"))


def with_actual_views(forecasts_df: DataFrame, traffic: Traffic) -> DataFrame:
    """Join each forecast to its actual ``views``, defaulting to 0."""
    actuals_df = traffic.views_only().totals("date")
    joined_df = forecasts_df.join(actuals_df, ["advertiser_id", "date"], "left").fillna(
        0, "views"
    )
    return joined_df.select("advertiser_id", "date", "views", "forecast")


def segment_advertisers(
    traffic: Traffic,
    num_segments: int = NUM_SEGMENTS,
    min_views: int = SEGMENT_MIN_VIEWS,
    seed: int = 0,
) -> DataFrame:
    """Assign a ``segment`` to each advertiser with at least ``min_views``, using k-means on weekday view shares.

    Runs several initialisations to convergence and selects the lowest-cost model. Segments are numbered by ascending
    weekend share, so their ids are comparable across runs.
    """
    totals_df = traffic.views_only().totals(
        views=F.sum("views"), by_weekday=_views_by_weekday()
    )
    totals_df = materialize(totals_df.where(F.col("views") >= min_views), "profiles")
    shares = F.transform("by_weekday", lambda views: views / F.col("views"))
    if totals_df.select(shares).distinct().limit(2).count() < 2:
        return totals_df.select("advertiser_id", "views", F.lit(0).alias("segment"))
    features_df = totals_df.withColumn("features", array_to_vector(shares))

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed + seed_offset, maxIter=KMEANS_MAX_ITER, tol=1e-9
        ).fit(features_df)

    models = map_concurrently(
        features_df.sparkSession, fit_kmeans, range(KMEANS_NUM_INITS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    by_weekend_share = sorted(
        range(len(centroids)), key=lambda cluster_id: centroids[cluster_id][5:].sum()
    )
    segment = F.array_position(F.lit(by_weekend_share), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        "advertiser_id", "views", segment.cast("int").alias("segment")
    )
