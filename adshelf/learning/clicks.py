"""Predict next week's clicks from the preceding weeks (four by default).

Both models are GLMs that use a baseline rate as an offset. The baseline is the product's CTR shrunk toward that of the
advertiser's other products, which is in turn shrunk toward the global CTR. Training shifts the feature window back one
week so that the latest week provides the labels. Rows dated on or after the cutoff are never used.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_if, sum_columns
from adshelf.functions.dates import DateLike, ranking_window, add_days
from adshelf.functions.rates import inverse_logit, logit, smoothed_rate
from adshelf.operators.joins import join_lookup
from adshelf.operators.rankings import select_top_products
from adshelf.operators.traffic import Traffic
from adshelf.schemas import LIST_SIZE, MEASURES, PRODUCT_KEY
from adshelf.session import cached
from adshelf.sources.files import materialize

FEATURE_WEEKS = 4
FEATURES = (
    "rate_lead",
    "peer_lead",
    "impressions",
    "views",
    "recent_impressions",
    "recent_views",
)

# Prior strength, in pseudo-impressions, for smoothing product-level and advertiser-level rates.
PRODUCT_PRIOR_TRIALS = 30.0
ADVERTISER_PRIOR_TRIALS = 200.0

L2_REG_PARAM = 1e-3
WEIGHT_DECIMALS = 6
RATE_EPSILON = 1e-9


@dataclass(frozen=True, eq=False)
class ClickHistory:
    """Weekly measures per product for the ``feature_weeks + 1`` weeks before a cutoff. Week 0 is the most recent."""

    weeks: DataFrame
    feature_weeks: int

    @classmethod
    def before(
        cls, traffic: Traffic, cutoff: DateLike, feature_weeks: int = FEATURE_WEEKS
    ) -> "ClickHistory":
        """Aggregate weekly counts in one pass, capping weekly clicks at impressions to limit the effect of bots.

        ``feature_weeks`` is the lookback window for a prediction; older traffic is not read.
        """
        if feature_weeks < 1:
            raise ValueError(f"features need at least one week, not {feature_weeks}")
        weekly_aggs = {}
        for week in range(feature_weeks + 1):
            in_week = F.col("date").between(
                *ranking_window(add_days(cutoff, -7 * week), 7)
            )
            views, impressions, clicks = (sum_if(in_week, name) for name in MEASURES)
            weekly_aggs |= {
                f"views_{week}": views,
                f"impressions_{week}": impressions,
                f"clicks_{week}": F.least(clicks, impressions),
            }
        totals_df = traffic.window(cutoff, 7 * (feature_weeks + 1)).totals(
            "product_id", **weekly_aggs
        )
        return cls(materialize(totals_df, "weeks"), feature_weeks)

    def features(
        self, first_week: int, products_df: DataFrame | None = None
    ) -> DataFrame:
        """Add ``baseline_rate`` and ``features``, computed over the lookback window starting ``first_week`` weeks back.

        Returns the rows of ``products_df`` (one per product, including unseen ones), or all known products if omitted.
        """

        def sum_over_weeks(measure: str) -> Column:
            return sum(
                F.col(f"{measure}_{week}")
                for week in range(first_week, first_week + self.feature_weeks)
            )

        clicks = sum_over_weeks("clicks")
        impressions = sum_over_weeks("impressions")
        advertiser_aggs = {
            "shop_clicks": F.sum(clicks),
            "shop_impressions": F.sum(impressions),
            "shop_size": F.count("*"),
        }
        advertiser_totals_df = self.weeks.groupBy("advertiser_id").agg(
            *(expr.alias(name) for name, expr in advertiser_aggs.items())
        )
        advertiser_totals_df = materialize(advertiser_totals_df, "shops")
        total_clicks, total_impressions = (
            advertiser_totals_df.agg(*sum_columns("shop_clicks", "shop_impressions"))
            .fillna(0)
            .first()
        )
        global_rate = (total_clicks + 1) / (total_impressions + 2)

        peer_clicks = F.col("shop_clicks") - clicks
        peer_impressions = F.col("shop_impressions") - impressions
        peer_rate = smoothed_rate(
            peer_clicks, peer_impressions, global_rate, ADVERTISER_PRIOR_TRIALS
        )
        baseline_rate = smoothed_rate(
            clicks, impressions, peer_rate, PRODUCT_PRIOR_TRIALS
        )
        feature_exprs = {
            "rate_lead": logit(baseline_rate) - logit(peer_rate),
            "peer_lead": logit(peer_rate) - logit(F.lit(global_rate)),
            "impressions": F.log1p(impressions),
            "views": F.log1p(sum_over_weeks("views")),
            "recent_impressions": F.log1p(f"impressions_{first_week}"),
            "recent_views": F.log1p(f"views_{first_week}"),
        }
        weekly_df = (
            self.weeks
            if products_df is None
            else products_df.join(self.weeks, list(PRODUCT_KEY), "left")
        )
        return (
            join_lookup(
                weekly_df,
                advertiser_totals_df,
                ["advertiser_id"],
                "left",
                weight="shop_size",
            )
            .fillna(0)
            .withColumn("baseline_rate", baseline_rate)
            .withColumn(
                "features", F.array(*(feature_exprs[name] for name in FEATURES))
            )
        )


def _fit_glm(
    training_df: DataFrame, family: str, neutral_label: float
) -> GeneralizedLinearRegressionModel:
    """Fit a GLM relative to ``offset``. One neutral pseudo-observation acts as a prior when data is scarce."""
    prior_df = training_df.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * len(FEATURES)).alias("features"),
        F.lit(0.0).alias("offset"),
        F.lit(neutral_label).alias("label"),
        F.lit(1.0).alias("weight"),
    )
    glm = GeneralizedLinearRegression(
        family=family, offsetCol="offset", weightCol="weight", regParam=L2_REG_PARAM
    )
    observations_df = training_df.select(*prior_df.columns).unionByName(prior_df)
    with cached(observations_df) as cached_df:
        return glm.fit(cached_df.withColumn("features", array_to_vector("features")))


def _linear_predictor(model: GeneralizedLinearRegressionModel) -> Column:
    """Build the model's linear predictor, excluding the offset, as a column expression over ``features``.

    The low-order digits of the coefficients depend on task completion order. Rounding makes predictions reproducible.
    """
    weights = [round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients]
    terms = (weight * F.col("features")[index] for index, weight in enumerate(weights))
    return sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMALS)))


def train_rate_model(history: ClickHistory) -> GeneralizedLinearRegressionModel:
    """Train a logistic regression model of a product's click probability per impression."""
    shown_df = history.features(first_week=1).where(F.col("impressions_0") > 0)
    training_df = shown_df.withColumns(
        {
            "offset": logit(F.col("baseline_rate")),
            "label": F.col("clicks_0") / F.col("impressions_0"),
            "weight": F.col("impressions_0"),
        }
    )
    return _fit_glm(training_df, "binomial", neutral_label=0.5)


def predict_rates(
    model: GeneralizedLinearRegressionModel,
    history: ClickHistory,
    products_df: DataFrame,
) -> DataFrame:
    """Add a ``predicted_ctr`` strictly between 0 and 1 to ``products_df``, which has one row per product."""
    predicted_rate = inverse_logit(
        logit(F.col("baseline_rate")) + _linear_predictor(model)
    )
    clipped_rate = F.least(
        F.greatest(predicted_rate, F.lit(RATE_EPSILON)), F.lit(1 - RATE_EPSILON)
    )
    return history.features(0, products_df).select(
        *products_df.columns, clipped_rate.alias("predicted_ctr")
    )


def _get_candidates(history: ClickHistory, week: int) -> DataFrame:
    has_traffic = F.col(f"views_{week}") + F.col(f"impressions_{week}") > 0
    return history.features(week).where(has_traffic)


def train_click_count_model(history: ClickHistory) -> GeneralizedLinearRegressionModel:
    """Train a Poisson model of a product's weekly clicks, accounting for both impression volume and CTR."""
    training_df = _get_candidates(history, week=1).withColumns(
        {
            "offset": F.log("baseline_rate"),
            "label": F.col("clicks_0"),
            "weight": F.lit(1.0),
        }
    )
    return _fit_glm(training_df, "poisson", neutral_label=1.0)


def rank_by_predicted_clicks(
    model: GeneralizedLinearRegressionModel,
    history: ClickHistory,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Rank products with views or impressions in the latest week by ``score``, their predicted clicks next week."""
    expected_clicks = F.col("baseline_rate") * F.exp(_linear_predictor(model))
    scores_df = _get_candidates(history, week=0).select(
        *PRODUCT_KEY, expected_clicks.alias("score")
    )
    return select_top_products(scores_df, "score", size).select(
        "advertiser_id", "rank", "product_id", "score"
    )
