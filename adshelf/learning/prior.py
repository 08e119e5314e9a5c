"""Empirical Bayes CTR smoothing and ranking with a beta prior.

Most products have few impressions, so their raw rates are noisy. Modeling each true rate as a sample from a shared
Beta(alpha, beta) distribution pools data across products to determine how much to shrink each estimate.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_columns
from adshelf.functions.dates import DateLike, as_date
from adshelf.functions.draws import Draws
from adshelf.functions.rates import capped_clicks, inverse_logit
from adshelf.operators.frames import union_all
from adshelf.operators.rankings import select_top_products, aggregate_shown_products
from adshelf.operators.traffic import Traffic, filter_active
from adshelf.schemas import LIST_SIZE, PRODUCT_KEY, WINDOW_DAYS
from adshelf.sources.files import materialize

SMALLEST, LARGEST = 0.001, 10_000.0
GRID_POINTS = 40
SEARCH_STEPS = 45

_log_gamma = np.frompyfunc(math.lgamma, 1, 1)


class BetaPrior(NamedTuple):
    """A beta prior over click-through rates."""

    alpha: float
    beta: float

    def posterior(self) -> tuple[Column, Column]:
        """Return the posterior alpha and beta given a product's ``impressions`` and ``clicks``."""
        return (
            capped_clicks() + self.alpha,
            F.col("impressions") - capped_clicks() + self.beta,
        )

    def expected_rate(self) -> Column:
        """Return the posterior mean CTR. Products with fewer impressions are shrunk more toward the prior mean."""
        return (capped_clicks() + self.alpha) / (
            F.col("impressions") + self.alpha + self.beta
        )


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function on ``[low, high]`` using golden-section search on a log scale."""
    inv_phi = (math.sqrt(5) - 1) / 2
    start, end = low, high
    left = end * (start / end) ** inv_phi
    right = start * (end / start) ** inv_phi
    left_value = objective(left)
    right_value = objective(right)
    for _ in range(SEARCH_STEPS):
        if left_value < right_value:
            start, left, left_value = left, right, right_value
            right = start * (end / start) ** inv_phi
            right_value = objective(right)
        else:
            end, right, right_value = right, left, left_value
            left = end * (start / end) ** inv_phi
            left_value = objective(left)
    return max((low, high, left), key=objective)


def fit_prior(counts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-product ``impressions`` and ``clicks`` by maximum likelihood.

    The beta-binomial likelihood depends only on the histograms of successes, failures and trials. N impressions yield
    at most sqrt(2N) distinct counts, so Spark reduces any number of products to a few small arrays in one pass.
    For a fixed alpha + beta the log-likelihood is concave, so the fit reduces to two nested one-dimensional searches.
    """
    successes = capped_clicks()
    outcomes = F.array(successes, F.col("impressions") - successes, "impressions")
    histogram_rows = (
        counts_df.select(F.posexplode(outcomes).alias("kind", "value"))
        .groupBy("kind", "value")
        .count()
        .collect()
    )
    if not histogram_rows:
        return BetaPrior(1.0, 1.0)
    kinds, values, frequencies = np.array(sorted(histogram_rows), dtype=float).T
    histograms = [
        (values[kinds == kind], frequencies[kinds == kind]) for kind in range(3)
    ]

    def log_likelihood(alpha: float, beta: float) -> float:
        success_term, failure_term, trial_term = (
            float(weights @ (_log_gamma(bin_values + shape) - math.lgamma(shape)))
            for (bin_values, weights), shape in zip(
                histograms, (alpha, beta, alpha + beta)
            )
        )
        return success_term + failure_term - trial_term

    def fit_at_concentration(concentration: float) -> BetaPrior:
        def prior_from_odds(odds: float) -> BetaPrior:
            proportions = (odds / (1 + odds), 1 / (1 + odds))
            return BetaPrior(
                *(
                    min(max(concentration * proportion, SMALLEST), LARGEST)
                    for proportion in proportions
                )
            )

        min_shape = max(SMALLEST, concentration - LARGEST)
        max_odds = max((concentration - min_shape) / min_shape, 1.0)
        return prior_from_odds(
            _golden_section_search(
                lambda odds: log_likelihood(*prior_from_odds(odds)),
                1 / max_odds,
                max_odds,
            )
        )

    def profile_log_likelihood(concentration: float) -> float:
        return log_likelihood(*fit_at_concentration(concentration))

    grid = np.geomspace(2 * SMALLEST, 2 * LARGEST, GRID_POINTS).tolist()
    best_index = max(
        range(GRID_POINTS), key=lambda index: profile_log_likelihood(grid[index])
    )
    return fit_at_concentration(
        _golden_section_search(
            profile_log_likelihood,
            grid[max(best_index - 1, 0)],
            grid[min(best_index + 1, GRID_POINTS - 1)],
        )
    )


def compute_smoothed_ctr(
    traffic: Traffic, list_date: DateLike, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the counts, fitted ``alpha`` and ``beta``, and ``smoothed_ctr`` for each product with impressions."""
    counts_df = materialize(
        aggregate_shown_products(traffic, list_date, days), "counts"
    )
    prior = fit_prior(counts_df)
    return counts_df.withColumns(
        {
            "alpha": F.lit(prior.alpha),
            "beta": F.lit(prior.beta),
            "smoothed_ctr": prior.expected_rate(),
        }
    )


def rank_by_thompson_sampling(
    traffic: Traffic,
    catalog_df: DataFrame,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Rank products by Thompson sampling, using one sample from each product's posterior CTR distribution.

    Products with many impressions sample close to their ``expected_ctr``. Catalog products with few or no impressions
    have wide posteriors, so they are occasionally explored. Samples are deterministic given the seed, date and IDs:
    a rerun produces the same lists, while the next day explores different products.
    """
    counts_df = materialize(
        aggregate_shown_products(traffic, list_date, days), "counts"
    )
    prior = fit_prior(counts_df)
    catalog_keys_df = catalog_df.select(*PRODUCT_KEY).dropna()
    candidates_df = (
        union_all([counts_df, catalog_keys_df])
        .fillna(0)
        .groupBy(*PRODUCT_KEY)
        .agg(*sum_columns("impressions", "clicks"))
    )
    if traffic.advertisers is not None:
        candidates_df = filter_active(candidates_df, traffic.advertisers)

    date_col = F.lit(as_date(list_date))
    sampled_df = candidates_df.withColumn(
        "log_odds",
        Draws.keyed(seed, date_col, *PRODUCT_KEY).beta_log_odds(*prior.posterior()),
    )
    return select_top_products(sampled_df, "log_odds", size).select(
        "advertiser_id",
        date_col.alias("date"),
        "rank",
        "product_id",
        "impressions",
        "clicks",
        prior.expected_rate().alias("expected_ctr"),
        inverse_logit(F.col("log_odds")).alias("sampled_ctr"),
    )
