"""Click-through rate expressions, including smoothing and confidence bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def click_through_rate() -> Column:
    """Return ``clicks / impressions`` without capping or smoothing, or null if there are no impressions."""
    return F.try_divide("clicks", "impressions")


def capped_clicks() -> Column:
    """Cap ``clicks`` at ``impressions``, for methods that treat each impression as a Bernoulli trial."""
    return F.least("clicks", "impressions")


def smoothed_rate(
    successes: Column, trials: Column, prior_rate: Column | float, prior_trials: float
) -> Column:
    """Smooth the observed rate by adding ``prior_trials`` pseudo-observations with success rate ``prior_rate``."""
    return (successes + prior_rate * prior_trials) / (trials + prior_trials)


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the Wilson score lower bound, or exactly 0 if there are no successes. ``trials`` must be positive."""
    n = trials.cast("double")
    rate = successes / n
    margin = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    return F.when(
        successes > 0, (rate + z * z / (2 * n) - margin) / (1 + z * z / n)
    ).otherwise(0.0)


def logit(rate: Column) -> Column:
    """Convert a rate strictly between 0 and 1 to log odds."""
    return F.log(rate / (1 - rate))


def inverse_logit(log_odds: Column) -> Column:
    """Convert log odds to a rate."""
    return 1 / (1 + F.exp(-log_odds))
