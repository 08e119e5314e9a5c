"""Resample a corpus to target domain weights using soft domain assignments.

Document ``i`` has ``t[i]`` tokens, belongs to domain ``k`` with probability ``p[i, k]`` and is sampled ``r[i]`` times
on average, so the domain's expected token count is ``E[k] = sum(r[i] * t[i] * p[i, k])``. The sampling rates minimise
``sum((E[k] - target[k]) ** 2 / size[k])``, where ``size[k]`` is the domain's current token count, by projected gradient
descent from uniform rates. With token-weighted distances, a step size of 1 is always safe, but converges slowly when
documents have similar domain probabilities. Each step size is therefore derived from the curvature along the previous
step (Birgin, Martinez and Raydan, 2000), with backtracking if it overshoots.

A step adjusts each rate by ``p[i] . residuals`` and clips it. It costs one aggregation over a narrow table, and only
the residuals, one per domain, reach the driver. Each row replays them to compute its rate, so no data is rewritten.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions.draws import Draws
from adshelf.llm.columns import argmax_label
from adshelf.llm.domains import DomainClassifier
from adshelf.sources.files import materialize

MAX_RATE = 4.0
# Stop once every domain's residual is within this fraction of the corpus token count.
TOLERANCE = 1e-4
# If the targets are infeasible, stop once RECENT_STEPS steps reduce the loss by less than the fraction LEAST_PROGRESS.
RECENT_STEPS = 5
LEAST_PROGRESS = 0.005
MOST_STEPS = 200
LONGEST_STEP = 10_000.0
SHORTENING = 4
# The last digits of a distributed sum vary between runs; rounding keeps the rates deterministic.
RESIDUAL_DECIMALS = 9
LENGTH_DECIMALS = 3


def _build_rate_expr(
    start: float, steps: Sequence[Sequence[float]], max_rate: float
) -> Column:
    if not steps:
        return F.lit(start)

    def apply_step(rate: Column, residuals: Column) -> Column:
        gradient = sum(
            F.col("posterior")[domain] * residuals[domain]
            for domain in range(len(steps[0]))
        )
        return F.least(F.greatest(rate - gradient, F.lit(0.0)), F.lit(max_rate))

    return F.aggregate(
        F.lit([list(residuals) for residuals in steps]), F.lit(start), apply_step
    )


def _measured(
    members: DataFrame, rate: Column, earlier: Column, domains: int
) -> tuple[list[float], float]:
    """Return each domain's expected tokens at ``rate`` and the token-weighted squared distance from ``earlier``.

    Both are computed in a single pass.
    """
    with_rates = members.select(
        "n_tokens", "posterior", rate.alias("rate"), earlier.alias("earlier")
    )
    tokens = F.col("rate") * F.col("n_tokens")
    rate_delta = F.col("rate") - F.col("earlier")
    domain_sums = (
        F.sum(tokens * F.col("posterior")[domain]) for domain in range(domains)
    )
    [totals] = with_rates.agg(
        *domain_sums, F.sum(rate_delta * rate_delta * F.col("n_tokens"))
    ).collect()
    *expected, distance = (total or 0.0 for total in totals)
    return expected, distance


def _run_gradient_descent(
    members: DataFrame,
    domain_sizes: Sequence[float],
    targets: Sequence[float],
    start: float,
    max_rate: float,
) -> list[list[float]]:
    """Return the descent steps from rate ``start`` toward ``targets``, each as scaled residuals times the step size."""
    scales = [max(size, 1.0) for size in domain_sizes]
    abs_tolerance = TOLERANCE * sum(domain_sizes)

    def squared_error(tokens: Sequence[float], reference: Sequence[float]) -> float:
        return sum(
            (value - ref) ** 2 / scale
            for value, ref, scale in zip(tokens, reference, scales)
        )

    expected = [start * size for size in domain_sizes]
    steps, step_size, losses = [], 1.0, [squared_error(expected, targets)]
    for _ in range(MOST_STEPS):
        residuals = [current - target for current, target in zip(expected, targets)]
        if max(map(abs, residuals)) <= abs_tolerance:
            return steps
        step = [
            step_size * round(residual / scale, RESIDUAL_DECIMALS)
            for residual, scale in zip(residuals, scales)
        ]
        rates = _build_rate_expr(start, [*steps, step], max_rate), _build_rate_expr(
            start, steps, max_rate
        )
        next_expected, rate_dist = _measured(members, *rates, len(domain_sizes))
        loss = squared_error(next_expected, targets)
        token_dist = squared_error(next_expected, expected)
        if step_size > 1 and loss > max(losses[-RECENT_STEPS:]):
            step_size = max(step_size / SHORTENING, 1.0)
            continue
        steps.append(step)
        losses.append(loss)
        has_stalled = min(losses) > (1 - LEAST_PROGRESS) * min(
            losses[:-RECENT_STEPS], default=math.inf
        )
        if has_stalled or not rate_dist or not token_dist:
            break
        expected, step_size = next_expected, round(
            min(max(rate_dist / token_dist, 1.0), LONGEST_STEP), LENGTH_DECIMALS
        )
    return steps[: losses.index(min(losses))]


def fit_sampling_rates(
    members: DataFrame,
    weights: Sequence[float],
    volume: float = 1.0,
    max_rate: float = MAX_RATE,
) -> Column:
    """Fit a sampling rate for each row of ``n_tokens, posterior`` so domain shares are proportional to ``weights``.

    The target size is ``volume`` times the current token count. If ``max_rate`` makes a target infeasible, the rates
    get as close as possible. If all weights are 0, the current shares are preserved.
    """
    if min(*weights, volume, max_rate) < 0:
        raise ValueError("weights, volume and the highest rate must not be negative")
    domain_sizes, _ = _measured(members, F.lit(1.0), F.lit(1.0), len(weights))
    start = float(min(volume, max_rate))
    if not sum(weights) or not sum(domain_sizes):
        return F.lit(start)
    targets = [volume * sum(domain_sizes) * weight / sum(weights) for weight in weights]
    return _build_rate_expr(
        start,
        _run_gradient_descent(members, domain_sizes, targets, start, max_rate),
        max_rate,
    )


def mix_domains(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    volume: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, n_tokens, domain, posterior, rate, copies`` per document, counting words as tokens.

    ``domain`` is the most probable domain in the ``posterior`` map, with ties broken by name. ``copies`` is the rate
    after seeded stochastic rounding. Domains without a target get a weight of 0, and targets for domains unknown to the
    classifier are ignored. An empty text has no tokens and a uniform posterior. Rows that share a ``doc_id`` are
    treated as one document.
    """
    posteriors = materialize(classifier.posteriors(documents), "posteriors")
    rate = fit_sampling_rates(
        posteriors,
        [targets.get(domain, 0.0) for domain in classifier.domains],
        volume,
        max_rate,
    )
    return posteriors.withColumn("rate", rate).select(
        "doc_id",
        "n_tokens",
        argmax_label(classifier.domains, F.col("posterior")).alias("domain"),
        F.map_from_arrays(F.lit(list(classifier.domains)), "posterior").alias(
            "posterior"
        ),
        "rate",
        F.ceil(F.col("rate") - Draws.keyed(seed, "doc_id").fork("mix").uniform())
        .cast("int")
        .alias("copies"),
    )
