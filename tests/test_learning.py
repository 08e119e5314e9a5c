"""Tests that fitted models recover ground truth, beat naive baselines on a holdout week and do not leak future data."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from adshelf import Traffic
from adshelf.learning import clicks, prior, weekdays
from adshelf.plans.incremental import DAILY_COUNTS
from adshelf.queries import learning
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import FIRST_LOG_DATE, Dataset
from adshelf.schemas import LONG, PRODUCT_CATALOG, build_schema
from tests.support import to_multiset, query_duckdb, create_df, june

COUNTS = build_schema(impressions=LONG, clicks=LONG)


def log_likelihood(counts, alpha, beta):
    def log_rising_factorial(x, num_terms):
        return sum(math.log(x + i) for i in range(num_terms))

    return sum(
        frequency
        * (
            log_rising_factorial(alpha, min(k, n))
            + log_rising_factorial(beta, n - min(k, n))
            - log_rising_factorial(alpha + beta, n)
        )
        for (n, k), frequency in Counter(counts).items()
    )


def test_fit_prior_recovers_true_beta_parameters(spark):
    rng = np.random.default_rng(1)
    impressions = rng.integers(1, 300, 20_000)
    counts = zip(
        impressions.tolist(),
        rng.binomial(impressions, rng.beta(2, 50, 20_000)).tolist(),
    )
    assert prior.fit_prior(create_df(spark, COUNTS, counts)) == pytest.approx(
        (2, 50), rel=0.05
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(10, 0), (12, 1), (3, 7), (40, 2), (7, 0), (25, 9)],
        [(5, 0), (9, 0)],
        [(4, 4), (2, 9)],
        [(6, 0), (6, 6), (3, 0)],
        [(100, 10)] * 5,
        [(1, 0), (1, 0), (1, 1)],
    ],
    ids=[
        "mixed",
        "no clicks",
        "only clicks",
        "all or nothing",
        "all alike",
        "single impressions",
    ],
)
def test_fitted_prior_likelihood_matches_or_beats_grid_search(spark, counts):
    fitted = prior.fit_prior(create_df(spark, COUNTS, counts))
    assert all(prior.SMALLEST <= parameter <= prior.LARGEST for parameter in fitted)
    axes = [
        np.clip(
            [*np.geomspace(prior.SMALLEST, prior.LARGEST, 40), 0.999 * x, 1.001 * x],
            prior.SMALLEST,
            prior.LARGEST,
        )
        for x in fitted
    ]
    best_on_grid = max(
        log_likelihood(counts, alpha, beta) for alpha in axes[0] for beta in axes[1]
    )
    assert log_likelihood(counts, *fitted) >= best_on_grid - 1e-7


def test_smoothed_ctr_equals_posterior_mean(spark, small_tables):
    rows = learning.smoothed_ctr(spark, small_tables).collect()
    totals_sql = f"WITH {sql.SINGLE_DAY_LISTS_CTE} SELECT advertiser_id, product_id, impressions, clicks FROM totals"
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        query_duckdb(small_tables, f"{totals_sql} WHERE impressions > 0")
    )
    alpha, beta = prior.fit_prior(create_df(spark, COUNTS, (row[2:4] for row in rows)))
    for _, _, n, k, *fitted in rows:
        assert fitted == pytest.approx(
            [alpha, beta, (min(k, n) + alpha) / (n + alpha + beta)]
        )


def test_thompson_sampling_keeps_high_ctr_drops_low_ctr_and_explores_new_products(
    spark,
):
    history = [("A", f"usual{n}", june(5), 0, 100, n % 12) for n in range(30)]
    history += [
        ("A", "winner", june(5), 0, 5000, 2500),
        ("A", "failure", june(5), 0, 5000, 0),
    ]
    traffic = Traffic(
        create_df(spark, DAILY_COUNTS, history),
        spark.sql("SELECT 'A' AS advertiser_id"),
    )
    catalog = create_df(
        spark,
        PRODUCT_CATALOG,
        [
            (advertiser, n, f"new{n}" if n else None)
            for advertiser in "AZ"
            for n in range(40)
        ],
    )

    def get_ranked_products(day):
        rows = (
            prior.rank_by_thompson_sampling(traffic, catalog, june(day))
            .orderBy("rank")
            .collect()
        )
        assert [(row.advertiser_id, row.rank) for row in rows] == [
            ("A", rank) for rank in range(1, 21)
        ]
        return [row.product_id for row in rows]

    today = get_ranked_products(7)
    rerun = get_ranked_products(7)
    tomorrow = get_ranked_products(8)
    assert today == rerun and set(today) != set(tomorrow)
    for ranking in (today, tomorrow):
        assert ranking[0] == "winner" and "failure" not in ranking
        assert any(product.startswith("new") for product in ranking)


def test_click_model_beats_constant_ctr_on_holdout_week(spark, medium_tables):
    rows = learning.learned_click_model(spark, medium_tables).collect()
    totals_sql = f"""WITH {sql.build_lists_cte("2025-06-30", "2025-06-30")}
        SELECT advertiser_id, product_id, impressions, clicks FROM totals WHERE impressions > 0"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        query_duckdb(medium_tables, totals_sql)
    )
    baseline_sql = f"WITH {sql.COUNTED_CTE} SELECT sum(clicks) / sum(impressions) FROM active WHERE date < '2025-06-23'"
    n, k, predicted = np.array(
        [(row.impressions, min(row[2:4]), row.predicted_ctr) for row in rows]
    ).T

    def log_loss(p):
        return -(k * np.log(p) + (n - k) * np.log(1 - p)).sum()

    assert log_loss(predicted) <= 0.99 * log_loss(
        query_duckdb(medium_tables, baseline_sql)[0][0]
    )


def test_rows_on_or_after_cutoff_do_not_leak_into_features_or_forecasts(
    spark, small_tables
):
    traffic = Dataset(spark, small_tables).active_traffic()
    train_traffic = traffic.where(F.col("date") < june(23))
    actual, expected = (
        to_multiset(clicks.ClickHistory.before(source, june(23)).weeks)
        for source in (traffic, train_traffic)
    )
    assert actual == expected
    actual, expected = (
        to_multiset(weekdays.forecast_views(source, FIRST_LOG_DATE, june(22)))
        for source in (traffic, train_traffic)
    )
    assert actual == expected


def test_forecast_beats_previous_week_mean_on_holdout_week(spark, medium_tables):
    rows = learning.learned_view_forecast(spark, medium_tables).collect()
    baseline_sql = f"""WITH {sql.COUNTED_CTE} SELECT advertiser_id, count(*) FILTER (date >= '2025-06-16') / 7
        FROM active WHERE views = 1 AND date BETWEEN '2025-05-19' AND '2025-06-22' GROUP BY ALL"""
    baseline = dict(query_duckdb(medium_tables, baseline_sql))
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (advertiser, june(day)) for advertiser in baseline for day in range(23, 30)
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    actual_views = Counter(
        query_duckdb(
            medium_tables,
            f"WITH {sql.COUNTED_CTE} SELECT advertiser_id, date FROM active WHERE views = 1",
        )
    )
    assert all(row.views == actual_views[row.advertiser_id, row.date] for row in rows)
    total_abs_error = sum(abs(row.forecast - row.views) for row in rows)
    assert total_abs_error <= 0.9 * sum(
        abs(baseline[row.advertiser_id] - row.views) for row in rows
    )


def test_forecast_tracks_weekly_seasonality_and_shutdowns_but_ignores_outages_and_spikes(
    spark,
):
    days = [day for day in map(june, range(2, 30)) if day != june(28)]
    rows = [
        ("weekend", "p", day, 900 if day.weekday() > 4 else 300, 0, 0) for day in days
    ]
    rows += [("closed", "p", day, 500, 0, 0) for day in days if day < june(20)]
    rows += [
        ("spiked", "p", day, 5000 if day == june(26) else 100, 0, 0) for day in days
    ]
    forecasts = weekdays.forecast_views(
        Traffic(create_df(spark, DAILY_COUNTS, rows)), june(2), june(29)
    )
    for advertiser, day, forecast in forecasts.collect():
        expected = {
            "weekend": 900 if day.weekday() > 4 else 300,
            "closed": 0,
            "spiked": 100,
        }[advertiser]
        assert forecast == pytest.approx(expected, rel=0.15, abs=5), (advertiser, day)


def test_segmentation_recovers_known_weekday_patterns(spark):
    patterns = [
        [5, 5, 5, 5, 4, 1, 1],
        [1, 1, 2, 5, 8, 2, 1],
        [1] * 7,
        [1, 1, 1, 1, 1, 4, 4],
    ]
    rng = np.random.default_rng(2)
    rows = [
        (
            f"{segment}-{member}",
            "p",
            june(2) + timedelta(days=weekday),
            int(views),
            0,
            0,
        )
        for segment, pattern in enumerate(patterns)
        for member in range(15)
        for weekday, views in enumerate(
            rng.multinomial(800, np.divide(pattern, sum(pattern)))
        )
    ]
    segments_df = weekdays.segment_advertisers(
        Traffic(
            create_df(spark, DAILY_COUNTS, [*rows, ("thin", "p", june(2), 49, 0, 0)])
        )
    )
    assert to_multiset(segments_df) == to_multiset(
        (f"{segment}-{member}", 800, segment)
        for segment in range(4)
        for member in range(15)
    )


def test_advertisers_with_identical_profiles_form_one_segment(spark):
    traffic = Traffic(
        create_df(
            spark,
            DAILY_COUNTS,
            [("A", "p", june(2), 50, 0, 0), ("B", "p", june(9), 70, 0, 0)],
        )
    )
    assert to_multiset(weekdays.segment_advertisers(traffic)) == to_multiset(
        [("A", 50, 0), ("B", 70, 0)]
    )


def test_segmentation_converges_and_explains_most_variance(spark, medium_tables):
    segments = {
        row.advertiser_id: row.segment
        for row in learning.advertiser_segments(spark, medium_tables).collect()
    }
    share_exprs = ", ".join(
        f"avg((isodow(date) = {weekday})::INT)" for weekday in range(1, 8)
    )
    profiles_sql = f"""WITH {sql.COUNTED_CTE} SELECT advertiser_id, [{share_exprs}] FROM active
        WHERE views = 1 AND date BETWEEN '2025-05-19' AND '2025-06-29' GROUP BY ALL HAVING count(*) >= 50"""
    profiles = dict(query_duckdb(medium_tables, profiles_sql))
    assert profiles.keys() == segments.keys()
    points = np.array(list(profiles.values()))
    labels = np.array([segments[advertiser] for advertiser in profiles])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
