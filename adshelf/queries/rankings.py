"""Queries for ranking scores, alternative ranking methods and the impact of late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import lateness, rankings
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import LIST_DATE, Dataset


def daily_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both models' lists and scores for one day directly from the log tables, without writing output."""
    return rankings.daily_lists(Dataset(spark, sf_dir).active_traffic(), LIST_DATE)


DAILY_LISTS_SQL = f"""
WITH {sql.SINGLE_DAY_LISTS_CTE}
SELECT model, advertiser_id, date, product_id, rank, score FROM lists
"""


def view_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the view count and rank of every viewed product."""
    return rankings.view_scores(Dataset(spark, sf_dir).active_views(), LIST_DATE)


VIEW_SCORES_SQL = f"""
WITH {sql.SINGLE_DAY_LISTS_CTE}
SELECT advertiser_id, product_id, views, rank FROM ranked WHERE model = 'top_product'
"""


def ctr_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return impressions, clicks, CTR and rank for every product with at least one impression."""
    return rankings.compute_ctr_scores(Dataset(spark, sf_dir).active_ads(), LIST_DATE)


CTR_SCORES_SQL = f"""
WITH {sql.SINGLE_DAY_LISTS_CTE}
SELECT advertiser_id, product_id, impressions, clicks, score AS ctr, rank FROM ranked WHERE model = 'top_ctr'
"""


def trending_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each active advertiser's top 20 products by week-over-week view growth."""
    return rankings.build_trending_lists(
        Dataset(spark, sf_dir).active_views(), LIST_DATE
    )


TRENDING_PRODUCTS_SQL = f"""
WITH {sql.COUNTED_CTE},
weeks AS (
    SELECT advertiser_id, product_id,
        count(*) FILTER (date >= '2025-06-18') AS views, count(*) FILTER (date < '2025-06-18') AS prior_views
    FROM active WHERE active.views = 1 AND date BETWEEN '2025-06-11' AND '2025-06-24' GROUP BY ALL
)
SELECT advertiser_id,
    row_number() OVER (PARTITION BY advertiser_id ORDER BY views - prior_views DESC, product_id)::INT AS rank,
    product_id, views, prior_views, views - prior_views AS growth
FROM weeks WHERE views > prior_views QUALIFY rank <= 20
"""


def top_ctr_confident(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by the Wilson lower bound of their CTR to penalize small samples."""
    return rankings.rank_by_wilson_lower_bound(
        Dataset(spark, sf_dir).active_ads(), LIST_DATE
    )


TOP_CTR_CONFIDENT_SQL = f"""
WITH {sql.SINGLE_DAY_LISTS_CTE},
bounds AS (
    SELECT *, impressions::DOUBLE AS n, least(clicks, impressions) / n AS p, 1.96::DOUBLE AS z,
        if(clicks = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
            AS score
    FROM totals WHERE impressions > 0
)
SELECT advertiser_id,
    row_number() OVER (PARTITION BY advertiser_id ORDER BY round(score, 12) DESC, product_id)::INT AS rank,
    product_id, impressions, clicks, score
FROM bounds QUALIFY rank <= 20
"""


def blended_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blend both models' daily lists into one top-20 list per advertiser."""
    return rankings.blend_lists(daily_lists(spark, sf_dir))


BLENDED_RANKING_SQL = f"""
WITH {sql.SINGLE_DAY_LISTS_CTE},
paired AS (
    SELECT advertiser_id, product_id, v.rank AS view_rank, c.rank AS ctr_rank,
        coalesce(21 - v.rank, 0) + coalesce(21 - c.rank, 0) AS points
    FROM (SELECT * FROM lists WHERE model = 'top_product') v
    FULL JOIN (SELECT * FROM lists WHERE model = 'top_ctr') c USING (advertiser_id, product_id)
)
SELECT advertiser_id, row_number() OVER (PARTITION BY advertiser_id ORDER BY points DESC, product_id)::INT AS rank,
    product_id, view_rank, ctr_rank, points
FROM paired QUALIFY rank <= 20
"""


def replay_past_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute each past run's lists from that day's advertiser snapshot and the rows received as of the run."""
    dataset = Dataset(spark, sf_dir)
    return rankings.to_published_schema(
        lateness.replay_runs(dataset.all_traffic(), dataset["advertiser_snapshots"])
    )


REPLAY_PAST_RUNS_SQL = f"""
WITH {sql.COUNTED_CTE},
runs AS (SELECT DISTINCT advertiser_id, ds + 1 AS list_date FROM advertiser_snapshots),
totals AS (
    SELECT advertiser_id, product_id, list_date AS date, {sql.MEASURE_SUMS}
    FROM counted JOIN runs USING (advertiser_id)
    WHERE counted.date BETWEEN list_date - 7 AND list_date - 1 AND {sql.ON_TIME_PREDICATE}
    GROUP BY advertiser_id, product_id, list_date
),
{sql.RANKED_TOTALS_CTE}
SELECT model, advertiser_id, date, product_id AS product_reco, rank FROM lists
"""


def late_row_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rank positions in a day's lists that change when late-arriving rows are included."""
    return lateness.diff_restated_rankings(
        Dataset(spark, sf_dir).active_traffic(), LIST_DATE
    )


LATE_ROW_RESTATEMENT_SQL = f"""
SELECT model, advertiser_id, rank, earlier.product_id AS product_then, later.product_id AS product_now
FROM (WITH {sql.build_lists_cte("2025-06-25", "2025-06-25", sql.ON_TIME_PREDICATE)} SELECT * FROM lists) earlier
FULL JOIN (WITH {sql.SINGLE_DAY_LISTS_CTE} SELECT * FROM lists) later USING (model, advertiser_id, rank)
WHERE earlier.product_id IS DISTINCT FROM later.product_id
"""
