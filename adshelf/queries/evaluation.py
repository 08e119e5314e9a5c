"""Queries that evaluate ranking quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import evaluation
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import FIRST_LIST_DATE, LAST_LOG_DATE, LIST_DATE, Dataset
from adshelf.session import small_tasks_for
from adshelf.sources.files import materialize

SWEEP_FIRST_DATE = date(2025, 6, 2)
SWEEP_WINDOWS = (1, 3, 7, 14)
SWEEP_SIZES = (5, 10, 20)


def tie_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each list is determined by the product ID tie-break rather than by score."""
    return evaluation.measure_tie_break_impact(
        Dataset(spark, sf_dir).active_traffic(), LIST_DATE
    )


TIE_EXPOSURE_SQL = f"""
WITH {sql.SINGLE_DAY_LISTS_CTE},
marked AS (
    SELECT *, count(*) OVER (PARTITION BY model, advertiser_id, score) > 1 AS is_tied,
        min(score) FILTER (rank <= 20) OVER (PARTITION BY model, advertiser_id) AS last_score
    FROM ranked
)
SELECT model, advertiser_id, count(*) FILTER (rank <= 20) AS list_size,
    count(*) FILTER (rank <= 20 AND is_tied) AS tied_slots, count(*) FILTER (rank <= 20 AND score = 0) AS zero_slots,
    count(*) FILTER (rank > 20 AND score = last_score) AS left_out_ties
FROM marked GROUP BY ALL
"""


def backtest_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many of each day's views and clicks went to the products each model would have recommended."""
    report_df = evaluation.backtest(
        Dataset(spark, sf_dir).active_traffic(), FIRST_LIST_DATE, LAST_LOG_DATE
    )
    with small_tasks_for(report_df):
        return materialize(report_df, "backtest")


BACKTEST_MODELS_SQL = f"""
WITH {sql.build_lists_cte("2025-06-01", "2025-06-29")},
whole AS (SELECT date, {sql.MEASURE_SUMS} FROM active GROUP BY ALL),
listed AS (
    SELECT model, date, {sql.MEASURE_SUMS}
    FROM active JOIN (SELECT model, advertiser_id, product_id, date FROM lists) USING (advertiser_id, product_id, date)
    GROUP BY ALL
)
SELECT model, date, coalesce(whole.views, 0) AS views, coalesce(whole.clicks, 0) AS clicks,
    coalesce(listed.views, 0) AS listed_views, coalesce(listed.impressions, 0) AS listed_impressions,
    coalesce(listed.clicks, 0) AS listed_clicks, listed_views / nullif(whole.views, 0) AS view_recall,
    listed_clicks / nullif(listed_impressions, 0) AS listed_ctr
FROM (SELECT unnest(['top_product', 'top_ctr']) AS model, list_date AS date FROM calendar)
LEFT JOIN whole USING (date) LEFT JOIN listed USING (model, date)
"""


def window_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a grid of window lengths and list sizes for the most-viewed model against next-day views."""
    traffic = Dataset(spark, sf_dir).active_views()
    report_df = evaluation.sweep_windows(
        traffic, SWEEP_FIRST_DATE, LAST_LOG_DATE, SWEEP_WINDOWS, SWEEP_SIZES
    )
    with small_tasks_for(report_df):
        return materialize(report_df, "sweep")


WINDOW_SWEEP_SQL = f"""
WITH {sql.COUNTED_CTE}, {sql.build_calendar_cte("2025-06-02", "2025-06-29")},
daily AS (SELECT advertiser_id, product_id, date, count(*) AS n FROM active WHERE views = 1 GROUP BY ALL),
places AS (
    SELECT window_days, advertiser_id, product_id, list_date AS date,
        row_number() OVER (PARTITION BY window_days, advertiser_id, list_date ORDER BY sum(n) DESC, product_id) AS rank
    FROM daily JOIN (SELECT list_date, unnest([1, 3, 7, 14]) AS window_days FROM calendar)
        ON daily.date BETWEEN list_date - window_days AND list_date - 1
    GROUP BY window_days, advertiser_id, product_id, list_date
),
outcomes AS (SELECT window_days, rank, n FROM places LEFT JOIN daily USING (advertiser_id, product_id, date)),
settings AS (SELECT window_days, unnest([5, 10, 20]) AS list_size FROM (SELECT unnest([1, 3, 7, 14]) AS window_days)),
tallies AS (
    SELECT settings.window_days, list_size, count(rank) AS slots,
        (SELECT coalesce(sum(n), 0) FROM daily JOIN calendar ON date = list_date)::BIGINT AS views,
        coalesce(sum(n), 0)::BIGINT AS hits
    FROM settings LEFT JOIN outcomes ON outcomes.window_days = settings.window_days AND rank <= list_size
    GROUP BY settings.window_days, list_size
)
SELECT *, hits / nullif(views, 0) AS hit_rate FROM tallies
"""


def stored_list_ndcg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute NDCG for each published list, using same-day views or clicks as relevance."""
    dataset = Dataset(spark, sf_dir)
    return evaluation.compute_ndcg(dataset.published(), dataset.all_traffic())


STORED_LIST_NDCG_SQL = f"""
WITH {sql.COUNTED_CTE}, {sql.REPAIRED_CTE},
gains AS (
    SELECT if(views = 1, 'top_product', 'top_ctr') AS model, advertiser_id, date, product_id AS product_reco,
        count(*) AS gain
    FROM counted WHERE impressions = 0 GROUP BY ALL
),
actual AS (
    SELECT model, advertiser_id, date, sum(coalesce(gain, 0) / log2(rank + 1)) AS dcg
    FROM repaired LEFT JOIN gains USING (model, advertiser_id, date, product_reco) GROUP BY ALL
),
ideal AS (
    SELECT model, advertiser_id, date, sum(gain / log2(place + 1)) AS best
    FROM (SELECT *, row_number() OVER (PARTITION BY model, advertiser_id, date ORDER BY gain DESC) AS place FROM gains)
    WHERE place <= 20 GROUP BY ALL
)
SELECT model, advertiser_id, date, dcg, coalesce(best, 0) AS ideal_dcg, dcg / best AS ndcg
FROM actual LEFT JOIN ideal USING (model, advertiser_id, date)
"""
