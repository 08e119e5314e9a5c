"""Reports on the event logs, active advertisers and product catalog."""

from pyspark.sql import DataFrame, SparkSession

from adshelf.functions.dates import add_days
from adshelf.operators import groups, log_health, traffic_reports
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import (
    FIRST_LIST_DATE,
    FIRST_LOG_DATE,
    LAST_LIST_DATE,
    LAST_LOG_DATE,
    LIST_DATE,
    Dataset,
)
from adshelf.schemas import WINDOW_DAYS


def _union_logs(dataset: Dataset) -> DataFrame:
    return log_health.union_logs(dataset["product_views"], dataset["ads_views"])


def log_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the log rows that would be silently dropped or miscounted, per arrival date."""
    return log_health.build_quality_report(_union_logs(Dataset(spark, sf_dir)))


LOG_QUALITY_REPORT_SQL = f"""
WITH {sql.LOGS_CTE}
SELECT log_name, received_at::DATE AS received_day, count(*) AS row_count,
    count(*) FILTER (advertiser_id IS NULL OR product_id IS NULL) AS null_ids,
    count(*) FILTER (date IS NULL) AS null_dates,
    count(*) FILTER (NOT regexp_full_match(advertiser_id, '[A-Z0-9]{{20}}')) AS odd_advertisers,
    count(*) FILTER (NOT regexp_full_match(product_id, '[a-z0-9]{{6}}')) AS odd_products,
    count(*) FILTER (log_name = 'ads_views' AND coalesce(type, '') NOT IN ('impression', 'click')) AS odd_types,
    count(*) FILTER (date > received_at::DATE) AS future_dates
FROM logs GROUP BY ALL
"""


def arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise arrival delays per event date and count the rows that miss the nightly run."""
    return log_health.summarise_arrival_delays(_union_logs(Dataset(spark, sf_dir)))


ARRIVAL_DELAYS_SQL = f"""
WITH {sql.LOGS_CTE},
delays AS (
    SELECT *, date_diff('minute', date::TIMESTAMP, date_trunc('minute', received_at)) AS delay
    FROM logs WHERE date IS NOT NULL
)
SELECT log_name, date, count(*) AS row_count,
    count(*) FILTER (received_at > date + 1 + INTERVAL 105 MINUTE) AS missed_first_run,
    count(*) FILTER (received_at > date + 7 + INTERVAL 105 MINUTE) AS missed_all_runs,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay
FROM delays GROUP BY log_name, date
"""


def inactive_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise traffic dropped by the active-advertiser filter, with any active id that matches once normalised."""
    dataset = Dataset(spark, sf_dir)
    return log_health.summarise_inactive_traffic(
        _union_logs(dataset), dataset["advertiser_ids"]
    )


_PLAIN_ID = "translate(trim(advertiser_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

INACTIVE_TRAFFIC_SQL = f"""
WITH {sql.LOGS_CTE},
rejected AS (
    SELECT advertiser_id, {_PLAIN_ID} AS plain_id,
        count(*) FILTER (log_name = 'product_views') AS view_rows, count(*) FILTER (log_name = 'ads_views') AS ad_rows
    FROM logs ANTI JOIN advertiser_ids USING (advertiser_id) GROUP BY ALL
),
matches AS (SELECT {_PLAIN_ID} AS plain_id, min(advertiser_id) AS near_match FROM advertiser_ids GROUP BY ALL)
SELECT advertiser_id, view_rows, ad_rows, near_match FROM rejected LEFT JOIN matches USING (plain_id)
"""


def advertiser_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each active advertiser's expected list coverage (full, short or none) and latest traffic date."""
    return traffic_reports.compute_advertiser_coverage(
        Dataset(spark, sf_dir).active_traffic(), LIST_DATE
    )


ADVERTISER_COVERAGE_SQL = f"""
WITH {sql.COUNTED_CTE},
seen AS (
    SELECT advertiser_id,
        count(DISTINCT product_id) FILTER (views = 1 AND date >= '2025-06-18') AS viewed_products,
        count(DISTINCT product_id) FILTER (impressions = 1 AND date >= '2025-06-18') AS shown_products,
        max(date) AS last_seen
    FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
    LEFT JOIN (SELECT * FROM counted WHERE clicks = 0 AND date <= '2025-06-24') USING (advertiser_id)
    GROUP BY ALL
)
SELECT advertiser_id, viewed_products, shown_products,
    CASE WHEN viewed_products >= 20 AND shown_products >= 20 THEN 'full'
        WHEN viewed_products + shown_products = 0 THEN 'none' ELSE 'short' END AS coverage,
    last_seen
FROM seen
"""


def catalog_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each catalog's viewed, advertised and recommended products, plus off-catalog recommendations."""
    dataset = Dataset(spark, sf_dir)
    return traffic_reports.compute_catalog_coverage(
        dataset["product_catalog"],
        dataset["product_views"],
        dataset["ads_views"],
        dataset.published(),
    )


CATALOG_COVERAGE_SQL = f"""
WITH {sql.STORED_CTE},
offers AS (SELECT DISTINCT advertiser_id, product_id, true AS is_offered FROM product_catalog),
seen AS (SELECT DISTINCT advertiser_id, product_id, true AS is_viewed FROM product_views),
ads AS (SELECT DISTINCT advertiser_id, product_id, true AS is_shown FROM ads_views WHERE type = 'impression'),
picks AS (SELECT DISTINCT advertiser_id, product_reco AS product_id, true AS is_picked FROM stored)
SELECT advertiser_id, count(product_id) FILTER (is_offered) AS catalog_products,
    count(is_viewed) AS viewed, count(is_shown) AS shown, count(is_picked) FILTER (is_offered) AS recommended,
    count(*) FILTER (is_offered IS NULL) AS off_catalog, recommended / nullif(catalog_products, 0) AS coverage
FROM offers LEFT JOIN seen USING (advertiser_id, product_id) LEFT JOIN ads USING (advertiser_id, product_id)
FULL JOIN picks USING (advertiser_id, product_id)
GROUP BY advertiser_id HAVING count(is_offered) > 0
"""


def click_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products with more clicks than impressions in a ranking window."""
    return traffic_reports.detect_click_anomalies(
        Dataset(spark, sf_dir).active_ads(), FIRST_LIST_DATE, LAST_LIST_DATE
    )


CLICK_ANOMALIES_SQL = f"""
WITH {sql.FULL_MONTH_LISTS_CTE}
SELECT advertiser_id, product_id, date, impressions, clicks, if(impressions = 0, 'dropped', 'inflated') AS effect,
    clicks / nullif(impressions, 0) AS ctr
FROM totals WHERE clicks > impressions
"""


def traffic_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect spikes and drops in each active advertiser's daily views relative to the previous seven days."""
    start_date = add_days(FIRST_LOG_DATE, WINDOW_DAYS)
    return traffic_reports.detect_view_anomalies(
        Dataset(spark, sf_dir).active_views(), start_date, LAST_LOG_DATE
    )


TRAFFIC_ANOMALIES_SQL = f"""
WITH {sql.COUNTED_CTE}, {sql.build_calendar_cte("2025-05-26", "2025-06-29")},
days AS (
    SELECT advertiser_id, list_date AS date,
        count(*) FILTER (active.date = list_date) AS views, count(*) FILTER (active.date < list_date) AS prior_views
    FROM active JOIN calendar ON active.date BETWEEN list_date - 7 AND list_date
    WHERE active.views = 1 GROUP BY advertiser_id, list_date
)
SELECT *, CASE WHEN 7 * views > 3 * prior_views THEN 'spike' WHEN 21 * views < prior_views THEN 'drop' END AS anomaly
FROM days WHERE views + prior_views >= 50 AND anomaly IS NOT NULL
"""


def traffic_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic by advertiser and week, with subtotals and a grand total."""
    return traffic_reports.compute_weekly_rollup(
        Dataset(spark, sf_dir).active_traffic()
    )


TRAFFIC_ROLLUP_SQL = f"""
WITH {sql.COUNTED_CTE}
SELECT ['advertiser_week', 'advertiser', 'week', 'total'][1 + grouping(advertiser_id, week_start)] AS level,
    advertiser_id, week_start, {sql.MEASURE_SUMS}, count(DISTINCT product_id) AS products,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM active)
GROUP BY CUBE (advertiser_id, week_start) HAVING count(*) > 0
"""


def advertiser_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of advertisers linked by shared product ids."""
    return groups.find_advertiser_groups(Dataset(spark, sf_dir)["product_catalog"])


ADVERTISER_GROUPS_SQL = """
WITH RECURSIVE offers AS (SELECT DISTINCT advertiser_id, product_id FROM product_catalog),
links AS (
    SELECT DISTINCT a.advertiser_id AS member, b.advertiser_id AS other FROM offers a JOIN offers b USING (product_id)
),
reached(advertiser_id, member) AS (
    SELECT advertiser_id, advertiser_id FROM offers
    UNION
    SELECT advertiser_id, other FROM reached JOIN links USING (member)
)
SELECT advertiser_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
