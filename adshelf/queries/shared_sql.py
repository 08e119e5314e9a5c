"""Common table expressions shared by the DuckDB queries. They favour readability over performance."""

ACTIVE_PREDICATE = "advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)"
NON_EMPTY_IDS_PREDICATE = "advertiser_id <> '' AND product_id <> ''"
ON_TIME_PREDICATE = "received_at <= list_date + INTERVAL 105 MINUTE"
MEASURE_SUMS = "sum(views)::BIGINT AS views, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks"

LOGS_CTE = """logs AS (
    SELECT 'product_views' AS log_name, advertiser_id, product_id, NULL::VARCHAR AS type, date, received_at
    FROM product_views
    UNION ALL
    SELECT 'ads_views', advertiser_id, product_id, type, date, received_at FROM ads_views
)"""

COUNTED_CTE = f"""{LOGS_CTE},
counted AS (
    SELECT advertiser_id, product_id, date, received_at,
        (log_name = 'product_views')::INT AS views,
        (type IS NOT DISTINCT FROM 'impression')::INT AS impressions,
        (type IS NOT DISTINCT FROM 'click')::INT AS clicks
    FROM logs
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
        AND (log_name = 'product_views' OR type IN ('impression', 'click'))
),
active AS (SELECT * FROM counted WHERE {ACTIVE_PREDICATE})"""

STORED_CTE = """stored AS (
    SELECT 'top_product' AS model, advertiser_id, date, product_reco, rank FROM stored_top_product
    UNION ALL
    SELECT 'top_ctr', advertiser_id, date, product_reco, rank FROM stored_top_ctr
)"""

REPAIRED_CTE = f"""{STORED_CTE},
repaired AS (
    SELECT model, advertiser_id, date, product_reco,
        row_number() OVER (PARTITION BY model, advertiser_id, date ORDER BY best, product_reco)::INT AS rank
    FROM (SELECT model, advertiser_id, date, product_reco, min(rank) AS best FROM stored GROUP BY ALL)
    QUALIFY rank <= 20
)"""


def build_calendar_cte(start_date: str, end_date: str) -> str:
    """Build the ``calendar`` CTE with one ``list_date`` per day from ``start_date`` to ``end_date``, inclusive."""
    date_series = (
        f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    )
    return f"calendar AS (SELECT unnest({date_series})::DATE AS list_date)"


def build_lists_cte(start_date: str, end_date: str, predicate: str = "true") -> str:
    """Build the windowed ``totals``, ``ranked`` and top-20 ``lists`` CTEs per active advertiser and list date."""
    return f"""{COUNTED_CTE},
{build_calendar_cte(start_date, end_date)},
totals AS (
    SELECT advertiser_id, product_id, list_date AS date, {MEASURE_SUMS}
    FROM active JOIN calendar ON active.date BETWEEN list_date - 7 AND list_date - 1
    WHERE {predicate}
    GROUP BY advertiser_id, product_id, list_date
),
{RANKED_TOTALS_CTE}"""


RANKED_TOTALS_CTE = """ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model, advertiser_id, date ORDER BY score DESC, product_id)::INT AS rank
    FROM (
        SELECT 'top_product' AS model, *, views::DOUBLE AS score FROM totals WHERE views > 0
        UNION ALL
        SELECT 'top_ctr', *, clicks / impressions FROM totals WHERE impressions > 0
    )
),
lists AS (SELECT * FROM ranked WHERE rank <= 20)"""

SINGLE_DAY_LISTS_CTE = build_lists_cte("2025-06-25", "2025-06-25")
FULL_MONTH_LISTS_CTE = build_lists_cte("2025-06-01", "2025-06-30")
