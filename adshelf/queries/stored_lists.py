"""Maintenance and analysis queries for the published recommendation lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.operators import missing_lists, stored_lists
from adshelf.operators.rankings import to_published_schema, daily_lists
from adshelf.plans import maintenance
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import TODAY, Dataset
from adshelf.sources.files import create_scratch_folder

LATE_BATCH = (date(2025, 6, 10), date(2025, 6, 17))

_BEST_RANKS = f"""{sql.STORED_CTE},
best AS (SELECT model, advertiser_id, date, product_reco, min(rank) AS rank FROM stored GROUP BY ALL)"""


def repair_stored_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate, re-rank and trim the lists in copies of the published tables and return the result."""
    published_tables = Dataset(spark, sf_dir).copy_published(
        create_scratch_folder(spark, "repair")
    )
    maintenance.repair_published_lists(published_tables)
    return published_tables.read()


REPAIR_STORED_RANKINGS_SQL = f"WITH {sql.REPAIRED_CTE} SELECT * FROM repaired"


def purge_inactive_advertisers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive inactive advertisers' lists from copies of the published tables and count kept and archived rows."""
    dataset = Dataset(spark, sf_dir)
    base_dir = create_scratch_folder(spark, "purge")
    published_tables = dataset.copy_published(base_dir)
    archive_table = maintenance.archive_table(spark, base_dir)
    maintenance.purge_inactive(
        published_tables, archive_table, dataset["advertiser_ids"]
    )
    return maintenance.summarize_purges(published_tables, archive_table)


PURGE_INACTIVE_ADVERTISERS_SQL = f"""
WITH {sql.STORED_CTE}
SELECT model, date, count(*) FILTER (is_kept) AS kept_rows, count(*) FILTER (NOT is_kept) AS archived_rows,
    count(DISTINCT advertiser_id) FILTER (NOT is_kept) AS archived_advertisers
FROM (SELECT *, coalesce({sql.ACTIVE_PREDICATE}, false) AS is_kept FROM stored) GROUP BY ALL
"""


def upsert_latest_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three batches out of order (middle batch last) into the latest-lists table and return it."""
    published_df = Dataset(spark, sf_dir).published()
    latest_table = maintenance.latest_lists_table(
        spark, create_scratch_folder(spark, "latest")
    )
    date_col = F.col("date")
    for batch_filter in (
        date_col < LATE_BATCH[0],
        date_col > LATE_BATCH[1],
        date_col.between(*LATE_BATCH),
    ):
        maintenance.upsert_latest(latest_table, published_df.where(batch_filter))
    return latest_table.read()


UPSERT_LATEST_LISTS_SQL = f"""
WITH {sql.REPAIRED_CTE}
SELECT model, advertiser_id, date, list(product_reco ORDER BY rank) AS products
FROM repaired GROUP BY model, advertiser_id, date
QUALIFY date = max(date) OVER (PARTITION BY model, advertiser_id)
"""


def rank_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rank changes between yesterday's and today's published lists."""
    return stored_lists.compute_rank_changes(Dataset(spark, sf_dir).published(), TODAY)


RANK_CHANGES_SQL = f"""
WITH {_BEST_RANKS}
SELECT model, advertiser_id, product_reco, earlier.rank AS old_rank, later.rank AS new_rank,
    CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'dropped'
        WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
FROM (SELECT * FROM best WHERE date = '2025-06-20') earlier
FULL JOIN (SELECT * FROM best WHERE date = '2025-06-21') later USING (model, advertiser_id, product_reco)
WHERE earlier.rank IS DISTINCT FROM later.rank
"""


def audit_stored_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find published lists with duplicate rows, duplicate products, or conflicting, missing or invalid ranks."""
    return stored_lists.audit_lists(Dataset(spark, sf_dir).published())


AUDIT_STORED_RANKINGS_SQL = f"""
WITH {sql.STORED_CTE},
marked AS (
    SELECT *, count(DISTINCT product_reco) OVER (PARTITION BY model, advertiser_id, date, rank) > 1 AS is_contested,
        count(DISTINCT rank) OVER (PARTITION BY model, advertiser_id, date, product_reco) > 1 AS is_repeated
    FROM stored
),
faults AS (
    SELECT model, advertiser_id, date, count(*) AS row_count,
        count(*) - count(DISTINCT (product_reco, rank)) AS repeated_rows,
        count(DISTINCT rank) FILTER (is_contested) AS contested_ranks,
        count(DISTINCT product_reco) FILTER (is_repeated) AS repeated_products,
        list(DISTINCT rank) AS held, count(*) FILTER (rank NOT BETWEEN 1 AND 20) AS invalid_ranks
    FROM marked GROUP BY ALL
)
SELECT model, advertiser_id, date, row_count, repeated_rows, contested_ranks, repeated_products,
    len([n FOR n IN range(1, 21) IF n < list_max(held) AND NOT list_contains(held, n)]) AS missing_ranks, invalid_ranks
FROM faults WHERE repeated_rows + contested_ranks + repeated_products + missing_ranks + invalid_ranks > 0
"""


def reconcile_stored_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile one day's published lists with lists recomputed from the current logs and active advertisers."""
    dataset = Dataset(spark, sf_dir)
    recomputed_df = to_published_schema(daily_lists(dataset.active_traffic(), TODAY))
    return stored_lists.reconcile_lists(
        dataset.published().where(F.col("date") == TODAY), recomputed_df
    )


RECONCILE_STORED_RANKINGS_SQL = f"""
WITH {sql.STORED_CTE}, {sql.build_lists_cte("2025-06-21", "2025-06-21")},
kept AS (SELECT model, advertiser_id, product_reco AS product_id, rank FROM stored WHERE date = '2025-06-21')
SELECT model, advertiser_id,
    count(DISTINCT kept.product_id) AS stored_products, count(DISTINCT lists.product_id) AS fresh_products,
    count(DISTINCT kept.product_id) FILTER (lists.rank IS NOT NULL) AS common_products,
    count(DISTINCT kept.product_id) FILTER (lists.rank = kept.rank) AS same_rank
FROM kept FULL JOIN lists USING (model, advertiser_id, product_id) GROUP BY ALL
"""


def list_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute product churn between consecutive published lists."""
    return stored_lists.compute_list_churn(Dataset(spark, sf_dir).published())


LIST_CHURN_SQL = f"""
WITH {sql.STORED_CTE},
sets AS (SELECT model, advertiser_id, date, list(DISTINCT product_reco) AS products FROM stored GROUP BY ALL),
steps AS (
    SELECT *, lag(date) OVER series AS previous_date, lag(products) OVER series AS previous FROM sets
    WINDOW series AS (PARTITION BY model, advertiser_id ORDER BY date)
)
SELECT model, advertiser_id, date, previous_date, len(list_intersect(products, previous)) AS kept,
    len(products) - kept AS entered, len(previous) - kept AS dropped,
    (entered + dropped) / (kept + entered + dropped) AS churn
FROM steps WHERE previous_date IS NOT NULL
"""


def model_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the overlap and mean rank gap between the two models' published lists, per advertiser and date."""
    return stored_lists.compute_model_agreement(Dataset(spark, sf_dir).published())


MODEL_AGREEMENT_SQL = f"""
WITH {_BEST_RANKS}
SELECT advertiser_id, date, count(v.rank) AS view_products, count(c.rank) AS ctr_products,
    count(v.rank - c.rank) AS common_products, count(v.rank - c.rank) / count(*) AS overlap,
    avg(abs(v.rank - c.rank)) AS mean_rank_gap
FROM (SELECT * FROM best WHERE model = 'top_product') v
FULL JOIN (SELECT * FROM best WHERE model = 'top_ctr') c USING (advertiser_id, date, product_reco)
GROUP BY ALL
"""


def fill_short_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pad active advertisers' short or missing lists with their most-viewed catalog products as a fallback."""
    dataset = Dataset(spark, sf_dir)
    input_dfs = (
        dataset.published(),
        dataset["advertiser_ids"],
        dataset["product_catalog"],
        dataset["product_views"],
    )
    return missing_lists.fill_short_lists(*input_dfs, TODAY)


FILL_SHORT_LISTS_SQL = f"""
WITH {_BEST_RANKS},
listed AS (SELECT * FROM best WHERE date = '2025-06-21'),
short AS (
    SELECT model, advertiser_id
    FROM (SELECT DISTINCT advertiser_id, unnest(['top_product', 'top_ctr']) AS model FROM advertiser_ids)
    LEFT JOIN listed USING (model, advertiser_id) GROUP BY ALL HAVING count(product_reco) < 20
),
offers AS (
    SELECT DISTINCT advertiser_id, product_id AS product_reco, coalesce(views, 0) AS views FROM product_catalog
    LEFT JOIN (SELECT product_id, count(*) AS views FROM product_views WHERE date < '2025-06-21' GROUP BY ALL)
        USING (product_id)
    WHERE product_id IS NOT NULL
),
candidates AS (
    SELECT model, advertiser_id, product_reco, 'published' AS source, rank AS turn
    FROM short JOIN listed USING (model, advertiser_id)
    UNION ALL
    SELECT model, advertiser_id, product_reco, 'catalog', -views
    FROM short JOIN offers USING (advertiser_id) ANTI JOIN listed USING (model, advertiser_id, product_reco)
)
SELECT model, advertiser_id,
    row_number() OVER (PARTITION BY model, advertiser_id ORDER BY source DESC, turn, product_reco)::INT AS rank,
    product_reco, source
FROM candidates QUALIFY rank <= 20
"""


def explain_missing_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the root cause for each recommendation request that returned no list."""
    dataset = Dataset(spark, sf_dir)
    input_dfs = (
        dataset["api_requests"],
        dataset.published(),
        dataset["advertiser_snapshots"],
    )
    return missing_lists.explain_missing_lists(*input_dfs, dataset.all_traffic())


EXPLAIN_MISSING_LISTS_SQL = f"""
WITH {sql.STORED_CTE}, {sql.COUNTED_CTE},
unanswered AS (
    SELECT DISTINCT request_id, advertiser_id, model, date AS list_date
    FROM (SELECT *, requested_at::DATE AS date FROM api_requests) ANTI JOIN stored USING (model, advertiser_id, date)
    WHERE endpoint = 'recommendations' AND model IN ('top_product', 'top_ctr')
),
asked AS (
    SELECT unanswered.*, count(date) AS events, count(date) FILTER ({sql.ON_TIME_PREDICATE}) AS timely_events
    FROM unanswered LEFT JOIN counted ON counted.advertiser_id = unanswered.advertiser_id
        AND date BETWEEN list_date - 7 AND list_date - 1 AND if(model = 'top_product', views, impressions) = 1
    GROUP BY ALL
)
SELECT request_id,
    CASE WHEN NOT EXISTS (FROM advertiser_snapshots WHERE advertiser_id = asked.advertiser_id) THEN 'unknown_advertiser'
        WHEN NOT EXISTS (FROM advertiser_snapshots WHERE ds = list_date - 1) THEN 'no_run'
        WHEN NOT EXISTS (FROM stored WHERE model = asked.model AND date = list_date) THEN 'not_loaded'
        WHEN NOT EXISTS (FROM advertiser_snapshots WHERE advertiser_id = asked.advertiser_id AND ds = list_date - 1)
            THEN 'inactive'
        WHEN events = 0 THEN 'no_traffic' WHEN timely_events = 0 THEN 'late_traffic' ELSE 'unexplained' END AS cause,
    events, timely_events
FROM asked
"""
