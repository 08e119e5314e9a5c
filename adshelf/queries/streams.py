"""Streaming queries. Each replays its input tables in four batches and restarts once mid-run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators.frames import union_with_label
from adshelf.operators.traffic import Traffic
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import FIRST_LIST_DATE, LAST_LIST_DATE, LIST_DATE, Dataset
from adshelf.queries.reads import STATISTICS_AS_OF
from adshelf.schemas import LOG_SCHEMAS, MODELS, RECEIVED_ADS_VIEWS
from adshelf.session import map_concurrently
from adshelf.sources.files import create_scratch_folder
from adshelf.streaming.lists import LiveTopProduct, NightlyTopCtr
from adshelf.streaming.logs import (
    ActiveAdvertiserFilter,
    ClickBurstDetector,
    DailyFunnel,
)
from adshelf.streaming.replay import DeliveryReplay
from adshelf.streaming.serving import LiveStatistics, RequestOutcomes

DELIVERY_CUTS = (date(2025, 6, 9), date(2025, 6, 20), date(2025, 6, 23))
RESTART_AFTER = 2


def _create_replay(spark: SparkSession) -> DeliveryReplay:
    return DeliveryReplay(spark, create_scratch_folder(spark, "stream"), DELIVERY_CUTS)


def stream_filter_active(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the ad event stream to active advertisers and return the output table."""
    dataset = Dataset(spark, sf_dir)
    replay = _create_replay(spark)
    ads_df = replay.stream("ads_views", dataset["ads_views"], "received_at")
    job = ActiveAdvertiserFilter(spark, replay.folder, RECEIVED_ADS_VIEWS)
    replay.run(lambda: job.start(ads_df, dataset["advertiser_ids"]), RESTART_AFTER)
    return job.table.read().drop("batch")


STREAM_FILTER_ACTIVE_SQL = f"""
SELECT advertiser_id, product_id, type, date, received_at FROM ads_views WHERE {sql.ACTIVE_PREDICATE}
"""


def stream_daily_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate both log streams into daily totals per active advertiser and return the final table."""
    dataset = Dataset(spark, sf_dir)
    replay = _create_replay(spark)
    views_df, ads_df = map_concurrently(
        spark, lambda log: replay.stream(log, dataset[log], "received_at"), LOG_SCHEMAS
    )
    job = DailyFunnel(spark, replay.folder)
    replay.run(
        lambda: job.start(Traffic.of(views_df, ads_df, dataset["advertiser_ids"])),
        RESTART_AFTER,
    )
    return job.table.read()


STREAM_DAILY_FUNNEL_SQL = f"""
WITH {sql.COUNTED_CTE}
SELECT advertiser_id, date, {sql.MEASURE_SUMS}, sum(clicks) / nullif(sum(impressions), 0) AS ctr FROM active GROUP BY ALL
"""


def stream_top_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the next day's most-viewed lists as views arrive and return the final lists."""
    dataset = Dataset(spark, sf_dir)
    replay = _create_replay(spark)
    views_df = replay.stream("product_views", dataset["product_views"], "received_at")
    job = LiveTopProduct(spark, replay.folder, LIST_DATE)
    replay.run(
        lambda: job.start(
            Traffic.of(views_df, advertiser_ids=dataset["advertiser_ids"])
        ),
        RESTART_AFTER,
    )
    return job.current()


STREAM_TOP_PRODUCT_SQL = f"""
WITH {sql.SINGLE_DAY_LISTS_CTE}
SELECT advertiser_id, rank, product_id, views FROM lists WHERE model = 'top_product'
"""


def stream_top_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each day's top-CTR lists once the stream passes the 01:45 cutoff and return all published lists."""
    dataset = Dataset(spark, sf_dir)
    replay = _create_replay(spark)
    ads_df = replay.stream("ads_views", dataset["ads_views"], "received_at")
    job = NightlyTopCtr(
        spark, replay.folder, dataset["advertiser_ids"], FIRST_LIST_DATE, LAST_LIST_DATE
    )
    replay.run(lambda: job.start(ads_df), RESTART_AFTER)
    job.finish()
    return job.table.read()


STREAM_TOP_CTR_SQL = f"""
WITH {sql.build_lists_cte("2025-06-01", "2025-06-30", sql.ON_TIME_PREDICATE)}
SELECT advertiser_id, date, rank, product_id, score AS ctr FROM lists WHERE model = 'top_ctr'
"""


def stream_click_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect click bursts per product and return the alert table."""
    replay = _create_replay(spark)
    ads_df = replay.stream(
        "ads_views", Dataset(spark, sf_dir)["ads_views"], "received_at"
    )
    job = ClickBurstDetector(spark, replay.folder)
    replay.run(lambda: job.start(ads_df), RESTART_AFTER)
    job.finish()
    return job.table.read().drop("batch")


STREAM_CLICK_BURSTS_SQL = """
WITH moments AS (
    SELECT advertiser_id, product_id, received_at, count(*) AS clicks FROM ads_views
    WHERE type = 'click' AND advertiser_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY advertiser_id, product_id ORDER BY received_at)
        + INTERVAL 10 MINUTE AS is_after_gap
    FROM moments
),
bursts AS (
    SELECT *, count(*) FILTER (is_after_gap) OVER (PARTITION BY advertiser_id, product_id ORDER BY received_at) AS burst
    FROM gaps
)
SELECT advertiser_id, product_id, min(received_at) AS first_at, max(received_at) AS last_at,
    sum(clicks)::BIGINT AS clicks
FROM bursts GROUP BY advertiser_id, product_id, burst HAVING sum(clicks) >= 5
"""


def stream_request_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count recommendation requests by hour and outcome and return the final table."""
    dataset = Dataset(spark, sf_dir)
    replay = _create_replay(spark)
    requests_df = replay.stream("api_requests", dataset["api_requests"], "requested_at")
    job = RequestOutcomes(spark, replay.folder, dataset.published())
    replay.run(lambda: job.start(requests_df), RESTART_AFTER)
    return job.table.read().drop("date")


STREAM_REQUEST_OUTCOMES_SQL = f"""
WITH {sql.STORED_CTE},
asked AS (
    SELECT DISTINCT *, requested_at::DATE AS date, coalesce(model IN ('top_product', 'top_ctr'), false) AS is_valid
    FROM api_requests WHERE endpoint = 'recommendations'
),
found AS (SELECT DISTINCT model, advertiser_id, date, true AS is_found FROM stored)
SELECT date_trunc('hour', requested_at) AS hour_start, count(is_found) AS served,
    count(*) FILTER (is_valid AND is_found IS NULL) AS not_found, count(*) FILTER (NOT is_valid) AS bad_model
FROM asked LEFT JOIN found USING (model, advertiser_id, date) GROUP BY ALL
"""


def stream_ranking_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the four summary statistics as lists are published and return the final table."""
    dataset = Dataset(spark, sf_dir)
    replay = _create_replay(spark)
    streams = map_concurrently(
        spark,
        lambda model: replay.stream(model, dataset[f"stored_{model}"], "date"),
        MODELS,
    )
    published_df = union_with_label("model", dict(zip(MODELS, streams)))
    job = LiveStatistics(spark, replay.folder)
    replay.run(lambda: job.start(published_df), RESTART_AFTER)
    return job.table.read()


STREAM_RANKING_STATS_SQL = f"""
WITH {sql.STORED_CTE}, days AS (SELECT 'infinity'::DATE AS as_of), {STATISTICS_AS_OF}
SELECT statistic, place, subject, amount FROM leaders
"""
