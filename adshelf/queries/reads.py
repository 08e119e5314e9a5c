"""Lookup, API response and statistics queries over the published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.operators import reads, statistics
from adshelf.operators.frames import union_all
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import TODAY, Dataset
from adshelf.schemas import MODELS, TOP_PRODUCT
from adshelf.sources.documents import export_documents
from adshelf.sources.files import create_scratch_folder

ADVERTISER = "K7QZ0BIGSHOP4W9XT2MV"

_NESTED_LIST = (
    "list({'product_reco': product_reco, 'rank': rank} ORDER BY rank, product_reco)"
)
_NESTED_HISTORIES = ", ".join(f"""coalesce((
        list({{'date': date::VARCHAR, 'product_reco': product_reco, 'rank': rank}}
            ORDER BY date DESC, rank, product_reco) FILTER (stored.model = '{model}')
    )[:140], []) AS {model}_history""" for model in MODELS)

STATISTICS_AS_OF = """known AS (SELECT as_of, stored.* FROM days JOIN stored ON date <= as_of),
amounts AS (
    SELECT as_of, 'advertisers' AS statistic, NULL::VARCHAR AS subject,
        count(DISTINCT advertiser_id) FILTER (model = 'top_product') AS amount
    FROM days LEFT JOIN known USING (as_of) GROUP BY as_of
    UNION ALL
    SELECT as_of, 'most_varied', advertiser_id, count(DISTINCT product_reco)
    FROM known WHERE model = 'top_product' GROUP BY as_of, advertiser_id
    UNION ALL
    SELECT as_of, model, product_reco, count(*) FROM known GROUP BY ALL
),
leaders AS (
    SELECT as_of, statistic,
        row_number() OVER (PARTITION BY as_of, statistic ORDER BY amount DESC, subject)::INT AS place, subject, amount
    FROM amounts QUALIFY place <= 5
)"""

_STATISTICS_FIELDS = """max(amount) FILTER (statistic = 'advertisers') AS total_advertisers_activos,
    coalesce(list({'advertiser_id': subject, 'unique_recos_top_product': amount} ORDER BY place)
        FILTER (statistic = 'most_varied'), []) AS advertisers_mas_variables,
    coalesce(list({'product_reco': subject, 'count': amount} ORDER BY place)
        FILTER (statistic = 'top_product'), []) AS top_5_top_product,
    coalesce(list({'product_reco': subject, 'count': amount} ORDER BY place)
        FILTER (statistic = 'top_ctr'), []) AS top_5_top_ctr"""


def advertiser_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return today's recommendations from each model for one advertiser."""
    published_df = Dataset(spark, sf_dir).published()
    return union_all(
        reads.recommendations(published_df, ADVERTISER, model, TODAY)
        for model in MODELS
    )


ADVERTISER_RECOMMENDATIONS_SQL = f"""
WITH {sql.STORED_CTE}
SELECT model, row_number() OVER (PARTITION BY model ORDER BY rank, product_reco)::INT AS place, product_reco, rank
FROM stored WHERE advertiser_id = '{ADVERTISER}' AND date = '2025-06-21' QUALIFY place <= 20
"""


def advertiser_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last seven days of recommendations from both models for one advertiser."""
    return reads.history(Dataset(spark, sf_dir).published(), ADVERTISER, TODAY)


ADVERTISER_HISTORY_SQL = f"""
WITH {sql.STORED_CTE}
SELECT model, row_number() OVER (PARTITION BY model ORDER BY date DESC, rank, product_reco)::INT AS place,
    date, product_reco, rank
FROM stored WHERE advertiser_id = '{ADVERTISER}' AND date BETWEEN '2025-06-15' AND '2025-06-21' QUALIFY place <= 140
"""


def recommendation_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export today's documents, one per advertiser and model, as JSON Lines and read them back."""
    documents_df = reads.build_recommendation_documents(
        Dataset(spark, sf_dir).published(), TODAY
    )
    return export_documents(
        documents_df,
        f"{create_scratch_folder(spark, 'documents')}/recommendations",
        "model",
    )


RECOMMENDATION_DOCUMENTS_SQL = f"""
WITH {sql.STORED_CTE}
SELECT model, advertiser_id, '2025-06-21' AS date, {_NESTED_LIST}[:20] AS recommendations
FROM stored WHERE stored.date = '2025-06-21' GROUP BY model, advertiser_id
"""


def history_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each advertiser's seven-day history as JSON Lines and read it back."""
    documents_df = reads.build_history_documents(
        Dataset(spark, sf_dir).published(), TODAY
    )
    return export_documents(
        documents_df, f"{create_scratch_folder(spark, 'documents')}/history"
    )


HISTORY_DOCUMENTS_SQL = f"""
WITH {sql.STORED_CTE}
SELECT advertiser_id, {_NESTED_HISTORIES}
FROM stored WHERE date BETWEEN '2025-06-15' AND '2025-06-21' GROUP BY advertiser_id
"""


def answer_recommendation_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the HTTP status and recommendations for each logged recommendation request."""
    dataset = Dataset(spark, sf_dir)
    return reads.answer_recommendation_requests(
        dataset["api_requests"], dataset.published()
    )


ANSWER_RECOMMENDATION_REQUESTS_SQL = f"""
WITH {sql.STORED_CTE}, asked AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'recommendations')
SELECT request_id,
    CASE WHEN count(rank) > 0 THEN 200 WHEN asked.model IN ('top_product', 'top_ctr') THEN 404 ELSE 400 END AS status,
    coalesce(({_NESTED_LIST} FILTER (rank IS NOT NULL))[:20], []) AS recommendations
FROM asked LEFT JOIN stored
    ON stored.model = asked.model AND stored.advertiser_id = asked.advertiser_id AND date = requested_at::DATE
GROUP BY request_id, asked.model
"""


def answer_history_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the HTTP status and both models' histories for each logged history request."""
    dataset = Dataset(spark, sf_dir)
    return reads.build_history_responses(dataset["api_requests"], dataset.published())


ANSWER_HISTORY_REQUESTS_SQL = f"""
WITH {sql.STORED_CTE}, asked AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'history')
SELECT request_id, if(count(rank) > 0, 200, 404) AS status, {_NESTED_HISTORIES}
FROM asked LEFT JOIN stored
    ON stored.advertiser_id = asked.advertiser_id AND date BETWEEN requested_at::DATE - 6 AND requested_at::DATE
GROUP BY request_id
"""


def answer_stats_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the statistics document for each logged stats request, as of the request date."""
    dataset = Dataset(spark, sf_dir)
    return statistics.build_stats_responses(
        dataset["api_requests"], dataset.published()
    )


ANSWER_STATS_REQUESTS_SQL = f"""
WITH {sql.STORED_CTE},
asked AS (SELECT DISTINCT request_id, requested_at::DATE AS as_of FROM api_requests WHERE endpoint = 'stats'),
days AS (SELECT DISTINCT as_of FROM asked),
{STATISTICS_AS_OF}
SELECT request_id, {_STATISTICS_FIELDS} FROM asked JOIN leaders USING (as_of) GROUP BY request_id
"""


def stats_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the statistics document as JSON and read it back."""
    document_df = statistics.stats_document(Dataset(spark, sf_dir).published(), TODAY)
    return export_documents(
        document_df, f"{create_scratch_folder(spark, 'documents')}/stats"
    )


STATS_DOCUMENT_SQL = f"""
WITH {sql.STORED_CTE}, days AS (SELECT DATE '2025-06-21' AS as_of), {STATISTICS_AS_OF}
SELECT {_STATISTICS_FIELDS} FROM leaders
"""


def stats_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the four summary statistics as of each publication date."""
    return statistics.compute_statistics_by_day(Dataset(spark, sf_dir).published())


STATS_BY_DAY_SQL = f"""
WITH {sql.STORED_CTE}, days AS (SELECT DISTINCT date AS as_of FROM stored), {STATISTICS_AS_OF}
SELECT * FROM leaders
"""


def advertiser_variation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct products across each advertiser's most-viewed lists."""
    top_product_df = Dataset(spark, sf_dir)["stored_top_product"].withColumn(
        "model", F.lit(TOP_PRODUCT)
    )
    return statistics.compute_advertiser_variation(top_product_df, TODAY)


ADVERTISER_VARIATION_SQL = """
SELECT advertiser_id, count(DISTINCT product_reco) AS variation, count(DISTINCT date) AS list_days
FROM stored_top_product WHERE date <= '2025-06-21' GROUP BY ALL
"""


def product_appearances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each product's recommendations per model and the distinct advertisers it was recommended to."""
    return statistics.count_product_appearances(
        Dataset(spark, sf_dir).published(), TODAY
    )


PRODUCT_APPEARANCES_SQL = f"""
WITH {sql.STORED_CTE}
SELECT product_reco, count(*) FILTER (model = 'top_product') AS top_product_count,
    count(*) FILTER (model = 'top_ctr') AS top_ctr_count, count(DISTINCT advertiser_id) AS advertisers
FROM stored WHERE date <= '2025-06-21' GROUP BY ALL
"""
