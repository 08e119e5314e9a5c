"""Queries that ingest, export and generate the three inputs."""

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import generate
from adshelf.operators.frames import union_with_label, union_all
from adshelf.operators.ingest import audit_files
from adshelf.operators.log_health import preview_logs
from adshelf.operators.traffic import Traffic
from adshelf.plans.daily import run_daily
from adshelf.plans.exports import export_inputs, index_exported_logs
from adshelf.plans.incremental import daily_counts_table
from adshelf.plans.ingestion import merge_delivery_counts, ingest, ingested_table
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import LOGICAL_DATE, Dataset
from adshelf.schemas import ADS_VIEWS, INPUT_SCHEMAS, LOG_SCHEMAS
from adshelf.session import map_concurrently, run_concurrently
from adshelf.sources.files import materialize, create_scratch_folder

ACTIVE_PER_INACTIVE = 4

_CHECKED_LINES = r"""split AS (
    SELECT *, if(
        regexp_full_match(line || ',', '((?:"(?:[^"]|"")*"|[^",]*),)+'),
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
        NULL) AS fields,
        CASE WHEN suffix(file_path, '/advertiser_ids.csv') THEN ['advertiser_id']
            WHEN suffix(file_path, '/product_views.csv') THEN ['advertiser_id', 'product_id', 'date']
            WHEN suffix(file_path, '/ads_views.csv') THEN ['advertiser_id', 'product_id', 'type', 'date']
        END AS needed
    FROM csv_lines
),
headers AS (
    SELECT file_path, fields AS names FROM split
    WHERE line_no = 1 AND list_sort([name FOR name IN fields IF list_contains(needed, name)]) = list_sort(needed)
),
bound AS (
    SELECT *, fields[list_position(names, 'advertiser_id')] AS advertiser_id,
        if(len(needed) > 1, fields[list_position(names, 'product_id')], NULL) AS product_id,
        if(len(needed) > 3, fields[list_position(names, 'type')], NULL) AS type,
        if(len(needed) > 1, fields[list_position(names, 'date')], NULL) AS date_text
    FROM split LEFT JOIN headers USING (file_path)
),
checked AS (
    SELECT *, CASE WHEN names IS NULL OR line_no <= 1 THEN NULL
        WHEN line = '' THEN 'empty'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
        WHEN date_text IS NULL OR (len(date_text) = 10 AND try_cast(date_text AS DATE)::VARCHAR = date_text) THEN 'good'
        ELSE 'bad_date' END AS finding
    FROM bound
)"""


def ingest_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw CSV deliveries into the three typed tables, quarantine invalid lines, and return the valid rows."""
    base_path = create_scratch_folder(spark, "ingest")
    ingest(Dataset(spark, sf_dir)["csv_lines"], base_path)
    valid_df = union_all(
        ingested_table(spark, base_path, name).read() for name in INPUT_SCHEMAS
    )
    return valid_df.select("file_path", "line_no", *ADS_VIEWS.names)


INGEST_CSV_FILES_SQL = f"""
WITH {_CHECKED_LINES}
SELECT file_path, line_no, advertiser_id, product_id, type, try_cast(date_text AS DATE) AS date
FROM checked WHERE finding = 'good'
"""


def daily_run_from_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw CSV deliveries, merge them into the daily counts, and publish one day's lists from those counts."""
    base_path = create_scratch_folder(spark, "deliveries")
    ingest(Dataset(spark, sf_dir)["csv_lines"], base_path)
    merge_delivery_counts(spark, base_path)
    traffic = Traffic(
        daily_counts_table(spark, base_path).read(),
        ingested_table(spark, base_path, "advertiser_ids").read(),
    )
    return run_daily(spark, base_path, LOGICAL_DATE, traffic=traffic)


DAILY_RUN_FROM_DELIVERIES_SQL = f"""
WITH {_CHECKED_LINES},
totals AS (
    SELECT advertiser_id, product_id, DATE '2025-06-25' AS date,
        count(*) FILTER (suffix(file_path, '/product_views.csv')) AS views,
        count(*) FILTER (type = 'impression') AS impressions, count(*) FILTER (type = 'click') AS clicks
    FROM checked
    WHERE finding = 'good' AND product_id IS NOT NULL AND date_text BETWEEN '2025-06-18' AND '2025-06-24'
        AND advertiser_id IN (
            SELECT advertiser_id FROM checked WHERE finding = 'good' AND suffix(file_path, '/advertiser_ids.csv')
        )
    GROUP BY advertiser_id, product_id
),
{sql.RANKED_TOTALS_CTE}
SELECT model, advertiser_id, date, product_id AS product_reco, rank FROM lists
"""


def csv_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each delivered file's header and count its invalid lines by reason."""
    return audit_files(Dataset(spark, sf_dir)["csv_lines"])


CSV_FILE_AUDIT_SQL = f"""
WITH {_CHECKED_LINES}
SELECT file_path, count(names) > 0 AS header_ok, count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (finding = 'empty') AS empty_lines, count(*) FILTER (finding = 'malformed') AS malformed_lines,
    count(*) FILTER (finding = 'bad_date') AS bad_date_lines, count(*) FILTER (finding = 'good') AS good_lines
FROM checked GROUP BY file_path
"""


def export_sorted_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the three inputs as CSV with the logs sorted by date, and return each date's row range."""
    base_path = create_scratch_folder(spark, "export")
    export_inputs(spark, Dataset(spark, sf_dir).inputs(), base_path, by_date=True)
    return index_exported_logs(spark, base_path)


EXPORT_SORTED_LOGS_SQL = f"""
WITH {sql.LOGS_CTE},
days AS (
    SELECT log_name, date, count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY log_name ORDER BY date NULLS LAST)::BIGINT AS last_row
    FROM logs GROUP BY log_name, date
)
SELECT log_name, date, row_count, last_row - row_count + 1 AS first_row, last_row FROM days
"""


def log_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 rows of each log in date order."""
    return preview_logs(
        {log_name: Dataset(spark, sf_dir)[log_name] for log_name in LOG_SCHEMAS}
    )


LOG_PREVIEW_SQL = f"""
WITH {sql.LOGS_CTE}
SELECT log_name,
    row_number() OVER (PARTITION BY log_name ORDER BY date, advertiser_id, product_id, type)::INT AS place,
    advertiser_id, product_id, type, date
FROM logs QUALIFY place <= 20
"""


def generate_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a synthetic catalog with as many active advertisers as the input, and export their IDs as CSV."""
    active_count = Dataset(spark, sf_dir)["advertiser_ids"].dropna().distinct().count()
    catalog_df = generate.generate_catalog(
        spark, active_count, active_count // ACTIVE_PER_INACTIVE
    )
    export_inputs(
        spark,
        {"advertiser_ids": generate.get_active_advertisers(catalog_df)},
        create_scratch_folder(spark, "generate"),
    )
    return catalog_df


def generate_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate synthetic logs from the catalog, matching the input row counts, and export them as date-sorted CSV."""
    dataset = Dataset(spark, sf_dir)
    base_path = create_scratch_folder(spark, "generate")
    row_counts = run_concurrently(
        spark, dataset["product_views"].count, dataset["ads_views"].count
    )
    synthetic_logs = generate.generate_logs(dataset["product_catalog"], *row_counts)

    def export_log(log_name: str) -> DataFrame:
        log_df = materialize(synthetic_logs[log_name], log_name)
        export_inputs(spark, {log_name: log_df}, base_path, by_date=True)
        return log_df

    exported_logs = dict(
        zip(synthetic_logs, map_concurrently(spark, export_log, synthetic_logs))
    )
    return union_with_label("log_name", exported_logs).select(
        "log_name", "row_no", *ADS_VIEWS.names
    )
