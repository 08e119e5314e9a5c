"""Queries that update tables incrementally."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_columns
from adshelf.functions.dates import add_days
from adshelf.operators.frames import union_with_label, union_all
from adshelf.operators.traffic import Traffic
from adshelf.plans.incremental import (
    LogStore,
    RollingViews,
    append_by_arrival_day,
    daily_counts_table,
    date_partitioned_log_table,
    merge_counts,
    split_deliveries,
)
from adshelf.plans.maintenance import active_periods_table, merge_snapshots
from adshelf.queries import shared_sql as sql
from adshelf.queries.dataset import LIST_DATE, Dataset
from adshelf.schemas import LOG_SCHEMAS
from adshelf.session import (
    COUNT_TASK_BYTES,
    DISTINCT_TASK_BYTES,
    map_concurrently,
    small_tasks,
    small_tasks_for,
)
from adshelf.sources.files import materialize, create_scratch_folder

DELIVERY_CUTS = (date(2025, 6, 9), date(2025, 6, 23))
SNAPSHOT_CUT = date(2025, 6, 15)


def append_log_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append three deliveries to each log table, replaying the second, and count the stored rows."""
    dataset = Dataset(spark, sf_dir)
    base_path = create_scratch_folder(spark, "logs")

    def load_log(log_name: str) -> DataFrame:
        store = LogStore(spark, base_path, log_name)
        deliveries = split_deliveries(dataset[log_name], DELIVERY_CUTS)
        for delivery_id in (1, 2, 2, 3):
            store.append(delivery_id, deliveries[delivery_id])
        return store.table.read()

    logs_df = union_with_label(
        "log_name",
        dict(zip(LOG_SCHEMAS, map_concurrently(spark, load_log, LOG_SCHEMAS))),
    )
    return logs_df.groupBy("log_name", "date", "delivery").agg(
        F.count("*").alias("row_count")
    )


APPEND_LOG_DELIVERIES_SQL = f"""
WITH {sql.LOGS_CTE}
SELECT log_name, date,
    CASE WHEN received_at < '2025-06-09' THEN 1 WHEN received_at < '2025-06-23' THEN 2 ELSE 3 END AS delivery,
    count(*) AS row_count
FROM logs WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""


def compact_log_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the small files left by daily deliveries in both log tables, and count rows and files per date."""
    dataset = Dataset(spark, sf_dir)
    base_path = create_scratch_folder(spark, "logs")

    def compact_log(log_name: str) -> DataFrame:
        table = date_partitioned_log_table(spark, base_path, log_name)
        append_by_arrival_day(table, dataset[log_name])
        files_before_df = materialize(
            table.file_sizes().withColumnRenamed("files", "files_before"), "files"
        )
        table.compact()
        row_counts_df = (
            table.read()
            .groupBy(*table.schema.names)
            .agg(F.count("*").alias("row_count"))
        )
        return union_all(
            [
                row_counts_df,
                files_before_df,
                table.file_sizes().withColumnRenamed("files", "files_after"),
            ]
        )

    stats_df = union_with_label(
        "log_name",
        dict(zip(LOG_SCHEMAS, map_concurrently(spark, compact_log, LOG_SCHEMAS))),
    )
    counts_df = stats_df.groupBy("log_name", "date").agg(
        *sum_columns("row_count"),
        F.count("row_count").alias("distinct_rows"),
        F.count_distinct(F.col("received_at").cast("date")).alias("arrival_days"),
        *sum_columns("files_before", "files_after"),
    )
    # Use small input splits and scale shuffle partitions to the table size. Both settings apply only inside this block,
    # so materialize the counts (one row per log and date) here.
    with small_tasks(spark, DISTINCT_TASK_BYTES), small_tasks_for(
        counts_df, COUNT_TASK_BYTES
    ):
        return materialize(counts_df, "counts")


def merge_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three deliveries into the daily counts table, replaying the last, and return the table."""
    dataset = Dataset(spark, sf_dir)
    counts_table = daily_counts_table(spark, create_scratch_folder(spark, "counts"))
    view_deliveries, ad_deliveries = (
        split_deliveries(dataset[log_name], DELIVERY_CUTS) for log_name in LOG_SCHEMAS
    )
    for delivery_id in (1, 2, 3, 3):
        merge_counts(
            counts_table,
            delivery_id,
            Traffic.of(view_deliveries[delivery_id], ad_deliveries[delivery_id]),
        )
    return counts_table.read()


MERGE_DAILY_COUNTS_SQL = f"""
WITH {sql.COUNTED_CTE}
SELECT advertiser_id, product_id, date, {sql.MEASURE_SUMS} FROM counted GROUP BY ALL
"""


def roll_window_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save rolling seven-day view totals, advance the window by one day, and return the changes per product."""
    traffic = Traffic.of(Dataset(spark, sf_dir)["product_views"])
    rolling_views = RollingViews(spark, create_scratch_folder(spark, "window"))
    rolling_views.start(traffic, add_days(LIST_DATE, -1))
    return rolling_views.advance(traffic, LIST_DATE)


ROLL_WINDOW_FORWARD_SQL = f"""
WITH {sql.COUNTED_CTE},
marked AS (
    SELECT advertiser_id, product_id,
        date BETWEEN '2025-06-17' AND '2025-06-23' AND received_at <= '2025-06-24 01:45:00' AS in_old,
        date BETWEEN '2025-06-18' AND '2025-06-24' AND received_at <= '2025-06-25 01:45:00' AS in_new
    FROM counted WHERE views = 1
)
SELECT advertiser_id, product_id, count(*) FILTER (in_old) AS views_before, count(*) FILTER (NOT in_old) AS added,
    count(*) FILTER (NOT in_new) AS expired, count(*) FILTER (in_new) AS views_after
FROM marked WHERE in_old OR in_new GROUP BY ALL
"""


def active_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the active periods table from snapshots before ``SNAPSHOT_CUT``, merge in the rest, and return it."""
    snapshots_df = Dataset(spark, sf_dir)["advertiser_snapshots"]
    periods = active_periods_table(spark, create_scratch_folder(spark, "periods"))
    merge_snapshots(periods, snapshots_df.where(F.col("ds") < SNAPSHOT_CUT))
    merge_snapshots(periods, snapshots_df.where(F.col("ds") >= SNAPSHOT_CUT))
    return periods.read()


ACTIVE_PERIODS_SQL = """
WITH listed AS (SELECT DISTINCT advertiser_id, ds FROM advertiser_snapshots WHERE advertiser_id IS NOT NULL),
days AS (SELECT DISTINCT ds FROM advertiser_snapshots),
ends AS (
    SELECT advertiser_id, ds, (
        SELECT min(days.ds) FROM days
        WHERE days.ds > own.ds
            AND days.ds NOT IN (SELECT listed.ds FROM listed WHERE listed.advertiser_id = own.advertiser_id)
    ) AS valid_to
    FROM listed own
)
SELECT advertiser_id, min(ds) AS valid_from, valid_to, count(*) AS snapshots FROM ends GROUP BY ALL
"""
