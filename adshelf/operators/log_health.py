"""Data quality reports on the raw logs: malformed rows, late arrivals and rows dropped by the active filter.

A ``logs`` DataFrame is the union of both logs with a ``log_name`` column, as returned by ``union_logs``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_columns
from adshelf.functions.dates import RUN_TIME
from adshelf.operators.frames import union_with_label
from adshelf.operators.joins import anti_join, join_lookup
from adshelf.operators.ordering import top_n_per_group
from adshelf.schemas import ADS_VIEWS, CLICK, IMPRESSION, TIMESTAMP, WINDOW_DAYS
from adshelf.sources.files import materialize

# Expected formats of advertiser and product IDs.
ADVERTISER_ID_PATTERN = r"\A[A-Z0-9]{20}\z"
PRODUCT_ID_PATTERN = r"\A[a-z0-9]{6}\z"

PREVIEW_ROW_LIMIT = 20
ASCII_LOWERCASE = "abcdefghijklmnopqrstuvwxyz"


def union_logs(product_views: DataFrame, ads_views: DataFrame) -> DataFrame:
    """Union both logs and label each row with ``log_name``. ``type`` is null for product views."""
    return union_with_label(
        "log_name", {"product_views": product_views, "ads_views": ads_views}
    )


def preview_logs(
    logs: Mapping[str, DataFrame], limit: int = PREVIEW_ROW_LIMIT
) -> DataFrame:
    """Return the first ``limit`` rows of each named log, ordered by date, IDs and type, with nulls last."""

    def get_sort_order(df: DataFrame) -> list[Column]:
        return [
            F.asc_nulls_last(c)
            for c in ("date", "advertiser_id", "product_id", "type")
            if c in df.columns
        ]

    previews = union_with_label(
        "log_name",
        {
            name: log.orderBy(*get_sort_order(log)).limit(limit)
            for name, log in logs.items()
        },
    )
    numbered = top_n_per_group(
        previews, ["log_name"], get_sort_order(previews), limit, "place"
    )
    return numbered.select(
        "log_name", "place", *(c for c in ADS_VIEWS.names if c in previews.columns)
    )


def build_quality_report(logs: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, per log and arrival date. A row can fail several checks."""
    advertiser_id = F.col("advertiser_id")
    product_id = F.col("product_id")
    event_date = F.col("date")
    received_day = F.col("received_at").cast("date")
    has_invalid_type = F.col("type").isNull() | ~F.col("type").isin(IMPRESSION, CLICK)
    failure_conditions = {
        "null_ids": advertiser_id.isNull() | product_id.isNull(),
        "null_dates": event_date.isNull(),
        "odd_advertisers": ~advertiser_id.rlike(ADVERTISER_ID_PATTERN),
        "odd_products": ~product_id.rlike(PRODUCT_ID_PATTERN),
        "odd_types": (F.col("log_name") == "ads_views") & has_invalid_type,
        "future_dates": event_date > received_day,
    }
    return logs.groupBy("log_name", received_day.alias("received_day")).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )


def summarise_arrival_delays(logs: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Count rows that missed their first run or all runs, with exact delay percentiles in minutes, per log and date.

    Percentiles come from a per-minute histogram, whose size depends on the range of delays rather than the row count.
    """
    elapsed = F.col("elapsed")
    truncated_minutes = elapsed.cast("interval minute")
    # The cast truncates toward zero, so subtract a minute to floor negative delays (rows received before their date).
    delay_minutes = truncated_minutes.cast("long") - (elapsed < truncated_minutes).cast(
        "long"
    )

    def count_late_rows(run_offset_days: int) -> Column:
        return F.count_if(
            elapsed > F.make_dt_interval(F.lit(run_offset_days)) + F.expr(RUN_TIME)
        )

    histogram = (
        logs.where(F.col("date").isNotNull())
        .withColumn("elapsed", F.col("received_at") - F.col("date").cast(TIMESTAMP))
        .groupBy("log_name", "date", delay_minutes.alias("delay"))
        .agg(
            F.count("*").alias("row_count"),
            count_late_rows(1).alias("missed_first_run"),
            count_late_rows(days).alias("missed_all_runs"),
        )
    )
    daily_window = Window.partitionBy("date", "log_name")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("row_count").over(daily_window.orderBy("delay")),
            "total": F.sum("row_count").over(daily_window),
        }
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("total"), F.col("delay"))
        )

    return cumulative.groupBy("log_name", "date").agg(
        *sum_columns("row_count", "missed_first_run", "missed_all_runs"),
        delay_percentile(50).alias("median_delay"),
        delay_percentile(99).alias("p99_delay"),
    )


def summarise_inactive_traffic(logs: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Count the rows in each log for every advertiser ID rejected by the active filter, including null.

    ``near_match`` is the smallest active ID that matches after trimming spaces and ignoring ASCII case.
    """
    counts = logs.groupBy("advertiser_id").agg(
        F.count_if(F.col("log_name") == "product_views").alias("view_rows"),
        F.count_if(F.col("log_name") == "ads_views").alias("ad_rows"),
    )
    normalised_id = F.translate(
        F.trim("advertiser_id"), ASCII_LOWERCASE, ASCII_LOWERCASE.upper()
    ).alias("plain_id")
    rejected = anti_join(
        counts, advertisers.select("advertiser_id"), skewed=False
    ).select("*", normalised_id)
    near_matches = materialize(
        advertisers.groupBy(normalised_id).agg(
            F.min("advertiser_id").alias("near_match")
        ),
        "matches",
    )
    return join_lookup(rejected, near_matches, ["plain_id"], "left").drop("plain_id")
