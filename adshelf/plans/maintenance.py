"""Maintenance jobs for the published tables and the tables derived from them."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from adshelf.functions.dates import as_date
from adshelf.operators.frames import collect_distinct_dates, union_with_label, union_all
from adshelf.operators.joins import anti_join
from adshelf.operators.periods import extend_periods
from adshelf.operators.stored_lists import (
    check_list_health,
    get_latest_lists,
    repair_lists,
)
from adshelf.schemas import (
    DATE,
    INT,
    LIST_KEY,
    LIST_SIZE,
    LONG,
    MODELS,
    PUBLISHED,
    STRING,
    extend_schema,
    build_schema,
)
from adshelf.session import small_tasks
from adshelf.sources.files import CompletionLedger
from adshelf.sources.tables import Table

LATEST_LISTS = build_schema(
    model=STRING, advertiser_id=STRING, date=DATE, products=ArrayType(STRING)
)
ACTIVE_PERIODS = build_schema(
    advertiser_id=STRING, valid_from=DATE, valid_to=DATE, snapshots=LONG
)
OPEN_PERIODS_PARTITION = (None,)
PURGE_PREFIX = "purge-"


def repair_published_lists(published: Table, size: int = LIST_SIZE) -> None:
    """Rewrite the partitions that contain a damaged list. If interrupted, the next call resumes without data loss."""
    published.recover()
    partition_key = F.struct(
        *(F.col(name).cast("string") for name in published.partition_by)
    )
    health_flags = (F.bool_or(name).alias(name) for name in ("is_damaged", "is_long"))
    with small_tasks(published.spark):
        health_df = (
            check_list_health(published.read(), size)
            .groupBy(*published.partition_by)
            .agg(*health_flags)
        )
        damaged_partitions = (
            health_df.where("is_damaged").select(partition_key, "is_long").collect()
        )

    def repair_partitions(df: DataFrame) -> DataFrame:
        # Repartitioning by list key lets the product and rank repairs share a single shuffle.
        return repair_lists(
            (
                df
                if any(row.is_long for row in damaged_partitions)
                else df.repartition(*LIST_KEY)
            ),
            size,
        )

    if damaged_partitions:
        published.revise(
            f"repair-{uuid.uuid4().hex}",
            [tuple(row[0]) for row in damaged_partitions],
            repair_partitions,
        )


def archive_table(spark: SparkSession, base_path: str) -> Table:
    """Return the table of purged lists, partitioned by purge ID."""
    return Table(
        spark, f"{base_path}/archive", extend_schema(PUBLISHED, purge=INT), ("purge",)
    )


def purge_inactive(
    published: Table, archive: Table, active_advertisers_df: DataFrame
) -> None:
    """Move the rows of inactive advertisers to the archive.

    The archive is written first and determines which rows are deleted. The purge ID is derived from the number of
    purges committed to the published tables, so a retry overwrites its own archive partition without adding duplicates.
    """
    published.recover()
    purge_id = 1 + sum(
        change_id.startswith(PURGE_PREFIX) for change_id in published.changes.entries()
    )
    inactive_df = anti_join(
        published.read(), active_advertisers_df.select("advertiser_id")
    )
    archive.replace(inactive_df.withColumn("purge", F.lit(purge_id)), [(purge_id,)])
    archived_df = archive.read([(purge_id,)])
    if affected_partitions := published.partitions_of(archived_df):
        archived_ids_df = archived_df.select("advertiser_id").distinct()
        published.revise(
            f"{PURGE_PREFIX}{purge_id}",
            affected_partitions,
            lambda df: anti_join(df, archived_ids_df),
        )


def summarize_purges(published: Table, archive: Table) -> DataFrame:
    """Count published rows, archived rows and archived advertisers per model and date."""
    is_archived = F.col("place") == "archive"
    return (
        union_with_label(
            "place", {"published": published.read(), "archive": archive.read()}
        )
        .groupBy("model", "date")
        .agg(
            F.count_if(~is_archived).alias("kept_rows"),
            F.count_if(is_archived).alias("archived_rows"),
            F.count_distinct(F.when(is_archived, F.col("advertiser_id"))).alias(
                "archived_advertisers"
            ),
        )
    )


def latest_lists_table(spark: SparkSession, base_path: str) -> Table:
    """Return the table of each advertiser's latest list per model, used as a fallback when today's is missing."""
    return Table(
        spark,
        f"{base_path}/latest_lists",
        LATEST_LISTS,
        ("model",),
        sort_by=("advertiser_id",),
    )


def upsert_latest(target: Table, batch_df: DataFrame, size: int = LIST_SIZE) -> None:
    """Upsert a batch of published rows. An incoming list fully replaces the stored one unless that one is newer."""

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        sources = enumerate([existing_df, get_latest_lists(batch_df, size)])
        union_df = union_all(
            df.withColumn("turn", F.lit(priority)) for priority, df in sources
        )
        latest_df = union_df.groupBy("model", "advertiser_id").agg(
            F.max(F.struct("date", "turn", "products")).alias("list")
        )
        return latest_df.select("model", "advertiser_id", "list.date", "list.products")

    target.revise(
        f"upsert-{uuid.uuid4().hex}", [(model,) for model in MODELS], merge_batch
    )


def active_periods_table(spark: SparkSession, base_path: str) -> Table:
    """Return the table of advertisers' active periods, partitioned by ``valid_to`` so merges skip closed periods."""
    return Table(spark, f"{base_path}/active_periods", ACTIVE_PERIODS, ("valid_to",))


def merge_snapshots(periods: Table, snapshots_df: DataFrame) -> None:
    """Merge new snapshots into the active periods. Idempotent: previously merged snapshots are skipped.

    Raises ``ValueError`` if a new snapshot is older than one already merged; the table must then be rebuilt.
    """
    periods.recover()
    committed = periods.changes.entries()
    ledger = CompletionLedger(periods.spark, f"{periods.path}/_snapshots")
    # Each date is logged with its change ID before the write, and counts as merged only once that change commits.
    merged_dates = {
        as_date(day)
        for day, change_id in (entry.split(" in ") for entry in ledger.entries())
        if change_id in committed
    }
    new_dates = [
        day
        for day in collect_distinct_dates(snapshots_df, "ds")
        if day not in merged_dates
    ]
    if not new_dates:
        return
    if merged_dates and new_dates[0] < max(merged_dates):
        raise ValueError(
            f"the snapshot of {new_dates[0]} comes after that of {max(merged_dates)} was merged"
        )
    change_id = uuid.uuid4().hex
    new_snapshots_df = snapshots_df.where(F.col("ds") >= new_dates[0])
    for day in new_dates:
        ledger.record(f"{day} in {change_id}")
    periods.revise(
        change_id,
        [OPEN_PERIODS_PARTITION],
        lambda df: extend_periods(df, new_snapshots_df, new_dates),
    )
