"""Streaming jobs on the incoming logs: active advertiser filtering, live daily totals and click-burst alerts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adshelf.functions.dates import to_utc_instant
from adshelf.functions.rates import click_through_rate
from adshelf.operators.traffic import Traffic, filter_active
from adshelf.schemas import (
    CLICK,
    DATE,
    DOUBLE,
    LONG,
    MEASURES,
    PRODUCT_KEY,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from adshelf.session import small_tasks_for
from adshelf.sources import files
from adshelf.sources.tables import Table
from adshelf.streaming.runtime import (
    start_foreach_batch,
    start_stateful_query,
    materialize_batch,
)

FUNNEL = build_schema(
    advertiser_id=STRING,
    date=DATE,
    views=LONG,
    impressions=LONG,
    clicks=LONG,
    ctr=DOUBLE,
)
ALERTS = build_schema(
    advertiser_id=STRING,
    product_id=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    clicks=LONG,
    batch=LONG,
)
FINAL_BATCH_ID = -1

# Merge sessions within each partition before the shuffle to limit skew from heavily clicked products.
SESSION_WINDOW_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


@dataclass(frozen=True)
class ActiveAdvertiserFilter:
    """Filter a log stream with the given ``schema`` to active advertisers and write each row exactly once.

    Like any other write, a batch clusters its rows by date: a few late rows produce one file, a high-volume day many.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    @property
    def table(self) -> Table:
        """The filtered rows, partitioned by date and then by batch id."""
        return Table(
            self.spark,
            f"{self.folder}/rows",
            extend_schema(self.schema, batch=LONG),
            ("date", "batch"),
        )

    def start(self, log: DataFrame, advertisers: DataFrame) -> StreamingQuery:
        """Start or resume the query on the streaming ``log``."""
        # Join per batch: a streaming join has a fixed task count, while a batch join can adapt to the batch size.
        return start_foreach_batch(
            log,
            self.folder,
            lambda batch_df, batch_id: self._store(
                filter_active(batch_df, advertisers), batch_id
            ),
        )

    def _store(self, active_df: DataFrame, batch_id: int) -> None:
        with small_tasks_for(active_df):
            materialized_df = materialize_batch(self.spark, active_df, self.folder)
        self.table.replace(materialized_df.withColumn("batch", F.lit(batch_id)))


@dataclass(frozen=True)
class DailyFunnel:
    """Maintain running totals of views, impressions and clicks per advertiser and day.

    No watermark is used: late rows must count towards their own date however late they are, and a single row dated
    2099 would advance the watermark past all valid rows. The state is one small row per advertiser and day.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> Table:
        """The running totals."""
        return Table(self.spark, f"{self.folder}/totals", FUNNEL)

    def start(self, traffic: Traffic) -> StreamingQuery:
        """Start or resume the query on streaming ``traffic``."""
        return start_stateful_query(traffic.totals("date"), self.folder, self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            # Totals never decrease, so the maximum is the latest value.
            grouped = (
                existing_df.drop("ctr")
                .unionByName(updates_df)
                .groupBy("advertiser_id", "date")
            )
            return grouped.agg(
                *(F.max(name).alias(name) for name in MEASURES)
            ).withColumn("ctr", click_through_rate())

        self.table.merge(f"batch-{batch_id}", batch_df, merge_totals)


@dataclass(frozen=True)
class ClickBurstDetector:
    """Alert on bursts of at least ``least_clicks`` clicks for one product, each within ``gap`` of the previous click.

    Bursts are session windows on ``received_at``. Batches must arrive in that order, within the watermark delay
    ``tolerance``, which must be positive so that the session is still open for a click exactly ``gap`` later.
    """

    spark: SparkSession
    folder: str
    gap: str = "10 minutes"
    least_clicks: int = 5
    tolerance: str = "1 minute"

    @property
    def table(self) -> Table:
        """The alerts, partitioned by the batch that closed their session window."""
        return Table(self.spark, f"{self.folder}/alerts", ALERTS, ("batch",))

    def start(self, ads_views: DataFrame) -> StreamingQuery:
        """Start or resume the query on the streaming ad log."""
        is_click = (
            (F.col("type") == CLICK)
            & F.col("advertiser_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        bursts = (
            ads_views.withColumn("instant", to_utc_instant(F.col("received_at")))
            .withWatermark("instant", self.tolerance)
            # Referencing the watermark column prevents filter pushdown, so non-click rows also advance the watermark.
            .where(F.when(is_click, F.col("instant")).isNotNull())
            .groupBy(*PRODUCT_KEY, F.session_window("instant", self.gap))
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                F.count("*").alias("clicks"),
            )
            .where(F.col("clicks") >= self.least_clicks)
        )
        return start_stateful_query(
            bursts, self.folder, self._alert, "append", SESSION_WINDOW_SETTINGS
        )

    def finish(self) -> None:
        """Emit alerts for bursts still open in the state store. Call after the stream has ended and stopped.

        If the stream later resumes, these alerts are retracted and the session windows close normally.
        """
        checkpoint = f"{self.folder}/checkpoint"
        if files.exists(self.spark, f"{checkpoint}/state"):
            state = (
                self.spark.read.format("statestore").load(checkpoint).select("value.*")
            )
            open_sessions = state.withColumnsRenamed(
                {"min": "first_at", "max": "last_at", "count": "clicks"}
            )
            self._alert(
                open_sessions.where(F.col("clicks") >= self.least_clicks),
                FINAL_BATCH_ID,
            )

    def _alert(self, bursts: DataFrame, batch_id: int) -> None:
        self.table.replace(
            bursts.withColumn("batch", F.lit(batch_id)),
            [(batch_id,), (FINAL_BATCH_ID,)],
        )
