"""Streaming jobs for both models: live top-product lists and top-CTR lists finalized at the nightly cutoff."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adshelf.functions.dates import (
    DateLike,
    as_date,
    date_range,
    next_run_date,
    add_days,
)
from adshelf.operators.frames import union_all
from adshelf.operators.joins import semi_join
from adshelf.operators.rankings import select_top_products, lists_for_dates
from adshelf.operators.traffic import Traffic
from adshelf.plans.incremental import DAILY_COUNTS
from adshelf.schemas import (
    DATE,
    DOUBLE,
    INT,
    LIST_SIZE,
    LONG,
    MEASURES,
    PRODUCT_KEY,
    STRING,
    TIMESTAMP,
    TOP_CTR,
    WINDOW_DAYS,
    extend_schema,
    build_schema,
)
from adshelf.session import COUNT_TASK_BYTES, small_tasks
from adshelf.sources.tables import Table
from adshelf.streaming.runtime import start_foreach_batch, start_stateful_query

LIVE_LISTS = build_schema(
    advertiser_id=STRING, rank=INT, product_id=STRING, views=LONG, batch=LONG, slot=INT
)
CLOSED_LISTS = build_schema(
    advertiser_id=STRING, date=DATE, rank=INT, product_id=STRING, ctr=DOUBLE
)


@dataclass(frozen=True)
class LiveTopProduct:
    """Streaming job that incrementally updates the most-viewed product lists for ``list_date``.

    The streaming state holds each product's cumulative view count. Counts only increase, so only products on the
    previous list or viewed in the current batch need ranking. Each batch writes only the lists it updates, to the next
    of ``slots`` partitions, and readers select the latest version per advertiser. Once all slots are used, the lists
    are compacted into the first. The number of slots must not change across restarts.
    """

    spark: SparkSession
    folder: str
    list_date: DateLike
    days: int = WINDOW_DAYS
    size: int = LIST_SIZE
    slots: int = 32

    @property
    def table(self) -> Table:
        """The table of all list versions since the last compaction, each tagged with its batch ID."""
        return Table(
            self.spark,
            f"{self.folder}/lists",
            LIVE_LISTS,
            ("slot",),
            sort_by=("advertiser_id",),
        )

    def current(self) -> DataFrame:
        """Return the latest list for each advertiser."""
        latest_batch = F.max("batch").over(Window.partitionBy("advertiser_id"))
        versions_df = self.table.read().withColumn("newest", latest_batch)
        return versions_df.where(F.col("batch") == F.col("newest")).select(
            "advertiser_id", "rank", "product_id", "views"
        )

    def start(self, traffic: Traffic) -> StreamingQuery:
        """Start or resume the query on streaming ``traffic``."""
        counts_df = (
            traffic.views_only()
            .window(self.list_date, self.days)
            .totals("product_id", views=F.sum("views"))
        )
        return start_stateful_query(counts_df, self.folder, self._refresh)

    def _refresh(self, updates_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % self.slots

        def rerank(existing_df: DataFrame) -> DataFrame:
            candidates_df = (
                union_all([existing_df, updates_df])
                .groupBy(*PRODUCT_KEY)
                .agg(F.max("views").alias("views"))
            )
            lists_df = select_top_products(candidates_df, "views", self.size)
            return lists_df.withColumns({"batch": F.lit(batch_id), "slot": F.lit(slot)})

        if batch_id and not slot:
            self.table.revise(
                f"batch-{batch_id}",
                [(used_slot,) for used_slot in range(self.slots)],
                rerank,
            )
        else:
            previous_df = self.table.read((used_slot,) for used_slot in range(slot))
            self.table.replace(
                rerank(
                    semi_join(
                        previous_df, updates_df.select("advertiser_id"), skewed=False
                    )
                ),
                [(slot,)],
            )


@dataclass(frozen=True, eq=False)
class NightlyTopCtr:
    """Streaming job that publishes top-CTR lists for ``first`` through ``last`` after each date's 01:45 cutoff.

    Batches must arrive in ``received_at`` order, since the job tracks time by that column. Windows are defined by event
    date but closed by arrival time, which a single watermark cannot express. Each batch is therefore aggregated into a
    daily counts table, and finalizing a date reads its window's partitions (seven by default). Published dates are
    never updated.
    """

    spark: SparkSession
    folder: str
    advertisers: DataFrame
    first: DateLike
    last: DateLike
    days: int = WINDOW_DAYS
    size: int = LIST_SIZE

    @property
    def table(self) -> Table:
        """The table of lists for finalized dates."""
        return Table(
            self.spark, f"{self.folder}/lists", CLOSED_LISTS, sort_by=("advertiser_id",)
        )

    @property
    def counts(self) -> Table:
        """The table of daily counts per batch, grouped by the first nightly run that could include them."""
        schema = extend_schema(DAILY_COUNTS, received_at=TIMESTAMP, batch=LONG)
        return Table(self.spark, f"{self.folder}/counts", schema, ("date", "batch"))

    def start(self, ads_views: DataFrame) -> StreamingQuery:
        """Start or resume the query on the streaming ad log."""
        return start_foreach_batch(ads_views, self.folder, self._absorb)

    def finish(self) -> None:
        """Finalize all remaining dates. Call this after the input has ended and the query has stopped."""
        self._close_through(self.last)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        first_run = next_run_date(F.col("received_at"))
        traffic = Traffic.of(ads_views=batch_df).between(
            add_days(self.first, -self.days), add_days(self.last, -1)
        )
        aggregates = {name: F.sum(name) for name in MEASURES} | {
            "received_at": F.max("received_at")
        }
        counts_df = traffic.totals(
            "product_id", "date", first_run.alias("first_run"), **aggregates
        )
        self.counts.replace(counts_df.withColumn("batch", F.lit(batch_id)))
        if next_run := batch_df.agg(next_run_date(F.max("received_at"))).first()[0]:
            self._close_through(add_days(next_run, -1))

    def _close_through(self, end_date: DateLike) -> None:
        finalized = set(self.table.changes.entries())
        pending = [
            d
            for d in date_range(self.first, self.last)
            if d <= as_date(end_date) and str(d) not in finalized
        ]
        if not pending:
            return
        counts_df = self.counts.read(
            (d,)
            for d in date_range(
                add_days(pending[0], -self.days), add_days(pending[-1], -1)
            )
        )
        traffic = Traffic(counts_df, self.advertisers)
        lists_df = lists_for_dates(
            traffic, pending, [TOP_CTR], self.days, self.size, as_received=True
        )
        with small_tasks(self.spark, COUNT_TASK_BYTES):
            self.table.replace(lists_df.withColumnRenamed("score", "ctr"))
        for list_date in pending:
            self.table.changes.record(str(list_date))
