"""Tables loaded incrementally per delivery, so a daily run reads one week of data instead of the full history."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from adshelf.functions.aggregates import sum_columns
from adshelf.functions.dates import DateLike, as_date, add_days
from adshelf.operators.frames import union_all
from adshelf.operators.lateness import is_visible_to_run, compute_window_changes
from adshelf.operators.traffic import Traffic, is_countable
from adshelf.schemas import (
    DATE,
    INT,
    LOG_SCHEMAS,
    LONG,
    PRODUCT_KEY,
    PRODUCT_VIEWS,
    STRING,
    TIMESTAMP,
    WINDOW_DAYS,
    extend_schema,
    build_schema,
)
from adshelf.session import map_concurrently, small_tasks
from adshelf.sources.balance import is_hot_key, presort_and_repartition
from adshelf.sources.files import CompletionLedger, require_committed_output
from adshelf.sources.tables import TABLE_OPTIONS, Table

DAILY_COUNTS = extend_schema(PRODUCT_VIEWS, views=LONG, impressions=LONG, clicks=LONG)
PRODUCT_SKETCHES = build_schema(
    advertiser_id=STRING, date=DATE, views=LONG, sketch=BinaryType()
)
WINDOW_TOTALS = build_schema(advertiser_id=STRING, product_id=STRING, views=LONG)
WINDOW_DELTAS = extend_schema(
    PRODUCT_VIEWS, views_before=LONG, added=LONG, expired=LONG, views_after=LONG
)

ROWS_PER_TASK = 4_000_000


def split_deliveries(
    log: DataFrame, cutoffs: Sequence[DateLike]
) -> dict[int, DataFrame]:
    """Split a log by ``received_at`` into deliveries numbered from 1. Each date in ``cutoffs`` starts a new delivery."""
    after_cutoffs = [
        F.col("received_at") >= F.lit(as_date(cutoff)).cast(TIMESTAMP)
        for cutoff in cutoffs
    ]
    bounds = zip([F.lit(True), *after_cutoffs], [*after_cutoffs, F.lit(False)])
    return {
        delivery: log.where(after_start & ~after_end)
        for delivery, (after_start, after_end) in enumerate(bounds, start=1)
    }


def date_partitioned_log_table(spark: SparkSession, base: str, log_name: str) -> Table:
    """Return the unfiltered log table, partitioned only by event date. ``Table.compact`` merges its small files."""
    return Table(
        spark,
        f"{base}/flat_logs/{log_name}",
        extend_schema(LOG_SCHEMAS[log_name], received_at=TIMESTAMP),
    )


def append_by_arrival_day(table: Table, log: DataFrame) -> None:
    """Append rows as if delivered daily, so each file contains a single ``received_at`` date.

    Date partitioning already separates rows that arrived on their event date. Only the remaining rows are shuffled:
    each arrival day gets dedicated tasks in proportion to its row count.
    """

    def append(df: DataFrame) -> None:
        writer = (
            df.select(*table.schema.names).write.mode("append").options(**TABLE_OPTIONS)
        )
        with small_tasks(table.spark):
            writer.partitionBy(*table.partition_by).parquet(table.path)

    arrival_day = F.col("received_at").cast("date")
    if "date" in table.partition_by:
        is_on_time = arrival_day.eqNullSafe(F.col("date"))
        append(log.where(is_on_time))
        log = log.where(~is_on_time)
    task_map_entries, total_tasks = [], 0
    for day, row_count in log.groupBy(arrival_day).count().collect():
        num_tasks = math.ceil(row_count / ROWS_PER_TASK)
        task_map_entries += [
            F.lit(day),
            F.struct(
                F.lit(total_tasks).alias("first"), F.lit(num_tasks).alias("count")
            ),
        ]
        total_tasks += num_tasks
    if total_tasks:
        task_range = F.create_map(*task_map_entries)[arrival_day]
        with_task_id = log.withColumn(
            "_task", task_range["first"] + F.spark_partition_id() % task_range["count"]
        )
        append(with_task_id.repartitionById(total_tasks, "_task"))


@dataclass(frozen=True)
class LogStore:
    """Storage for one log, partitioned by event date and then by delivery.

    Late-arriving rows are added without rewriting existing data for their date, and retrying an interrupted delivery
    overwrites only that delivery's partitions.
    """

    spark: SparkSession
    base: str
    log: str

    @property
    def table(self) -> Table:
        """The table of valid log rows."""
        schema = extend_schema(
            LOG_SCHEMAS[self.log], received_at=TIMESTAMP, delivery=INT
        )
        return Table(
            self.spark, f"{self.base}/logs/{self.log}", schema, ("date", "delivery")
        )

    @property
    def quarantine(self) -> Table:
        """The table of rows rejected for a null id or date."""
        return Table(
            self.spark,
            f"{self.base}/quarantine/{self.log}",
            self.table.schema,
            ("delivery",),
        )

    def append(self, delivery: int, df: DataFrame) -> bool:
        """Store a delivery idempotently and return whether it was new."""
        delivery_df = df.withColumn("delivery", F.lit(delivery))
        writes = [
            lambda: self.table.replace(delivery_df.where(is_countable())),
            lambda: self.quarantine.replace(
                delivery_df.where(~is_countable()), [(delivery,)]
            ),
        ]
        return self.table.changes.once(
            f"delivery-{delivery}",
            lambda: map_concurrently(self.spark, lambda write: write(), writes),
        )


def daily_counts_table(spark: SparkSession, base: str) -> Table:
    """Return the table of daily views, impressions and clicks per product. Rank with ``Traffic(table.read(), active)``."""
    return Table(spark, f"{base}/daily_counts", DAILY_COUNTS, sort_by=PRODUCT_KEY)


def merge_counts(counts_table: Table, delivery: int, traffic: Traffic) -> bool:
    """Merge a delivery's events into the daily counts idempotently and return whether it was new.

    Rows are partitioned by advertiser and date and sorted, so their ids compress well in shuffles and files. Rows of
    skewed advertisers are instead partially aggregated before the shuffle and distributed across all tasks.
    """

    def add_events(stored: DataFrame, events: DataFrame) -> DataFrame:
        combined = stored.unionByName(events)
        sort_keys = ("advertiser_id", "date", "product_id")
        is_hot = is_hot_key(combined, "advertiser_id")
        splits = presort_and_repartition(
            combined.where(~is_hot), sort_keys[:2], sort_keys
        ), combined.where(is_hot)
        totals = union_all(
            Traffic(df, traffic.advertisers).totals("product_id", "date")
            for df in splits
        )
        return totals.sortWithinPartitions(*sort_keys)

    return counts_table.merge(
        f"delivery-{delivery}", traffic.events.select(*DAILY_COUNTS.names), add_events
    )


def product_sketches_table(spark: SparkSession, base: str) -> Table:
    """Return the table of daily sketches per advertiser, used to estimate distinct products viewed in any window."""
    return Table(spark, f"{base}/product_sketches", PRODUCT_SKETCHES)


@dataclass(frozen=True)
class RollingViews:
    """Rolling view totals per product, updated daily from only the rows entering and leaving the window."""

    spark: SparkSession
    base: str
    days: int = WINDOW_DAYS

    @property
    def movements(self) -> Table:
        """The table of deltas per list date and product: previous total, added and expired views, and new total."""
        return Table(self.spark, f"{self._folder}/movements", WINDOW_DELTAS)

    def totals(self) -> DataFrame:
        """Read the current ``views`` total of every product with at least one view."""
        return self.spark.read.schema(WINDOW_TOTALS).parquet(
            require_committed_output(self.spark, f"{self._folder}/totals")
        )

    def start(self, traffic: Traffic, list_date: DateLike) -> None:
        """Initialize the totals from the views visible to the ``list_date`` run."""
        if self._reached.entries():
            raise ValueError(
                f"{self._folder} holds totals already; advance them instead"
            )
        self._save(
            traffic.views_only()
            .where(is_visible_to_run(list_date, self.days))
            .totals("product_id"),
            list_date,
        )

    def advance(self, traffic: Traffic, list_date: DateLike) -> DataFrame:
        """Advance the totals from the previous day to ``list_date`` idempotently and return that day's deltas.

        The deltas are written first and the totals are rebuilt from them, so a failure in between is safe to retry.
        """
        day = as_date(list_date)
        if str(add_days(day, -1)) not in self._reached:
            raise ValueError(f"the totals have not reached the day before {day}")

        def write_deltas() -> None:
            inputs = [
                self.totals().withColumnRenamed("views", "views_before"),
                compute_window_changes(traffic, day, self.days),
            ]
            merged = (
                union_all(inputs)
                .fillna(0)
                .groupBy(*PRODUCT_KEY)
                .agg(*sum_columns("views_before", "added", "expired"))
            )
            views_after = F.col("views_before") + F.col("added") - F.col("expired")
            self.movements.replace(
                merged.withColumns({"views_after": views_after, "date": F.lit(day)}),
                [(day,)],
            )

        self.movements.changes.once(str(day), write_deltas)
        deltas = self.movements.read([(day,)]).drop("date")
        if str(day) not in self._reached:
            self._save(
                deltas.withColumnRenamed("views_after", "views").where(
                    F.col("views") > 0
                ),
                day,
            )
        return deltas

    @property
    def _folder(self) -> str:
        return f"{self.base}/rolling_views"

    @property
    def _reached(self) -> CompletionLedger:
        return CompletionLedger(self.spark, f"{self._folder}/reached")

    def _save(self, totals: DataFrame, list_date: DateLike) -> None:
        totals.select(*WINDOW_TOTALS.names).write.mode("overwrite").parquet(
            f"{self._folder}/totals"
        )
        self._reached.record(str(as_date(list_date)))
