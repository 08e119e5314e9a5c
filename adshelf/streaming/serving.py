"""Streaming jobs for the serving layer: request outcomes and statistics on published recommendations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adshelf.functions.aggregates import sum_if, sum_columns
from adshelf.functions.dates import date_in
from adshelf.operators.frames import collect_distinct_dates, union_all
from adshelf.operators.reads import is_known_model
from adshelf.operators.statistics import (
    ADVERTISERS,
    MOST_VARIED,
    STATISTICS,
    get_top_subjects,
)
from adshelf.schemas import (
    DATE,
    INT,
    LIST_KEY,
    LONG,
    MODELS,
    STRING,
    TIMESTAMP,
    TOP_PRODUCT,
    build_schema,
)
from adshelf.sources.tables import Table, create_empty_df
from adshelf.streaming.runtime import count_occurrences, start_stateful_query

OUTCOMES = ("served", "not_found", "bad_model")
HOURLY_OUTCOMES = build_schema(
    hour_start=TIMESTAMP, served=LONG, not_found=LONG, bad_model=LONG, date=DATE
)
FLAT_STATISTICS = build_schema(statistic=STRING, place=INT, subject=STRING, amount=LONG)
AMOUNTS = build_schema(statistic=STRING, subject=STRING, amount=LONG)


@dataclass(frozen=True, eq=False)
class RequestOutcomes:
    """Count recommendation requests per clock hour by outcome: served, not found or invalid model.

    Duplicate requests may arrive arbitrarily far apart, so the state retains every request id.
    """

    spark: SparkSession
    folder: str
    published: DataFrame

    @property
    def table(self) -> Table:
        """The hourly counts, partitioned by day."""
        return Table(self.spark, f"{self.folder}/hours", HOURLY_OUTCOMES)

    def start(self, requests: DataFrame) -> StreamingQuery:
        """Start or resume the query on the streaming request log."""
        list_requests = requests.where(F.col("endpoint") == "recommendations").drop(
            "endpoint"
        )
        return start_stateful_query(
            count_occurrences(list_requests).where("is_new"), self.folder, self._add
        )

    def _add(self, requests: DataFrame, batch_id: int) -> None:
        day = F.col("requested_at").cast("date")
        hour_start = day.cast(TIMESTAMP) + F.make_dt_interval(
            F.lit(0), F.hour("requested_at")
        )
        request_counts = (
            requests.withColumn("date", day)
            .groupBy(*LIST_KEY, hour_start.alias("hour_start"))
            .count()
        )
        days = collect_distinct_dates(request_counts)
        # Requests are pre-aggregated by hour, so each list joins at most 24 rows regardless of request volume.
        published_keys = (
            self.published.where(date_in(days)).select(*LIST_KEY).distinct()
        )
        joined_df = request_counts.join(
            published_keys.withColumn("is_found", F.lit(True)), list(LIST_KEY), "left"
        )
        outcome_counts = joined_df.groupBy("hour_start", "date").agg(
            sum_if(F.col("is_found").isNotNull(), "count").alias("served"),
            sum_if(F.col("is_found").isNull() & is_known_model(), "count").alias(
                "not_found"
            ),
            sum_if(~is_known_model(), "count").alias("bad_model"),
        )
        self.table.revise(
            f"batch-{batch_id}",
            [(day,) for day in days],
            lambda existing_df: existing_df.unionByName(outcome_counts)
            .groupBy("hour_start", "date")
            .agg(*sum_columns(*OUTCOMES)),
        )


@dataclass(frozen=True)
class LiveStatistics:
    """Incrementally update the four statistics from each batch of published rows, without rereading earlier batches.

    The state counts rows per product and detects new advertiser-product pairs, which update a table with one row per
    advertiser. Counts never decrease, so the new top products are among the previous ones and those in the batch.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> Table:
        """The current statistics in flat form."""
        return Table(
            self.spark, f"{self.folder}/statistics", FLAT_STATISTICS, ("statistic",)
        )

    @property
    def variation(self) -> Table:
        """The distinct product count per advertiser."""
        return Table(self.spark, f"{self.folder}/variation", AMOUNTS, ("statistic",))

    def start(self, published: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of both models' published rows."""

        def build_state_key(statistic: Column, subject_column: str) -> Column:
            return F.struct(
                statistic.alias("statistic"),
                F.col(subject_column).alias("subject"),
                "product_reco",
            )

        product_key = build_state_key(F.col("model"), "product_reco")
        pair_key = build_state_key(
            F.when(F.col("model") == TOP_PRODUCT, MOST_VARIED), "advertiser_id"
        )
        state_keys = published.select(F.inline(F.array(product_key, pair_key))).dropna(
            subset="statistic"
        )
        self.table.changes.once(
            "start",
            lambda: self.table.replace(
                self._statistics(create_empty_df(self.spark, AMOUNTS))
            ),
        )
        return start_stateful_query(
            count_occurrences(state_keys), self.folder, self._refresh
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        change_id = f"batch-{batch_id}"
        is_product = F.col("statistic").isin(*MODELS)
        new_pairs = batch_df.where(~is_product & F.col("is_new")).withColumn(
            "amount", F.lit(1)
        )
        product_counts = batch_df.where(is_product).withColumnRenamed(
            "sightings", "amount"
        )
        self.variation.revise(
            change_id,
            [(MOST_VARIED,)],
            lambda existing_df: union_all([existing_df, new_pairs])
            .groupBy("statistic", "subject")
            .agg(*sum_columns("amount")),
        )
        self.table.revise(
            change_id,
            [(statistic,) for statistic in STATISTICS],
            lambda existing_df: self._statistics(
                union_all([existing_df.where(is_product), product_counts])
            ),
        )

    def _statistics(self, product_counts: DataFrame) -> DataFrame:
        products_per_advertiser = self.variation.read()
        latest_counts = product_counts.groupBy("statistic", "subject").agg(
            F.max("amount").alias("amount")
        )
        advertiser_count = products_per_advertiser.agg(
            F.lit(ADVERTISERS).alias("statistic"),
            F.lit(1).alias("place"),
            F.count("*").alias("amount"),
        )
        return union_all(
            [
                get_top_subjects(products_per_advertiser.unionByName(latest_counts)),
                advertiser_count,
            ]
        )
