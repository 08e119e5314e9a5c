"""Aggregate events from the product view and ad logs.

The same rules apply throughout: duplicate rows are counted, rows with a null id or date are excluded, and event types
must match exactly, so anything other than ``impression`` and ``click`` is ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_columns
from adshelf.functions.dates import (
    DateLike,
    as_date,
    date_range,
    date_in,
    next_run_date,
    window_days,
)
from adshelf.operators.frames import union_all
from adshelf.operators.joins import fits_broadcast, semi_join
from adshelf.operators.sliding import Reach, compute_sliding_totals, needs_extra_tasks
from adshelf.schemas import CLICK, IMPRESSION, MEASURES, PRODUCT_KEY, WINDOW_DAYS
from adshelf.sources.balance import compute_salt_buckets
from adshelf.sources.files import materialize

# Pre-aggregation adds a shuffle, so it only pays off above this many events per aggregated row.
EVENTS_PER_COUNT = 3


def filter_active(
    log: DataFrame, advertisers: DataFrame, hashed: bool = False
) -> DataFrame:
    """Keep rows whose advertiser id exactly matches an active one. Duplicates in ``advertisers`` do not duplicate rows.

    See ``semi_join`` for ``hashed``.
    """
    return semi_join(log, advertisers.select("advertiser_id"), hashed=hashed)


def is_countable() -> Column:
    """Return a predicate for log rows with a non-null advertiser id, product id and date."""
    return (
        F.col("advertiser_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("date").isNotNull()
    )


def _extract_events(log: DataFrame, **measures: Column) -> DataFrame:
    measure_columns = {
        name: measures.get(name, F.lit(0)).cast("long") for name in MEASURES
    }
    return log.where(is_countable()).withColumns(measure_columns)


@dataclass(frozen=True, eq=False)
class Traffic:
    """Countable events with an optional active-advertiser filter (no filter if ``advertisers`` is None).

    ``events`` has both ids, ``date`` and the additive columns ``views``, ``impressions`` and ``clicks``. A daily
    counts table has the same schema and can be used anywhere in place of the logs.

    The advertiser filter is applied after aggregation. If the active list is small enough to broadcast, Spark pushes
    the filter down to the scan; otherwise the logs are partially aggregated before any shuffle.

    ``parts`` holds the per-advertiser salt bucket count from ``compute_salt_buckets``, if already computed.
    """

    events: DataFrame
    advertisers: DataFrame | None = None
    parts: Column | None = None

    @classmethod
    def of(
        cls,
        product_views: DataFrame | None = None,
        ads_views: DataFrame | None = None,
        advertiser_ids: DataFrame | None = None,
    ) -> "Traffic":
        """Build traffic from one or both logs, which may be streaming DataFrames."""
        logs = []
        if product_views is not None:
            logs.append(_extract_events(product_views, views=F.lit(1)))
        if ads_views is not None:
            event_type = F.col("type")
            ad_events = ads_views.where(event_type.isin(IMPRESSION, CLICK))
            logs.append(
                _extract_events(
                    ad_events,
                    impressions=event_type == IMPRESSION,
                    clicks=event_type == CLICK,
                ).drop("type")
            )
        if not logs:
            raise ValueError("traffic needs at least one log")
        return cls(union_all(logs), advertiser_ids)

    def where(self, condition: Column) -> "Traffic":
        """Filter events by ``condition``."""
        return replace(self, events=self.events.where(condition))

    def between(self, start_date: DateLike, end_date: DateLike) -> "Traffic":
        """Filter to events from ``start_date`` to ``end_date``, inclusive."""
        return self.where(date_in(date_range(start_date, end_date)))

    def window(self, list_date: DateLike, days: int = WINDOW_DAYS) -> "Traffic":
        """Filter to events in the ranking window of ``list_date``."""
        return self.where(date_in(window_days(list_date, days)))

    def windows(
        self, list_dates: Sequence[DateLike], days: int = WINDOW_DAYS
    ) -> "Traffic":
        """Filter to events in the ranking window of any of ``list_dates``."""
        return self.where(
            date_in(
                day for list_date in list_dates for day in window_days(list_date, days)
            )
        )

    def quiet_and_busy(self, num_tasks: int) -> tuple["QuietTraffic", "Traffic"]:
        """Split into advertisers that each fit one of ``num_tasks`` tasks and skewed ones. Eagerly counts the events."""
        # A rough estimate is enough, since it only selects between two equivalent plans.
        approx_daily_rows = F.approx_count_distinct(
            F.xxhash64("product_id", "date"), rsd=0.2
        )
        volumes = materialize(
            Traffic(self.events).totals(events=F.count("*"), counts=approx_daily_rows),
            "loads",
        )
        salt_buckets = compute_salt_buckets(volumes, "advertiser_id", weight="events")
        [(pre_aggregate,)] = (
            volumes.where(salt_buckets == 1)
            .agg(F.sum("events") > EVENTS_PER_COUNT * F.sum("counts"))
            .collect()
        )
        non_skewed = QuietTraffic(
            self.events.where(salt_buckets == 1),
            self.advertisers,
            tasks=num_tasks,
            count_first=bool(pre_aggregate),
        )
        return non_skewed, Traffic(
            self.events.where(salt_buckets > 1), self.advertisers, salt_buckets
        )

    def views_only(self) -> "Traffic":
        """Filter to product views, which skips the ad log scan entirely."""
        return self.where(F.col("views") > 0)

    def ads_only(self) -> "Traffic":
        """Filter to impressions and clicks, which skips the view log scan entirely."""
        return self.where(F.col("impressions") + F.col("clicks") > 0)

    def totals(self, *keys: Column | str, **aggregates: Column) -> DataFrame:
        """Aggregate by active advertiser and ``keys``. Sums the three measures if no ``aggregates`` are given."""
        columns = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ] or sum_columns(*MEASURES)
        totals = self.events.groupBy("advertiser_id", *keys).agg(*columns)
        if self.advertisers is None:
            return totals
        one_row_per_day = all(isinstance(key, str) and key == "date" for key in keys)
        return semi_join(
            totals, self.advertisers.select("advertiser_id"), skewed=not one_row_per_day
        )

    def window_totals(
        self,
        list_dates: Sequence[DateLike],
        days: int = WINDOW_DAYS,
        as_received: bool = False,
    ) -> DataFrame:
        """Sum the three measures over the ranking window, per advertiser, product and list ``date``.

        With ``as_received``, an event counts only toward runs that started at or after its ``received_at``.
        """
        list_dates = sorted(map(as_date, list_dates))
        traffic = self.windows(list_dates, days)
        if not list_dates:
            return traffic.totals("product_id", "date")
        offsets = []
        if as_received:
            # A row arriving after its last eligible run gets an offset one day past the window, so it never counts.
            days_to_first_run = F.datediff(next_run_date(F.col("received_at")), "date")
            offsets = [
                F.least(F.greatest(days_to_first_run, F.lit(1)), F.lit(days + 1)).alias(
                    "wait"
                )
            ]
        window_specs = {
            name: Reach(name, "wait" if as_received else 1, days) for name in MEASURES
        }
        return traffic.sliding(
            window_specs, list_dates[0], list_dates[-1], *offsets
        ).where(date_in(list_dates))

    def sliding(
        self,
        window_specs: Mapping[str, Reach],
        start_date: DateLike,
        end_date: DateLike,
        *offsets: Column
    ) -> DataFrame:
        """Run ``compute_sliding_totals`` per active advertiser and product. ``offsets`` are ``Reach`` start columns."""
        daily = self.totals("product_id", "date", *offsets)
        if not needs_extra_tasks(daily, window_specs):
            return compute_sliding_totals(
                daily, PRODUCT_KEY, window_specs, start_date, end_date
            )
        # Co-locate each advertiser's products so the top-N limit can prune them before the next shuffle.
        salt_buckets = (
            compute_salt_buckets(self.events, "advertiser_id")
            if self.parts is None
            else self.parts
        )
        salted_active = None
        if self.advertisers is not None:
            active = self.advertisers.select("advertiser_id").distinct()
            if not fits_broadcast(active):
                # A separate join would sort a skewed advertiser's rows in a fixed number of tasks.
                daily = Traffic(self.events).totals("product_id", "date", *offsets)
                salted_active = active.withColumn(
                    "_spread", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
                )
        daily = daily.withColumn("_spread", F.pmod(F.hash("product_id"), salt_buckets))
        keys = ("_spread", *PRODUCT_KEY)
        partition_keys = ("advertiser_id", "_spread")
        return compute_sliding_totals(
            daily,
            keys,
            window_specs,
            start_date,
            end_date,
            partition_keys,
            salted_active,
        ).drop("_spread")


@dataclass(frozen=True, eq=False, kw_only=True)
class QuietTraffic(Traffic):
    """Traffic with no skewed advertisers, so each advertiser fits in one of ``tasks`` partitions.

    Events are repartitioned by advertiser and then aggregated. Set ``count_first`` for highly repetitive events to
    pre-aggregate them and shuffle only the counts.
    """

    tasks: int
    count_first: bool

    def sliding(
        self,
        window_specs: Mapping[str, Reach],
        start_date: DateLike,
        end_date: DateLike,
        *offsets: Column
    ) -> DataFrame:
        """Like ``Traffic.sliding``, but partitioned by advertiser so ranking the totals needs no further shuffle."""
        events = self.events.select(*PRODUCT_KEY, "date", *offsets, *MEASURES)
        keys = events.drop("advertiser_id", *MEASURES).columns
        if not self.count_first:
            events = events.repartition(self.tasks, "advertiser_id")
        daily = Traffic(events, self.advertisers).totals(*keys)
        return compute_sliding_totals(
            daily,
            PRODUCT_KEY,
            window_specs,
            start_date,
            end_date,
            ["advertiser_id"],
            tasks=self.tasks,
        )
