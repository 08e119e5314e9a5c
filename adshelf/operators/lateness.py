"""Replay past runs and measure the impact of late-arriving data. Events must have a ``received_at`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_if
from adshelf.functions.dates import (
    DateLike,
    date_in,
    get_list_date,
    run_start_time,
    add_days,
    window_days,
)
from adshelf.operators.frames import collect_distinct_dates
from adshelf.operators.rankings import (
    select_top_products,
    lists_for_dates,
    score_products,
)
from adshelf.operators.sliding import estimate_sliding_tasks
from adshelf.operators.traffic import Traffic
from adshelf.schemas import LIST_KEY, LIST_SIZE, MEASURES, MODELS, WINDOW_DAYS


def is_visible_to_run(list_date: DateLike, days: int = WINDOW_DAYS) -> Column:
    """Return whether an event is in the window for ``list_date`` and was received by the time that run started."""
    return date_in(window_days(list_date, days)) & (
        F.col("received_at") <= run_start_time(list_date)
    )


def replay_runs(
    traffic: Traffic,
    snapshots: DataFrame,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Rebuild the lists of each run in ``snapshots`` from its active advertisers and the rows received by its start.

    Advertisers are ranked independently, so the active filter is applied after ranking, when no key is skewed.
    For large logs, only high-volume advertisers are split across tasks and re-aggregated. Every other advertiser is
    aggregated, ranked and joined to its runs in a single task.
    """
    list_dates = [
        get_list_date(logical_date)
        for logical_date in collect_distinct_dates(snapshots, "ds")
    ]
    active_advertisers = snapshots.select(
        "advertiser_id", F.date_add("ds", 1).alias("date")
    )

    def build_lists(traffic_subset: Traffic) -> DataFrame:
        return lists_for_dates(
            traffic_subset, list_dates, days=days, size=size, as_received=True
        )

    window_traffic = traffic.windows(list_dates, days)
    num_tasks = estimate_sliding_tasks(window_traffic.events, MEASURES)
    if num_tasks is None:
        return _filter_active_by_list_key(build_lists(traffic), active_advertisers)
    # Halve the rows per task, since each task also aggregates and joins.
    low_volume, high_volume = window_traffic.quiet_and_busy(2 * num_tasks)
    high_volume_lists = _filter_active_by_list_key(
        build_lists(high_volume), active_advertisers.where(high_volume.parts > 1)
    )
    return _filter_active_by_advertiser(
        build_lists(low_volume), active_advertisers, low_volume.tasks
    ).unionByName(high_volume_lists)


def _filter_active_by_list_key(
    lists: DataFrame, active_advertisers: DataFrame
) -> DataFrame:
    # Joining on the full list key reuses the partitioning from ranking and avoids another shuffle.
    active_keys = active_advertisers.distinct().withColumn(
        "model", F.explode(F.lit(list(MODELS)))
    )
    return lists.join(active_keys.hint("merge"), list(LIST_KEY)).select(*lists.columns)


def _filter_active_by_advertiser(
    lists: DataFrame, active_advertisers: DataFrame, num_partitions: int
) -> DataFrame:
    # The lists are partitioned by advertiser, so that must be the only join key to avoid reshuffling them.
    runs = active_advertisers.groupBy("advertiser_id").agg(
        F.collect_set("date").alias("list_dates")
    )
    joined = lists.join(
        runs.repartition(num_partitions, "advertiser_id").hint("merge"), "advertiser_id"
    )
    return joined.where(F.array_contains("list_dates", F.col("date"))).select(
        *lists.columns
    )


def diff_restated_rankings(
    traffic: Traffic,
    list_date: DateLike,
    days: int = WINDOW_DAYS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return the ranks that differ between the original run (``product_then``) and a rerun on all rows (``product_now``)."""
    version_filters = {"then": is_visible_to_run(list_date, days), "now": F.lit(True)}
    totals_by_version = F.array(
        *(
            F.struct(
                F.lit(version).alias("version"),
                *(sum_if(condition, measure).alias(measure) for measure in MEASURES),
            )
            for version, condition in version_filters.items()
        )
    )
    totals = traffic.window(list_date, days).totals(
        "product_id", versions=totals_by_version
    )
    lists = select_top_products(
        score_products(totals.select("*", F.inline("versions"))),
        "score",
        size,
        "model",
        "version",
    )
    products_by_rank = lists.groupBy("model", "advertiser_id", "rank").agg(
        *(
            F.max(F.when(F.col("version") == v, F.col("product_id"))).alias(
                f"product_{v}"
            )
            for v in version_filters
        )
    )
    return products_by_rank.where(
        ~F.col("product_then").eqNullSafe(F.col("product_now"))
    )


def compute_window_changes(
    traffic: Traffic, list_date: DateLike, days: int = WINDOW_DAYS
) -> DataFrame:
    """Count each product's views ``added`` to and ``expired`` from the window since the previous day's run."""
    in_previous_run = is_visible_to_run(add_days(list_date, -1), days)
    in_current_run = is_visible_to_run(list_date, days)
    is_expired_day = F.col("date") == add_days(list_date, -days - 1)
    is_new_day = F.col("date") == add_days(list_date, -1)
    is_newly_received = F.col("received_at") > run_start_time(add_days(list_date, -1))
    changed_views = traffic.views_only().where(
        (in_previous_run & is_expired_day)
        | (in_current_run & (is_new_day | is_newly_received))
    )
    return changed_views.totals(
        "product_id",
        added=sum_if(in_current_run, "views"),
        expired=sum_if(in_previous_run, "views"),
    )
