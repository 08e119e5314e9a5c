"""Incremental and maintenance jobs do not lose or duplicate data when rerun or interrupted."""

import re

import pytest

from adshelf import Traffic, daily_lists, published_table
from adshelf.plans import maintenance
from adshelf.plans.incremental import (
    LogStore,
    RollingViews,
    daily_counts_table,
    merge_counts,
)
from adshelf.queries import incremental
from adshelf.queries.incremental import compact_log_tables
from adshelf.queries.shared_sql import LOGS_CTE
from adshelf.schemas import ADVERTISER_IDS, ADVERTISER_SNAPSHOTS, RECEIVED_PRODUCT_VIEWS
from adshelf.sources.files import CompletionLedger, materialize
from adshelf.sources.tables import Table
from tests.odd_tables import write_tables
from tests.support import (
    june_timestamp,
    to_multiset,
    list_part_files,
    create_df,
    june,
    get_physical_plan,
    stopping,
)

FIRST_BATCH = [
    ("A", "p1", june(1), june_timestamp(1)),
    ("A", "p1", june(2), june_timestamp(2)),
    ("A", None, june(2), june_timestamp(2)),
]
SECOND_BATCH = [
    ("A", "p1", june(2), june_timestamp(9)),
    ("A", "p2", june(9), june_timestamp(9)),
    ("A", "p2", june(9), june_timestamp(9)),
]


def views(spark, rows):
    return create_df(spark, RECEIVED_PRODUCT_VIEWS, rows)


def test_append_stores_late_rows_by_event_date_and_is_idempotent_on_retry(spark, base):
    store = LogStore(spark, base, "product_views")
    store.append(1, views(spark, FIRST_BATCH))
    with stopping(CompletionLedger, "record"):
        store.append(2, views(spark, SECOND_BATCH))
    assert [store.append(2, views(spark, SECOND_BATCH)) for _ in range(2)] == [
        True,
        False,
    ]
    assert to_multiset(store.table.read().drop("delivery")) == to_multiset(
        FIRST_BATCH[:2] + SECOND_BATCH
    )
    assert to_multiset(store.quarantine.read().drop("delivery")) == to_multiset(
        FIRST_BATCH[2:]
    )


@pytest.mark.parametrize("table_mb, partitions", [(40, 10), (160, 40)])
def test_compaction_counts_distinct_rows_with_partitions_scaled_to_table_size(
    spark, base, monkeypatch, table_mb, partitions
):
    captured, original_conf = {}, spark.conf.getAll

    def spy_materialize(df, label):
        captured[label] = get_physical_plan(df), spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
        return materialize(df, label)

    monkeypatch.setattr(incremental, "materialize", spy_materialize)
    monkeypatch.setattr("adshelf.session.source_bytes", lambda df: table_mb * 2**20)
    dated_rows = [
        ("A", product, june(1), june_timestamp(1))
        for product in ("p", "p", "P", "", None, None)
    ]
    null_date_rows = [(None, None, None, june_timestamp(day)) for day in (1, 1, 2)]
    counts_df = compact_log_tables(
        spark, write_tables(base, {"product_views": dated_rows + null_date_rows})
    )
    assert to_multiset(counts_df) == to_multiset(
        [
            ("product_views", june(1), 6, 4, 1, 1, 1),
            ("product_views", None, 3, 2, 2, 2, 1),
        ]
    )
    plan, max_partition_bytes = captured["counts"]
    assert int(max_partition_bytes) <= 2 * 2**20
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)) == {str(partitions)}
    assert spark.conf.getAll == original_conf


def test_merge_counts_rewrites_only_affected_partitions_and_matches_raw_log_rankings(
    spark, base
):
    counts_table = daily_counts_table(spark, base)
    merge_counts(counts_table, 1, Traffic.of(views(spark, FIRST_BATCH)))
    first_day_files = list_part_files(f"{counts_table.path}/date=2025-06-01")
    with stopping(CompletionLedger, "record"):
        merge_counts(counts_table, 2, Traffic.of(views(spark, SECOND_BATCH)))
    merge_counts(counts_table, 2, Traffic.of(views(spark, SECOND_BATCH)))
    assert list_part_files(f"{counts_table.path}/date=2025-06-01") == first_day_files
    expected_df = daily_lists(
        Traffic.of(views(spark, FIRST_BATCH + SECOND_BATCH)), june(10), days=10
    )
    assert to_multiset(
        daily_lists(Traffic(counts_table.read()), june(10), days=10)
    ) == to_multiset(expected_df)


def test_rolling_totals_include_late_rows_and_drop_products_with_zero_views(
    spark, base
):
    traffic = Traffic.of(views(spark, FIRST_BATCH + SECOND_BATCH))
    window = RollingViews(spark, base, days=8)
    window.start(traffic, june(9))
    with pytest.raises(ValueError, match="day before"):
        window.advance(traffic, june(11))
    with stopping(CompletionLedger, "record", call=2):
        window.advance(traffic, june(10))
    assert to_multiset(window.advance(traffic, june(10))) == to_multiset(
        [("A", "p1", 2, 1, 1, 2), ("A", "p2", 0, 2, 0, 2)]
    )
    window.advance(traffic, june(11))
    window.advance(traffic, june(10))
    assert to_multiset(window.totals()) == to_multiset([("A", "p2", 2)])


def test_incremental_period_merge_skips_already_merged_snapshots(spark, base):
    advertisers_by_day = {1: "AB", 2: "A", 5: "AB", 6: "B"}
    snapshots_df = create_df(
        spark,
        ADVERTISER_SNAPSHOTS,
        [
            (advertiser_id, june(day))
            for day in advertisers_by_day
            for advertiser_id in advertisers_by_day[day]
        ],
    )
    periods_table = maintenance.active_periods_table(spark, base)
    for day in (1, 2, 5, 5, 6):
        maintenance.merge_snapshots(
            periods_table, snapshots_df.where(snapshots_df.ds <= june(day))
        )
    assert to_multiset(periods_table.read()) == to_multiset(
        [
            ("A", june(1), june(6), 3),
            ("B", june(1), june(2), 1),
            ("B", june(5), None, 2),
        ]
    )
    with pytest.raises(ValueError, match="2025-06-03 comes after"):
        maintenance.merge_snapshots(
            periods_table, create_df(spark, ADVERTISER_SNAPSHOTS, [("B", june(3))])
        )
