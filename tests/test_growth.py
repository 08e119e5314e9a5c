"""Tests that tasks stay small and shuffles stay minimal as data volume grows."""

import gzip
import re

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from adshelf import Traffic, published_table
from adshelf.operators import evaluation, lateness, sliding
from adshelf.operators.reads import build_history_responses
from adshelf.plans import incremental
from adshelf.queries import rankings, streams
from adshelf.schemas import (
    ADVERTISER_IDS,
    ADVERTISER_SNAPSHOTS,
    API_REQUESTS,
    RECEIVED_PRODUCT_VIEWS,
    TIMESTAMP,
)
from adshelf.session import SMALL_TASK_BYTES, small_tasks
from adshelf.sources import balance
from tests.odd_tables import write_tables
from tests.support import (
    SimulatedCrash,
    june_timestamp,
    to_multiset,
    create_df,
    june,
    get_plan_operators,
    get_physical_plan,
    create_session,
)


@pytest.fixture
def writes(monkeypatch):
    """Record the path and physical plan operators of every Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        recorded_writes.append((path, get_plan_operators(writer._df)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return recorded_writes


def test_append_and_compact_shuffle_only_late_rows(spark, base, writes):
    rows = [
        ("A", "p", day, june_timestamp(arrival))
        for day in (june(1), june(2), None)
        for arrival in (1, 2, 2, 3)
    ]
    table = incremental.date_partitioned_log_table(spark, base, "product_views")
    incremental.append_by_arrival_day(
        table, create_df(spark, RECEIVED_PRODUCT_VIEWS, rows).coalesce(1)
    )
    arrivals = (
        table.read().selectExpr("input_file_name()", "received_at").distinct().collect()
    )
    assert len(arrivals) == len(dict(arrivals)) == 9
    table.compact()
    assert sum("Exchange" in operators for _, operators in writes) == 1
    assert not any("Sort" in operators for _, operators in writes)
    assert to_multiset(table.read()) == to_multiset(rows)
    assert to_multiset(table.file_sizes().select("files")) == to_multiset([(1,)] * 3)


def test_overlapping_task_limits_keep_lowest_value_and_restore_config(spark):
    scan_key = "spark.sql.files.maxPartitionBytes"
    shuffle_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = create_session(spark, {shuffle_key: "1k"})
    original_conf = session.conf.getAll
    first_limit = small_tasks(session, 4096)
    second_limit = small_tasks(session, 8192)
    first_limit.__enter__()
    with second_limit:
        assert (session.conf.get(scan_key), session.conf.get(shuffle_key)) == (
            "4096",
            "1k",
        )
        first_limit.__exit__(None, None, None)
        assert session.conf.get(scan_key) == "8192"
    assert session.conf.getAll == original_conf


def test_merge_counts_sorts_before_shuffle_and_includes_hot_keys(
    spark, base, writes, monkeypatch
):
    monkeypatch.setattr(balance, "BUSY_ROWS", 5)
    view_counts = {("busy", "p"): 9, ("busy", "q"): 1, ("quiet", "p"): 2}
    rows = [
        (*key, june(1), june_timestamp(1))
        for key, count in view_counts.items()
        for _ in range(count)
    ]
    create_df(spark, RECEIVED_PRODUCT_VIEWS, rows).write.parquet(f"{base}/log")
    counts_table = incremental.daily_counts_table(spark, base)
    for batch_id in (1, 2):
        incremental.merge_counts(
            counts_table, batch_id, Traffic.of(spark.read.parquet(f"{base}/log"))
        )
    assert [
        operators.index("Sort") < operators.index("Exchange")
        for path, operators in writes
        if "_staged" in path
    ] == [True] * 2
    assert to_multiset(counts_table.read()) == to_multiset(
        (*key, june(1), 2 * count, 0, 0) for key, count in view_counts.items()
    )


def create_skewed_traffic(spark, base, num_rows):
    """Create traffic in which one advertiser accounts for half of the rows."""
    row_id = F.col("id")
    day = F.date_add(F.lit(june(1)), (F.col("id") % 9).cast("int"))
    key_cols = (row_id % 2 * (row_id % 50), F.xxhash64(row_id % (num_rows // 4)))
    views_df = spark.range(0, num_rows, numPartitions=1).select(
        *(key.cast("string") for key in key_cols), day, day.cast(TIMESTAMP)
    )
    views_df.toDF(*RECEIVED_PRODUCT_VIEWS.names).write.parquet(
        f"{base}/views-{num_rows}"
    )
    return Traffic.of(spark.read.parquet(f"{base}/views-{num_rows}"))


def get_max_shuffle_partitions(df):
    return max(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)))
    )


def test_sweep_scales_shuffle_partitions_without_changing_results(
    spark, base, monkeypatch
):
    def run_sweep(traffic):
        return evaluation.sweep_windows(traffic, june(2), june(9), [1, 3], [2, 5])

    small_traffic = create_skewed_traffic(spark, base, 2000)
    large_traffic = create_skewed_traffic(spark, base, 8000)
    expected = to_multiset(run_sweep(large_traffic))
    monkeypatch.setattr(sliding, "BYTES_PER_TASK", 2400)
    assert get_max_shuffle_partitions(
        run_sweep(large_traffic)
    ) > 2 * get_max_shuffle_partitions(run_sweep(small_traffic))
    assert to_multiset(run_sweep(large_traffic)) == expected


def test_backtest_scales_shuffle_partitions_without_changing_results(
    spark, base, monkeypatch
):
    logs = create_skewed_traffic(spark, base, 2000), create_skewed_traffic(
        spark, base, 8000
    )
    expected = to_multiset(evaluation.backtest(logs[1], june(2), june(9)))
    monkeypatch.setattr(sliding, "BYTES_PER_TASK", 4800)
    small_df, large_df = (
        evaluation.backtest(traffic, june(2), june(9)) for traffic in logs
    )
    assert get_max_shuffle_partitions(large_df) > 2 * get_max_shuffle_partitions(
        small_df
    )
    assert to_multiset(large_df) == expected


def test_large_replay_splits_only_hot_keys_and_uses_copartitioned_join(
    large_table_spark, base, monkeypatch
):
    traffic = create_skewed_traffic(large_table_spark, base, 8000)
    snapshots = create_df(
        large_table_spark,
        ADVERTISER_SNAPSHOTS,
        [(advertiser, june(day)) for advertiser in "0113" for day in (3, 8)],
    )
    expected = to_multiset(lateness.replay_runs(traffic, snapshots))
    monkeypatch.setattr(sliding, "BYTES_PER_TASK", 4800)
    monkeypatch.setattr(balance, "BUSY_ROWS", 1000)
    replayed_df = lateness.replay_runs(traffic, snapshots)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(advertiser_id#\d+, date#\d+, model#",
                get_physical_plan(replayed_df),
            )
        )
        == 2
    )
    assert expected and to_multiset(replayed_df) == expected
    partitions_df = (
        traffic.window_totals([june(9)])
        .select("advertiser_id", F.spark_partition_id())
        .distinct()
    )
    assert to_multiset(
        partitions_df.groupBy("advertiser_id").count().where("count > 1").drop("count")
    ) == to_multiset([("0",)])


@pytest.fixture
def large_logs(spark, monkeypatch):
    """Patch the size estimate so that every log needs three tasks per core for its three metrics."""
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        balance, "source_bytes", lambda df: cores * sliding.BYTES_PER_TASK
    )


@pytest.mark.parametrize("copies, shuffles", [(1, 1), (20, 2)])
def test_replay_shuffles_unskewed_rows_once_or_preaggregates_them(
    spark, large_logs, copies, shuffles
):
    views = [
        (advertiser, product, june(1), june_timestamp(1))
        for advertiser in "AB"
        for product in "pqq"
    ] * copies
    snapshots = create_df(
        spark,
        ADVERTISER_SNAPSHOTS,
        [("A", june(1)), ("A", june(1)), ("B", june(2)), (None, june(3))],
    )
    replayed_df = lateness.replay_runs(
        Traffic.of(create_df(spark, RECEIVED_PRODUCT_VIEWS, views)), snapshots
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*product_id#", get_physical_plan(replayed_df)
            )
        )
        == shuffles
    )
    assert "Broadcast" not in get_physical_plan(replayed_df)
    assert to_multiset(
        replayed_df.select("advertiser_id", "date", "product_id", "rank")
    ) == to_multiset(
        [
            ("A", june(2), "q", 1),
            ("A", june(2), "p", 2),
            ("B", june(3), "q", 1),
            ("B", june(3), "p", 2),
        ]
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_click_bursts,
        streams.stream_daily_funnel,
        streams.stream_filter_active,
        streams.stream_top_ctr,
    ],
)
def test_stream_input_batches_are_written_in_small_tasks(
    spark, base, monkeypatch, query
):
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "1g"})
    observed_limits = set()

    def record_limit_and_crash(writer, path):
        observed_limits.add(session.conf.get("spark.sql.files.maxPartitionBytes"))
        raise SimulatedCrash

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_crash)
    with pytest.raises(SimulatedCrash):
        query(session, write_tables(base, {}))
    assert observed_limits == {str(SMALL_TASK_BYTES)}
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
