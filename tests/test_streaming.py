"""Tests for streaming output between micro-batches and recovery from mid-batch failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adshelf import Traffic
from adshelf.schemas import (
    ADVERTISER_IDS,
    API_REQUESTS,
    PRODUCT_VIEWS,
    RECEIVED_ADS_VIEWS,
)
from adshelf.sources.files import CompletionLedger
from adshelf.streaming.lists import LiveTopProduct, NightlyTopCtr
from adshelf.streaming.logs import (
    ActiveAdvertiserFilter,
    ClickBurstDetector,
    DailyFunnel,
)
from adshelf.streaming.replay import read_parquet_stream
from tests.support import (
    create_arrow_table,
    june_timestamp,
    to_multiset,
    list_part_files,
    create_df,
    june,
    create_session,
    stopping,
)


@pytest.fixture
def spark(spark):
    return create_session(spark, {"spark.sql.shuffle.partitions": "2"})


def make_stream_runner(spark, base, schema, start_query):
    """Return a function that writes input rows, starts the query from its checkpoint, processes all input and stops it."""
    input_dir = Path(base, "inbox")
    input_dir.mkdir()

    def run_stream(*rows):
        if rows:
            pq.write_table(
                create_arrow_table(schema, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        query = start_query(read_parquet_stream(spark, str(input_dir), schema))
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    return run_stream


def fail_after_write():
    return stopping(CompletionLedger, "record", raises=StreamingQueryException)


def test_funnel_counts_late_rows_after_far_future_event_and_recovers_from_crash(
    spark, base
):
    funnel = DailyFunnel(spark, base)
    run_stream = make_stream_runner(
        spark, base, PRODUCT_VIEWS, lambda views: funnel.start(Traffic.of(views))
    )
    run_stream(("A", "p", june(1)), ("A", "p", date(2099, 12, 31)))
    with fail_after_write():
        run_stream(("A", "p", june(1)))
    run_stream(("A", "p", june(1)))
    assert to_multiset(funnel.table.read().select("date", "views")) == to_multiset(
        [(june(1), 3), (date(2099, 12, 31), 1)]
    )


def test_starting_stream_preserves_session_config(spark, base):
    original_conf = spark.conf.getAll
    make_stream_runner(
        spark,
        base,
        PRODUCT_VIEWS,
        lambda views: DailyFunnel(spark, base).start(Traffic.of(views)),
    )()
    assert spark.conf.getAll == original_conf


def test_product_reenters_top_n_with_cumulative_count(spark, base):
    job = LiveTopProduct(spark, base, june(8), size=1, slots=3)
    run_stream = make_stream_runner(
        spark, base, PRODUCT_VIEWS, lambda views: job.start(Traffic.of(views))
    )
    run_stream(("B", "x", june(1)), *[("A", "x", june(1))] * 2)
    first_batch_files = list_part_files(job.table.path)
    run_stream(*[("A", "y", june(7))] * 3)
    assert to_multiset(job.current()) == to_multiset(
        [("A", 1, "y", 3), ("B", 1, "x", 1)]
    )
    run_stream(*[("A", "x", june(2))] * 2)
    assert to_multiset(job.current()) == to_multiset(
        [("A", 1, "x", 4), ("B", 1, "x", 1)]
    )
    assert (
        first_batch_files < list_part_files(job.table.path)
        and job.table.read().where("advertiser_id = 'B'").count() == 1
    )

    with fail_after_write():
        run_stream(("C", "x", june(1)))
    run_stream(*[("A", "y", june(1))] * 2)
    assert to_multiset(job.current()) == to_multiset(
        [("A", 1, "y", 5), ("B", 1, "x", 1), ("C", 1, "x", 1)]
    )
    assert job.table.read().count() == 4


def test_active_filter_writes_small_batch_as_one_file_per_date(spark, base):
    active_filter = ActiveAdvertiserFilter(spark, base, PRODUCT_VIEWS)
    rows = [
        (advertiser, f"p{i}", day)
        for advertiser in "AZ"
        for i in range(20)
        for day in (june(1), june(2), None)
    ]
    create_df(spark, PRODUCT_VIEWS, rows).repartition(8).write.parquet(f"{base}/inbox")
    query = active_filter.start(
        read_parquet_stream(spark, f"{base}/inbox", PRODUCT_VIEWS),
        create_df(spark, ADVERTISER_IDS, [("A",)] * 2),
    )
    query.processAllAvailable()
    query.stop()
    assert to_multiset(active_filter.table.read().drop("batch")) == to_multiset(
        rows[:60]
    )
    assert len(list_part_files(active_filter.table.path)) == 3


def test_daily_ranking_is_published_after_cutoff_and_never_updated(spark, base):
    job = NightlyTopCtr(
        spark, base, create_df(spark, ADVERTISER_IDS, [("A",)]), june(2), june(3)
    )
    run_stream = make_stream_runner(spark, base, RECEIVED_ADS_VIEWS, job.start)
    run_stream(("A", "p", "impression", june(1), june_timestamp(2, "01:45")))
    assert job.table.read().isEmpty()

    with fail_after_write():
        run_stream(
            ("A", "p", "click", june(1), june_timestamp(2, "01:45")),
            (None, None, None, None, june_timestamp(2, "01:50")),
        )
    run_stream()
    assert to_multiset(job.table.read()) == to_multiset([("A", june(2), 1, "p", 1.0)])
    published_files = list_part_files(job.table.path)

    run_stream(("A", "p", "impression", june(1), june_timestamp(2, "09:00")))
    job.finish()
    assert to_multiset(job.table.read()) == to_multiset(
        [("A", june(2), 1, "p", 1.0), ("A", june(3), 1, "p", 0.5)]
    )
    assert published_files < list_part_files(job.table.path)


def test_burst_is_emitted_on_close_even_if_stream_resumes_after_finish(spark, base):
    detector = ClickBurstDetector(spark, base, least_clicks=2)
    run_stream = make_stream_runner(spark, base, RECEIVED_ADS_VIEWS, detector.start)
    run_stream(
        *[("A", "p", "click", None, june_timestamp(1, "10:00"))] * 2,
        ("A", "other", "click", None, june_timestamp(1, "10:10")),
    )
    assert detector.table.read().isEmpty()
    detector.finish()
    assert to_multiset(detector.table.read().select("clicks")) == to_multiset([(2,)])

    run_stream(
        ("A", "p", "click", None, june_timestamp(1, "10:10")),
        ("A", "other", "click", None, june_timestamp(1, "11:00")),
    )
    assert to_multiset(detector.table.read().drop("batch")) == to_multiset(
        [("A", "p", june_timestamp(1, "10:00"), june_timestamp(1, "10:10"), 3)]
    )


def test_later_impression_closes_burst(spark, base):
    detector = ClickBurstDetector(spark, base)
    run_stream = make_stream_runner(spark, base, RECEIVED_ADS_VIEWS, detector.start)
    run_stream(
        *[("A", "p", "click", None, june_timestamp(1))] * 5,
        ("B", None, "impression", None, june_timestamp(2)),
    )
    assert to_multiset(detector.table.read().drop("batch")) == to_multiset(
        [("A", "p", june_timestamp(1), june_timestamp(1), 5)]
    )
