"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from adshelf import Traffic, daily_lists, recommendations
from adshelf.operators import generate
from adshelf.operators.reads import (
    build_history_responses,
    answer_recommendation_requests,
)
from adshelf.plans.incremental import daily_counts_table, merge_counts
from adshelf.queries import reports
from adshelf.queries.dataset import Dataset
from adshelf.schemas import API_REQUESTS
from tests.support import june_timestamp, june, get_plan_operators, get_physical_plan


@pytest.fixture
def data(spark, small_tables):
    return Dataset(spark, small_tables)


@pytest.fixture
def large_data(large_table_spark, small_tables):
    return Dataset(large_table_spark, small_tables)


def test_models_share_two_shuffles_and_broadcast_small_active_list_before_union(data):
    operators = get_plan_operators(daily_lists(data.active_traffic(), june(25)))
    before_union = operators[: operators.index("Union")]
    after_union = operators[operators.index("Union") :]
    assert before_union.count("BroadcastHashJoin") == 2
    assert after_union.count("Exchange") == 2
    assert after_union.count("WindowGroupLimit") == 2


def test_logs_are_aggregated_before_shuffle_with_large_active_list(large_data):
    operators = get_plan_operators(daily_lists(large_data.active_traffic(), june(25)))
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert "BroadcastExchange" not in operators


def test_ranking_from_daily_counts_prunes_partitions_to_lookback_window(
    spark, data, base
):
    counts_table = daily_counts_table(spark, base)
    merge_counts(counts_table, 1, data.all_traffic())
    plan = get_physical_plan(
        daily_lists(Traffic(counts_table.read(), data["advertiser_ids"]), june(25))
    )
    assert re.search(r"PartitionFilters: .* IN \(2025-06-18,[^)]*2025-06-24\)", plan)


def test_generate_logs_uses_one_range_scan_per_log(large_table_spark):
    logs = generate.generate_logs(
        generate.generate_catalog(large_table_spark, 3, 1), 100, 100
    )
    assert [get_plan_operators(log).count("Range") for log in logs.values()] == [1, 1]


def test_inactive_traffic_report_scans_each_log_at_most_once(
    large_table_spark, small_tables
):
    plan = get_physical_plan(reports.inactive_traffic(large_table_spark, small_tables))
    assert (
        plan.count("ads_views.parquet") <= 1
        and plan.count("product_views.parquet") <= 1
    )
