"""Tests for both ranking models against hand-computed cases and a brute-force ranking."""

import pytest
from hypothesis import strategies as st

from adshelf import Traffic, daily_lists, filter_active, top_ctr, top_product
from adshelf.operators.lateness import replay_runs, diff_restated_rankings
from adshelf.operators.rankings import (
    blend_lists,
    rank_by_wilson_lower_bound,
    compute_ctr_scores,
)
from adshelf.schemas import (
    ADS_VIEWS,
    ADVERTISER_IDS,
    ADVERTISER_SNAPSHOTS,
    PRODUCT_VIEWS,
    RECEIVED_PRODUCT_VIEWS,
)
from tests.support import june_timestamp, to_multiset, create_df, june, collect_rows

LIST_DATE = june(9)
ACTIVE_ADVERTISERS = [("A",), ("A",), ("B",), ("C",), (None,)]
VIEWS = [
    *[("A", "p1", june(1))] * 3,
    ("A", "p1", june(2)),
    *[("A", "p2", june(8))] * 2,
    *[("A", "p10", june(4))] * 2,
    *[("A", "p3", june(9))] * 5,
    *[("A", None, june(5))] * 4,
    *[("A", "p4", None)] * 6,
    ("B", "001234", june(6)),
    *[("Z", "p9", june(6))] * 9,
    (None, "p9", june(6)),
]
ADS = [
    *[("A", "p1", "impression", june(2))] * 4,
    ("A", "p1", "click", june(8)),
    ("A", "p2", "impression", june(3)),
    *[("A", "p2", "click", june(3))] * 2,
    *[("A", "p3", "impression", june(4))] * 8,
    *[("A", "p3", "click", june(4))] * 2,
    *[("A", "p4", "impression", june(5))] * 3,
    ("A", "p4", "click", june(1)),
    ("A", "p5", "click", june(6)),
    ("A", "p5", "impression", june(9)),
    ("A", "p6", "Impression", june(6)),
    ("B", "p2", "impression", june(7)),
    ("Z", "p9", "impression", june(7)),
]


@pytest.fixture
def views(spark):
    return filter_active(
        create_df(spark, PRODUCT_VIEWS, VIEWS),
        create_df(spark, ADVERTISER_IDS, ACTIVE_ADVERTISERS),
    )


@pytest.fixture
def ads(spark):
    return filter_active(
        create_df(spark, ADS_VIEWS, ADS),
        create_df(spark, ADVERTISER_IDS, ACTIVE_ADVERTISERS),
    )


def test_filter_active_preserves_duplicates_without_join_fanout(views):
    assert to_multiset(views) == to_multiset(
        row for row in VIEWS if row[0] in ("A", "B")
    )


def test_top_product_uses_previous_seven_days_and_breaks_ties_lexicographically(views):
    expected = [("A", "p10", 1), ("A", "p2", 2), ("A", "p1", 3), ("B", "001234", 1)]
    assert to_multiset(top_product(views, LIST_DATE)) == to_multiset(
        (advertiser, LIST_DATE, *entry) for advertiser, *entry in expected
    )


def test_lookback_window_and_list_size_are_configurable(views):
    assert to_multiset(
        top_product(views, "2025-06-09", days=8, size=1).select("product_id")
    ) == to_multiset([("p1",), ("001234",)])


def test_ctr_is_ratio_of_window_totals_without_cap_or_minimum(ads):
    assert collect_rows(
        compute_ctr_scores(Traffic.of(ads_views=ads), LIST_DATE).orderBy(
            "advertiser_id", "rank"
        )
    ) == [
        ("A", "p2", 1, 2, 2.0, 1),
        ("A", "p1", 4, 1, 0.25, 2),
        ("A", "p3", 8, 2, 0.25, 3),
        ("A", "p4", 3, 0, 0.0, 4),
        ("B", "p2", 1, 0, 0.0, 1),
    ]
    ranked_df = top_ctr(ads, LIST_DATE, size=2).drop("date")
    assert to_multiset(ranked_df) == to_multiset(
        [("A", "p2", 1), ("A", "p1", 2), ("B", "p2", 1)]
    )


def test_wilson_ranking_prefers_more_impressions_at_equal_ctr(ads):
    ranked_df = (
        rank_by_wilson_lower_bound(Traffic.of(ads_views=ads), LIST_DATE)
        .where("advertiser_id = 'A'")
        .orderBy("rank")
    )
    assert [row.product_id for row in ranked_df.collect()] == ["p2", "p3", "p1", "p4"]


def test_blend_lists_sums_points_from_both_rankings(views, ads):
    blended_df = blend_lists(
        daily_lists(Traffic.of(views, ads), LIST_DATE, size=3), size=3
    ).where("advertiser_id = 'A'")
    assert to_multiset(blended_df) == to_multiset(
        [("A", 1, "p2", 2, 1, 5), ("A", 2, "p1", 3, 2, 3), ("A", 3, "p10", 1, None, 3)]
    )


@pytest.mark.parametrize(
    "arguments", [{"models": ["TOP_CTR"]}, {"days": 0}, {"size": 0}]
)
def test_daily_lists_rejects_invalid_arguments(views, arguments):
    with pytest.raises(ValueError):
        daily_lists(Traffic.of(views), LIST_DATE, **arguments)


EVENT_STRATEGY = st.tuples(
    st.sampled_from(["A", "a", None]),
    st.sampled_from(["p2", "p10", "", "ｓ", "\U0001f45f", None]),
    st.sampled_from(["view", "impression", "click"]),
    st.integers(1, 12).map(june),
)
