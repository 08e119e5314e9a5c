"""Tests that salted joins, range-based row numbering and partitioned writes are deterministic under shuffle recomputation."""

import pytest

from adshelf.queries.registry import all_queries
from tests.support import to_multiset, losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["view_scores", "answer_recommendation_requests", "generate_logs"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    large_table_spark, small_tables, name
):
    query = all_queries()[name].run
    expected = to_multiset(query(large_table_spark, small_tables))
    with losing_shuffle_output(large_table_spark):
        assert to_multiset(query(large_table_spark, small_tables)) == expected
