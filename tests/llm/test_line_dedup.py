"""Tests that boilerplate is detected by distinct site count, with exact results at the threshold."""

import pytest
from pyspark.sql import functions as F

from adshelf.llm.line_dedup import remove_boilerplate
from adshelf.schemas import STRING, extend_schema
from tests.llm.corpus import TEXTS, with_conflicting_columns
from tests.support import to_multiset, create_df

TEXTS_WITH_SOURCE = extend_schema(TEXTS, source=STRING)


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    rows = [
        (1, "menu\nown\n\nown\n menu\t", "a"),
        (2, "own\nMenu\nhalf", "a"),
        (3, "\nmenu", "b"),
        (3, "\nmenu", "b"),
        (3, "other\ntext", "b"),
        (None, "half\nmenu", None),
        (5, None, "c"),
        (6, "menu", "c"),
    ]
    assert to_multiset(
        remove_boilerplate(
            with_conflicting_columns(create_df(spark, TEXTS_WITH_SOURCE, rows)),
            min_sites=2,
        )
    ) == to_multiset(
        [
            (1, "own\n\nown", 5, [0, 4]),
            (2, "own\nMenu\nhalf", 3, []),
            (3, "", 2, [1]),
            (3, "", 2, [1]),
            (3, "other\ntext", 2, []),
            (None, "half", 2, [1]),
            (5, "", 1, []),
            (6, "", 1, [0]),
        ]
    )


def test_exact_counts_correct_hll_estimates_near_threshold(spark):
    site_counts = [3, *range(180, 221), 900]
    rows = [
        (num_sites, f"on {num_sites} sites", f"{num_sites}-{site}")
        for num_sites in site_counts
        for site in range(num_sites)
    ]
    documents = create_df(spark, TEXTS_WITH_SOURCE, rows)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("source"), 7))
    estimates = documents.groupBy("doc_id").agg(estimate).collect()
    assert any(
        (estimated_sites >= 200) != (num_sites >= 200)
        for num_sites, estimated_sites in estimates
    )
    cleaned = remove_boilerplate(documents, min_sites=200, sketch_bits=7).select(
        "doc_id", F.col("text") == ""
    )
    assert to_multiset(cleaned.distinct()) == to_multiset(
        (num_sites, num_sites >= 200) for num_sites in site_counts
    )


def test_rejects_min_sites_below_two(spark):
    with pytest.raises(ValueError, match="at least two"):
        remove_boilerplate(create_df(spark, TEXTS_WITH_SOURCE, []), min_sites=1)
