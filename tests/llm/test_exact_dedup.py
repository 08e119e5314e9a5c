"""Tests that the digest index deduplicates across batches and is joined without being shuffled."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adshelf.llm.exact_dedup import DigestIndex
from tests.llm.corpus import create_texts_df
from tests.support import (
    to_multiset,
    write_input_file,
    list_part_files,
    get_plan_operators,
    get_physical_plan,
)


def collect_dedup_results(df):
    return to_multiset(df.drop("text_sha256"))


def test_keeps_largest_id_from_first_batch_and_retries_are_idempotent(spark, base):
    first_batch = create_texts_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "nameless")]
    )
    assert collect_dedup_results(
        DigestIndex.open(spark, base, buckets=2).deduplicate([first_batch])
    ) == to_multiset(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (2, 2, 3, True),
            (3, 4, 2, False),
            (4, 4, 2, True),
            (None, None, 1, False),
        ]
    )
    reopened = DigestIndex.open(spark, base)
    second_batch = create_texts_df(spark, [(9, "a"), (7, "A"), (8, "a ")])
    assert reopened.buckets == 2
    for _ in range(2):
        result = reopened.deduplicate([second_batch])
        assert collect_dedup_results(result) == to_multiset(
            [(9, 2, 1, False), (7, 7, 1, True), (8, 8, 1, True)]
        )
    assert result.where("doc_id = 9").first().text_sha256 == sha256(b"a").hexdigest()
    assert spark.read.parquet(f"{base}/digests").count() == 4


def test_sorted_bucketed_index_is_joined_without_shuffle_or_sort(spark, base):
    index = DigestIndex.open(spark, f"{base}/it's here", buckets=4)
    index.deduplicate(
        [create_texts_df(spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)])]
    )
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in list_part_files(base)
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    with index._registered() as table:
        new_digests = index._unseen(
            table, spark.range(9).select("id", F.unhex("id")).toDF("keep_id", "digest")
        )
        operators = get_plan_operators(new_digests)
        plan = get_physical_plan(new_digests)
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert (
        "Exchange" not in operators[operators.index("Scan") :]
        and operators.count("Sort") == 1
    )


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_digests(
    spark, base, buckets
):
    def create_batch(text_ids, id_offset=0):
        return create_texts_df(
            spark, [(id_offset + text_id, f"text {text_id}") for text_id in text_ids]
        )

    index = DigestIndex.open(spark, f"{base}/old", buckets=2)
    index.deduplicate([create_batch(range(60)), create_batch(range(40, 100))])
    for _ in range(2):
        compacted = index.compacted(f"{base}/new", buckets)
    digests_per_file = [
        digests
        for path in list_part_files(compacted.path)
        if (digests := pq.read_table(path)["digest"].to_pylist())
    ]
    assert len(digests_per_file) == (buckets or 2) and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert (
        sum(map(len, digests_per_file)) == 100 and len(list_part_files(index.path)) == 4
    )
    keep_ids = to_multiset(
        compacted.deduplicate([create_batch(range(101), 1000)]).select("keep_id")
    )
    assert keep_ids == to_multiset((doc_id,) for doc_id in (*range(100), 1100))


def test_recreates_index_after_interrupted_creation(spark, base):
    write_input_file(base, "buckets", "")
    assert DigestIndex.open(spark, base, buckets=3).buckets == 3


def test_aggregates_duplicates_before_index_join(spark, base, monkeypatch):
    original_unseen = DigestIndex._unseen
    join_inputs = []
    monkeypatch.setattr(
        DigestIndex,
        "_unseen",
        lambda *args: join_inputs.append(args[-1]) or original_unseen(*args),
    )
    DigestIndex.open(spark, base).deduplicate(
        [create_texts_df(spark, [(doc_id, "same") for doc_id in range(500)])]
    )
    assert join_inputs[0].count() == 1 and "HashAggregate" not in get_plan_operators(
        join_inputs[0]
    )
