"""Tests that the metric-space join finds exactly the same groups as a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from adshelf.llm import components, jaccard_join, jaccard_seeds
from adshelf.llm.arrays import texts_of
from adshelf.llm.jaccard_join import find_near_duplicate_groups, similarity_join
from adshelf.llm.jaccard_tasks import RegionTasks
from adshelf.llm.shingles import JaccardMetric
from adshelf.schemas import LONG, build_schema
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    create_texts_df,
)
from tests.support import to_multiset, create_df


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def cluster_by_brute_force(documents, metric=JaccardMetric()):
    shingle_sets = {
        doc_id: get_shingles(text, metric.width) for doc_id, text in documents
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= metric.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return to_multiset(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id, _ in documents
    )


def assign_random_ids(documents):
    return list(
        zip(random.Random(0).sample(range(-500, 500), len(documents)), documents)
    )


def generate_near_duplicates():
    """Generate clusters of edited copies, a chain of overlapping passages, and pages built from shared sections."""
    cluster_texts = [
        apply_random_edits(generate_text(cluster, 70), variant % 5, variant)
        for cluster in range(3)
        for variant in range(40)
    ]
    chain = [
        " ".join(generate_text("chain", 400).split()[start : start + 80])
        for start in range(0, 300, 9)
    ]
    sections = [generate_text(f"part {i}", 30) for i in range(6)]
    pages = [
        apply_random_edits(" ".join(pair), variant % 2, variant)
        for pair in combinations(sections, 2)
        for variant in range(5)
    ]
    return assign_random_ids([*cluster_texts, *chain, *pages]) + [
        (-1000, " ".join(cluster_texts[::40] + pages[::5]))
    ]


@pytest.fixture
def row_counts(monkeypatch):
    """Record the number of rows assigned to cells and to tiles in each iteration."""
    counts = {"_cells": [], "_tiles": []}

    def record_row_count(name, func):
        def wrapper(*args):
            df = func(*args)
            counts[name].append(df.count())
            return df

        return wrapper

    for name in counts:
        monkeypatch.setattr(
            jaccard_join, name, record_row_count(name, getattr(jaccard_join, name))
        )
    return counts


@pytest.mark.parametrize(
    "metric", [JaccardMetric(), JaccardMetric(width=2, percent=50)]
)
def test_groups_equal_brute_force(spark, metric):
    assert to_multiset(
        find_near_duplicate_groups(
            create_texts_df(spark, generate_near_duplicates()), metric
        )
    ) == cluster_by_brute_force(generate_near_duplicates(), metric)


def test_groups_equal_brute_force_with_cells_tiles_and_hot_shingles(
    spark, monkeypatch, row_counts
):
    monkeypatch.setattr(jaccard_seeds, "HOT_HOLDERS", 10)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 12)
    assert to_multiset(
        find_near_duplicate_groups(
            create_texts_df(spark, generate_near_duplicates()), capacity=16
        )
    ) == cluster_by_brute_force(generate_near_duplicates())
    assert sum(row_counts["_tiles"]) > 0


def test_similarity_join_returns_each_similar_pair_of_distinct_texts_once(spark):
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(generate_near_duplicates(), reverse=True)
    }
    shingle_sets = sorted(
        (doc_id, get_shingles(text)) for text, doc_id in min_id_by_text.items()
    )
    pairs = (
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
    )
    members, edges = similarity_join(
        create_texts_df(spark, generate_near_duplicates()), capacity=16
    )
    assert to_multiset(members) == to_multiset(
        (doc_id, min_id_by_text[text]) for doc_id, text in generate_near_duplicates()
    )
    assert to_multiset(edges) == to_multiset(pair for pair in pairs if pair[2] >= 0.75)


def test_region_with_distant_clusters_is_partitioned_into_cells(spark, row_counts):
    cluster_texts = [
        apply_random_edits(generate_text(cluster, 70), variant % 4, variant)
        for cluster in range(3)
        for variant in range(30)
    ]
    documents = [(-1000, " ".join(cluster_texts)), *assign_random_ids(cluster_texts)]
    assert to_multiset(
        find_near_duplicate_groups(create_texts_df(spark, documents), capacity=20)
    ) == cluster_by_brute_force(documents)
    assert row_counts["_cells"][0] > 0 and len(row_counts["_cells"]) > 1


def test_large_duplicate_cluster_is_resolved_using_only_pivots(spark, row_counts):
    documents = [
        (doc_id, f"{generate_text('crowd', 100)} {doc_id % 50}")
        for doc_id in range(3000)
    ]
    groups = find_near_duplicate_groups(create_texts_df(spark, documents))
    assert to_multiset(groups.groupBy("component_id").count()) == to_multiset(
        [(0, 3000)]
    )
    assert row_counts == {"_cells": [0], "_tiles": [0]}


def test_handles_edge_case_rows_and_exact_threshold(spark):
    at_threshold = [
        "a b c d e f g h",
        "A b c d e f g",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    documents = assign_random_ids(EDGE_CASE_TEXTS + at_threshold)
    documents += documents[-5:-3]
    groups = find_near_duplicate_groups(
        create_texts_df(spark, [*documents, (None, at_threshold[0])])
    )
    assert to_multiset(groups) == cluster_by_brute_force(documents) + to_multiset(
        [(None, 4, None)]
    )


@pytest.mark.parametrize("seed", range(20))
def test_every_similar_pair_in_a_region_shares_a_cell(seed):
    rng = random.Random(seed)
    metric = JaccardMetric(width=1, percent=80)
    starts = rng.choices(range(90), k=80)
    documents = [
        " ".join(map(str, range(start, start + rng.randint(30, 40))))
        for start in starts
    ]
    ids = [*range(80), *range(6)]
    columns = {name: ids for name in ("region", "doc_id", "weight", "label")}
    table = pa.table(
        {
            **columns,
            "text": documents + documents[:6],
            "is_pivot": [False] * 80 + [True] * 6,
        }
    )
    cells = list(
        map(
            set,
            RegionTasks(metric, every_link=False).assign(table)["cells"].to_pylist(),
        )
    )
    shingle_sets = [set(text.split()) for text in documents]
    for left, right in combinations(range(80), 2):
        assert cells[left] & cells[right] or len(
            shingle_sets[left] & shingle_sets[right]
        ) < 0.8 * len(shingle_sets[left] | shingle_sets[right])


def test_shingle_counts_respect_batch_slice_offset():
    documents = [generate_text(i, i).upper() for i in range(40)]
    for offset in (0, 3, 8, 16):
        _, sizes = JaccardMetric().sets(
            texts_of(pa.record_batch({"text": documents})[offset:])
        )
        assert sizes.tolist() == [
            len(get_shingles(text)) for text in documents[offset:]
        ]


@pytest.mark.parametrize(
    "order",
    [range(300), random.Random(1).sample(range(300), 300)],
    ids=["sorted", "shuffled"],
)
def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch, order
):
    materialized_names = []
    materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, name: materialized_names.append(name) or materialize(df, name),
    )
    edges = create_df(
        spark,
        build_schema(node=LONG, other=LONG),
        [*zip(order, order[1:]), (900, 901), (950, 950)],
    )
    assert to_multiset(components.find_component_roots(edges)) == to_multiset(
        [*((node, 0) for node in order), (900, 900), (901, 900)]
    )
    assert materialized_names.count("parents") <= 12
