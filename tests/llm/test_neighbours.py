"""Tests for HNSW nearest-neighbour search: recall, exact scores and deterministic ordering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adshelf.llm.hnsw import Graph, downcast_vectors
from adshelf.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.corpus import EMBEDDINGS, with_conflicting_columns
from tests.support import to_multiset, create_df


def spread_out(size):
    return (
        np.random.default_rng(0)
        .normal(size=(size, 64))
        .astype(np.float32)
        .astype(float)
    )


def clustered(size):
    return spread_out(40)[
        np.random.default_rng(1).zipf(1.5, size) % 40
    ] + 0.02 * spread_out(size)


def find_exact_neighbours(vectors, query_id, size):
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
    return {int(vec_id): distances[vec_id] for vec_id in np.argsort(distances)[:size]}


@pytest.mark.parametrize("make", [spread_out, clustered])
def test_single_graph_meets_recall_threshold(make):
    vectors = make(5000)
    graph = Graph.build(vectors, degree=16, beam=64)
    assert [layer.shape for layer in graph.layers] == [
        (5000, 32),
        (313, 16),
        (20, 16),
        (2, 16),
    ]
    query_ids = range(0, 5000, 20)
    neighbours = graph.search(vectors[query_ids], 128)[:, :11].tolist()
    assert (
        np.mean(
            [
                len(find_exact_neighbours(vectors, query_id, 11).keys() & nodes) - 1
                for query_id, nodes in zip(query_ids, neighbours)
            ]
        )
        >= 9.5
    )


@pytest.mark.parametrize(
    ("scale", "shift", "precision"),
    [
        (1.0, 0.0, np.float32),
        (2.0**100, 0.0, np.float64),
        (2.0**-100, 0.0, np.float64),
        (1.0, 1e9, np.float64),
    ],
)
def test_recall_is_scale_and_translation_invariant(scale, shift, precision):
    vectors = spread_out(1000) * scale + shift
    assert downcast_vectors(vectors).dtype == precision
    query_ids = range(0, 1000, 20)
    neighbours = (
        Graph.build(vectors, degree=16, beam=64)
        .search(vectors[query_ids], 128)[:, :10]
        .tolist()
    )
    assert (
        np.mean(
            [
                len(find_exact_neighbours(vectors, query_id, 10).keys() & nodes)
                for query_id, nodes in zip(query_ids, neighbours)
            ]
        )
        >= 9.5
    )


def test_persisted_index_merges_shard_results_with_exact_scores(spark, base):
    vectors = spread_out(3000)
    embeddings = create_df(spark, EMBEDDINGS, enumerate(vectors.tolist()))
    build_index(embeddings, shard_rows=800).write.parquet(f"{base}/index")
    index = spark.read.parquet(f"{base}/index")
    assert tuple(index.agg(F.count("*"), F.sum(F.size("vec_ids"))).first()) == (4, 3000)
    rows = sorted(
        find_nearest_neighbours(
            index, embeddings.where("vec_id % 20 = 0"), block_rows=60
        ).collect()
    )
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, row.score, row.vec_id))
    exact_distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(exact_distances, rel=1e-14)
    ground_truth = {
        query_id: find_exact_neighbours(vectors, query_id, 11)
        for query_id in range(0, 3000, 20)
    }
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in rows]) >= 0.95


def test_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, [1.0, 1.0]) for vec_id in range(500)] + [
        (1, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (600, [4.0, 5.0]),
    ]
    rows += [
        (700, [1.0]),
        (701, [3.0]),
        (800, [1.0] * 3),
        *enumerate(invalid_vectors, -10),
    ]
    embeddings = with_conflicting_columns(create_df(spark, EMBEDDINGS, rows))
    queries = embeddings.where("vec_id = 1 OR vec_id NOT BETWEEN 0 AND 499")
    assert to_multiset(
        find_nearest_neighbours(
            build_index(embeddings, shard_rows=200), queries, size=2
        )
    ) == to_multiset(
        [
            (1, 1, 0, 0.0),
            (1, 2, 2, 0.0),
            (600, 1, 0, 5.0),
            (600, 2, 1, 5.0),
            (700, 1, 701, 2.0),
            (701, 1, 700, 2.0),
        ]
    )
