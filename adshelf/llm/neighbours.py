"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors do not cause skew. The
index is a regular DataFrame with one row of flat arrays per shard, and can be stored as Parquet. Queries run against
every shard in blocks, and the per-shard results are merged.

Null vectors, zero vectors, vectors with a null or non-finite component, and rows with a null id are ignored. Vectors
are compared only with others of the same dimensionality.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.llm.arrays import lengths_to_offsets, concat_ranges
from adshelf.llm.hnsw import NO_NODE, Graph, downcast_vectors
from adshelf.operators.joins import join_lookup
from adshelf.operators.ordering import top_n_per_group
from adshelf.session import get_shuffle_partitions
from adshelf.sources.files import materialize

SHARD_ROWS = 8_192
BLOCK_ROWS = 8_192
GRAPH_DEGREE = 16
BUILD_BEAM_WIDTH = 64
SEARCH_BEAM_WIDTH = 128
NUM_NEIGHBOURS = 10

# Identical vectors share a node, whose ids are the slice of ``vec_ids`` between consecutive ``id_bounds``. ``links``
# concatenates the adjacency lists of all layers, and ``layer_shapes`` holds each layer's node count and row width.
INDEX_SCHEMA = (
    "dimensions int, shard int, vectors array<double>, vec_ids array<long>, id_bounds array<long>, "
    "links array<int>, layer_shapes array<long>"
)


def _partition_embeddings(
    embeddings: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid vectors with ``dimensions`` and ``partition_col``, and the partition count per dimensionality."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = (
        embeddings.select(F.col("vec_id").cast("long"), vector.cast("array<double>"))
        .where(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .withColumn("dimensions", F.size(vector))
    )
    num_partitions = (
        F.ceil(F.count("*") / rows_per_partition).cast("int").alias("parts")
    )
    partition_counts = materialize(
        valid_df.groupBy("dimensions").agg(num_partitions), "parts"
    )
    joined_df = join_lookup(valid_df, partition_counts, ["dimensions"], weight="parts")
    return (
        joined_df.withColumn(partition_col, F.pmod(F.hash("vec_id"), "parts")).drop(
            "parts"
        ),
        partition_counts,
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = GRAPH_DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
) -> DataFrame:
    """Build and materialize the index of all valid ``vec_id, embedding`` rows. Duplicate rows are indexed once."""
    if not 2 <= degree <= beam_width:
        raise ValueError(
            "a node needs at least two links, and the beam must be at least as wide"
        )

    def build_shard(table: pa.Table) -> pa.Table:
        vectors, nodes = np.unique(
            _to_embedding_matrix(table), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(vectors))
        node_id_pairs = np.unique(
            np.column_stack(
                [np.argsort(permutation)[nodes], table["vec_id"].to_numpy()]
            ),
            axis=0,
        )
        graph = Graph.build(vectors[permutation], degree, beam_width)
        arrays = {
            "vectors": vectors[permutation].ravel(),
            "vec_ids": node_id_pairs[:, 1],
            "id_bounds": lengths_to_offsets(np.bincount(node_id_pairs[:, 0])),
            "links": np.concatenate([layer.ravel() for layer in graph.layers]),
            "layer_shapes": np.ravel([layer.shape for layer in graph.layers]),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table(
            {
                "dimensions": table["dimensions"][:1],
                "shard": table["shard"][:1],
                **list_columns,
            }
        )

    sharded_df, _ = _partition_embeddings(embeddings, "shard", shard_rows)
    # Building a graph costs far more than a shard's byte size suggests, so assign shards to tasks round-robin.
    repartitioned_df = sharded_df.repartitionById(
        get_shuffle_partitions(embeddings.sparkSession), "shard"
    )
    return materialize(
        repartitioned_df.groupBy("shard", "dimensions").applyInArrow(
            build_shard, INDEX_SCHEMA
        ),
        "index",
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, size: int, beam_width: int
) -> Iterator[tuple[int, int, float]]:
    array_columns = (
        field.name for field in shard.schema if pa.types.is_list(field.type)
    )
    arrays = {name: shard[name][0].values.to_numpy() for name in array_columns}
    shapes = arrays["layer_shapes"].reshape(-1, 2)
    id_offsets = arrays["id_bounds"]
    layers = np.split(arrays["links"], shapes.prod(axis=1).cumsum()[:-1])
    vectors = arrays["vectors"].reshape(shapes[0, 0], -1)
    query_vectors = _to_embedding_matrix(queries)
    graph = Graph(downcast_vectors(vectors), list(map(np.reshape, layers, shapes)))
    for query_id, query_vector, candidates in zip(
        queries["vec_id"].to_pylist(),
        query_vectors,
        graph.search(query_vectors, beam_width),
    ):
        nodes = candidates[candidates != NO_NODE]
        # Identical vectors are ranked by smallest id. Take one extra, since one may be the query's own id.
        counts = np.minimum(id_offsets[nodes + 1] - id_offsets[nodes], size + 1)
        vec_ids = arrays["vec_ids"][concat_ranges(id_offsets[nodes], counts)]
        distances = np.repeat(
            np.sqrt(np.square(vectors[nodes] - query_vector).sum(axis=1)), counts
        )
        order = np.lexsort([vec_ids, distances])
        for idx in order[vec_ids[order] != query_id][:size]:
            yield query_id, vec_ids[idx], distances[idx]


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    size: int = NUM_NEIGHBOURS,
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``size`` matches of each valid ``vec_id, embedding`` query.

    ``score`` is the exact distance in double precision, with ties broken by the smaller ``vec_id``. A query's own id is
    excluded from its results, and queries are deduplicated. A larger ``beam_width`` improves recall.
    """
    result_dtype = np.dtype(
        [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
    )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = (
            _search_shard(shard, block, size, max(beam_width, size + 1))
            if len(shard) and len(block)
            else ()
        )
        records = np.fromiter(matches, result_dtype)
        return pa.table({name: records[name] for name in result_dtype.names})

    def replicate_and_group(
        df: DataFrame, partition_counts: DataFrame, partition_col: str
    ) -> DataFrame:
        joined_df = join_lookup(df, partition_counts, ["dimensions"], weight="parts")
        replicated_df = joined_df.withColumn(
            partition_col, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        ).drop("parts")
        cogroup_keys = "dimensions", "shard", "block"
        return replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *cogroup_keys
        ).groupBy(*cogroup_keys)

    blocks, block_counts = _partition_embeddings(
        queries.select("vec_id", "embedding").distinct(), "block", block_rows
    )
    shard_counts = index.groupBy("dimensions").agg((F.max("shard") + 1).alias("parts"))
    cogrouped = replicate_and_group(index, block_counts, "block").cogroup(
        replicate_and_group(blocks, shard_counts, "shard")
    )
    candidates_df = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    return top_n_per_group(
        candidates_df, ["query_id"], ["score", "vec_id"], size
    ).select("query_id", "rank", "vec_id", "score")
