"""A hierarchical navigable small-world (HNSW) graph over one shard's vectors (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so each layer is a prefix of the nodes, stored as an adjacency array
with one row per node; node 0 is the entry point. Searches are batched and vectorised for both insertion and querying.
All distances are squared Euclidean distances.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from adshelf.llm.arrays import find_run_starts

NO_NODE = -1
SEARCH_BATCH_SIZE = 128
EXPANSIONS_PER_STEP = 4
# Chunk size that keeps temporary arrays in the CPU cache, regardless of the vector dimension.
VALUES_PER_CHUNK = 2**16
# For magnitudes between this value and its reciprocal, squares and their sums stay well within float32 range.
FLOAT32_SAFE_RANGE = 2.0**40


def downcast_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast ``vectors`` to float32 if lossless and their distances stay in range; otherwise return them unchanged."""
    magnitudes = np.abs(vectors).max(axis=1)
    if (
        (magnitudes > FLOAT32_SAFE_RANGE) | (magnitudes < 1 / FLOAT32_SAFE_RANGE)
    ).any():
        return vectors
    vectors_f32 = vectors.astype(np.float32)
    return vectors_f32 if (vectors_f32 == vectors).all() else vectors


def _iter_chunk_slices(num_rows: int, values_per_row: int) -> Iterator[slice]:
    step = max(VALUES_PER_CHUNK // values_per_row, 1)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _select_nearest(
    nodes: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(distances, order, 1)


@dataclass(frozen=True, eq=False)
class Graph:
    """An HNSW graph: ``vectors`` indexed by node, and ``layers`` of adjacency arrays, bottom first, padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph with up to ``degree`` edges per node, or twice that in the bottom layer.

        ``vectors`` should be in random order. Each layer holds ``1 / degree`` of the nodes in the layer below.
        """
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(math.ceil(sizes[-1] / degree))
        widths = [2 * degree] + [degree] * (len(sizes) - 1)
        graph = cls(
            downcast_vectors(vectors),
            [np.full(shape, NO_NODE, np.int32) for shape in zip(sizes, widths)],
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            level = sum(size > num_inserted for size in sizes) - 1
            end = min(
                num_inserted + min(SEARCH_BATCH_SIZE, 1 + num_inserted // 4),
                sizes[level],
            )
            graph._insert(np.arange(num_inserted, end), level, degree, beam)
            num_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, nearest first, padded with -1."""
        results = []
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            points = downcast_vectors(queries[start : start + SEARCH_BATCH_SIZE])
            nodes = np.zeros((len(points), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes, _ = self._search_layer(
                    points, nodes, level, 1 if level else beam
                )
            results.append(nodes)
        return np.concatenate(results)

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        points = self.vectors[new_nodes]
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        peers = np.where(new_nodes == new_nodes[:, None], NO_NODE, new_nodes)
        peers, peer_distances = _select_nearest(
            peers, self._distances(points, peers), degree
        )
        for level in reversed(range(len(self.layers))):
            nodes, distances = self._search_layer(
                points, nodes, level, 1 if level > top_level else beam
            )
            if level <= top_level:
                candidates = _select_nearest(
                    np.hstack([nodes, peers]),
                    np.hstack([distances, peer_distances]),
                    beam,
                )
                neighbours = self._diverse(*candidates, degree)
                self.layers[level][new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(
                    self.layers[level],
                    np.repeat(new_nodes, neighbours.shape[1]),
                    neighbours.ravel(),
                )

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the distance from each point to the nodes in its row, using infinity for padding."""
        distances = np.full(nodes.size, np.inf)
        valid_indices = np.flatnonzero(nodes != NO_NODE)
        targets = nodes.take(valid_indices)
        sources = valid_indices // nodes.shape[1]
        for chunk in _iter_chunk_slices(len(valid_indices), points.shape[1]):
            deltas = self.vectors.take(targets[chunk], axis=0) - points.take(
                sources[chunk], axis=0
            )
            distances[valid_indices[chunk]] = np.einsum("ij,ij->i", deltas, deltas)
        return distances.reshape(nodes.shape)

    def _search_layer(
        self, points: np.ndarray, entry_nodes: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, keeping the ``beam`` nearest visited nodes until all of them have been expanded.

        Each candidate is packed into one integer: the high bits of its distance, its node id plus one, and a low bit
        set until it is expanded. Non-negative doubles sort by their bit patterns, so an integer sort ranks candidates.
        """
        layer = self.layers[level]
        rows = np.arange(len(points))[:, None]
        low_mask = (2 << len(layer).bit_length()) - 1
        visited = np.zeros(len(points) * (len(layer) + 1), bool)
        visited_offsets = rows * (len(layer) + 1) + 1

        def pack_candidates(nodes: np.ndarray) -> np.ndarray:
            return (
                self._distances(points, nodes).view(np.int64) & ~low_mask
                | (nodes + 1) << 1
                | (nodes != NO_NODE)
            )

        def unpack_nodes(candidates: np.ndarray) -> np.ndarray:
            return ((candidates & low_mask) >> 1) - 1

        visited[visited_offsets + entry_nodes] = True
        best = pack_candidates(
            np.pad(
                entry_nodes,
                ((0, 0), (0, beam - entry_nodes.shape[1])),
                constant_values=NO_NODE,
            )
        )
        while not (expanded := best & 1 == 0).all():
            positions = np.argsort(expanded, axis=1, kind="stable")[
                :, :EXPANSIONS_PER_STEP
            ]
            unvisited = []
            for nodes, is_expanded in zip(
                unpack_nodes(best[rows, positions]).T, expanded[rows, positions].T
            ):
                neighbours = layer.take(nodes, axis=0)
                neighbours[is_expanded] = NO_NODE
                visited_indices = visited_offsets + neighbours
                unvisited.append(
                    np.where(visited.take(visited_indices), NO_NODE, neighbours)
                )
                visited[visited_indices] = True
            best[rows, positions] &= ~1
            best = np.sort(
                np.hstack([best, pack_candidates(np.hstack(unvisited))]), axis=1
            )[:, :beam]
        return unpack_nodes(best), (best & ~low_mask).view(np.float64)

    def _diverse(
        self, candidates: np.ndarray, distances: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` sorted candidates per row, preferring those closer to the node than to any already selected.

        This heuristic preserves edges between clusters, which selecting only the nearest candidates would drop.
        """
        width = candidates.shape[1]
        is_diverse = np.empty((width, width, len(candidates)), bool)
        for chunk in _iter_chunk_slices(len(candidates), width * self.vectors.shape[1]):
            # Centre on the nearest candidate to preserve precision in tight clusters far from the origin.
            points = (
                self.vectors.take(candidates[chunk], axis=0)
                - self.vectors[candidates[chunk, :1]]
            )
            dot_products = points @ np.ascontiguousarray(points.transpose(0, 2, 1))
            squared_norms = np.einsum("ijj->ij", dot_products)
            pairwise = (
                squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products
            )
            is_diverse[:, :, chunk] = (
                pairwise >= distances[chunk, :, None].astype(pairwise.dtype)
            ).transpose(1, 2, 0)
        selected = np.ascontiguousarray(candidates.T != NO_NODE)
        for rank in range(1, width):
            selected[rank] &= (is_diverse[rank, :rank] | ~selected[:rank]).all(axis=0)
        return np.take_along_axis(
            candidates, np.argsort(~selected.T, axis=1, kind="stable")[:, :k], 1
        )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add a reverse edge from each target to its source, pruning neighbour lists that exceed the maximum degree."""
        missing = np.flatnonzero(
            (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        if not len(missing):
            return
        missing = missing[np.argsort(targets[missing], kind="stable")]
        sources = sources[missing]
        targets = targets[missing]
        width = layer.shape[1]
        run_starts = find_run_starts(targets)
        unique_targets = targets[run_starts]
        counts = np.diff(run_starts, append=len(targets))
        neighbours = np.pad(
            layer[unique_targets], ((0, 0), (0, counts.max())), constant_values=NO_NODE
        )
        positions = np.repeat(
            (neighbours != NO_NODE).sum(axis=1) - run_starts, counts
        ) + np.arange(len(targets))
        neighbours[np.repeat(np.arange(len(unique_targets)), counts), positions] = (
            sources
        )
        overflow = neighbours[:, width] != NO_NODE
        distances = self._distances(
            self.vectors[unique_targets[overflow]], neighbours[overflow]
        )
        neighbours[overflow, :width] = self._diverse(
            *_select_nearest(neighbours[overflow], distances, 2 * width), width
        )
        layer[unique_targets] = neighbours[:, :width]
