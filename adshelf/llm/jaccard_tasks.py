"""Per-task logic for the Jaccard join: self-join a region, or assign part of an oversized region to cells."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adshelf.llm.arrays import lengths_to_offsets, texts_of
from adshelf.llm.shingles import JaccardMetric, ShingleSetIndex

EDGE_SCHEMA = "node long, other long, similarity double"
ASSIGNMENT_SCHEMA = "region long, doc_id long, weight long, text string, label long, is_core boolean, cells array<int>"
EDGE_DTYPE = np.dtype(
    [("node", np.int64), ("other", np.int64), ("similarity", np.float64)]
)


@dataclass(frozen=True)
class RegionTasks:
    """Region-level operations on rows whose ``label`` is the ID of a document in the same connected component.

    If ``every_link`` is set, each document keeps its own ID as its label. Otherwise labels are merged as edges are
    found, and only edges between different labels are searched for and emitted.
    """

    metric: JaccardMetric
    every_link: bool

    def join(self, rows: pa.Table) -> pa.Table:
        """Return the similarity edges within ``rows``, from the larger label ``node`` to the smaller ``other``.

        Each document is used as a pivot in turn, unless all later documents are already connected to it or outside its
        window, meaning their distance to its nearest earlier pivot differs from its own by more than the radius.
        """
        _, label_indices, label_counts = np.unique(
            rows["label"].to_numpy(), return_inverse=True, return_counts=True
        )
        rows = rows.take(np.lexsort([label_indices, label_counts[label_indices]]))
        labels = rows["label"].to_numpy().copy()
        index = ShingleSetIndex(texts_of(rows), self.metric)
        edges, distances = [], [np.ones(len(rows))]
        nearest_pivot = np.zeros(len(rows), int)
        min_dists = np.ones(len(rows))
        for pivot in range(len(rows) - 1):
            ref_dists = distances[nearest_pivot[pivot]]
            is_candidate = (
                np.abs(ref_dists - ref_dists[pivot]) <= self.metric.radius
            ) & (labels != labels[pivot])
            is_candidate[:pivot] = False
            if not is_candidate.any():
                continue
            pivot_dists, is_match = index.compare(pivot)
            nearest_pivot[pivot_dists < min_dists], min_dists = len(
                distances
            ), np.minimum(min_dists, pivot_dists)
            distances.append(pivot_dists)
            for neighbour in np.flatnonzero(is_candidate & is_match):
                smaller, larger = sorted(labels[[pivot, neighbour]])
                if smaller < larger:
                    edges.append((larger, smaller, 1 - pivot_dists[neighbour]))
                if not self.every_link:
                    labels[labels == larger] = smaller
        edge_array = np.array(edges, EDGE_DTYPE)
        return pa.table({name: edge_array[name] for name in EDGE_DTYPE.names})

    def assign(self, rows: pa.Table) -> pa.Table:
        """Assign ``cells``, an updated ``label`` and ``is_core`` to the rows in one part of a region.

        ``is_core`` marks rows with the most common pivot label. Everything that must be consistent across the parts of
        a region is derived from the pivots alone.
        """
        pivots, rows = rows.filter(rows["is_pivot"]).sort_by("doc_id"), rows.filter(
            pc.invert(rows["is_pivot"])
        )
        index = ShingleSetIndex(texts_of(pa.concat_tables([pivots, rows])), self.metric)
        split = [len(pivots)]
        distances, matches = map(np.array, zip(*map(index.compare, range(len(pivots)))))
        labels = rows["label"].to_numpy()
        is_core = np.zeros(len(rows), bool)
        if not self.every_link:
            labels, is_core = _merge_labels(
                pivots["label"].to_numpy(), labels, *np.hsplit(matches, split)
            )
        cells = self._cells(*np.hsplit(distances, split))
        passthrough_columns = {
            name: rows[name] for name in ("region", "doc_id", "weight", "text")
        }
        return pa.table(
            {**passthrough_columns, "label": labels, "is_core": is_core, "cells": cells}
        )

    def _cells(self, pivot_dists: np.ndarray, doc_dists: np.ndarray) -> pa.Array:
        """Return each document's Voronoi cell and the earlier cells whose windows contain it."""
        width, centres = 2 * self.metric.radius, []
        # Skip pivots within one window width of a centre, as all their documents would fall in each other's windows.
        for pivot in np.argsort(pivot_dists.sum(axis=1), kind="stable"):
            if (pivot_dists[pivot, centres] > width).all():
                centres.append(pivot)
        distances = doc_dists[centres].T
        in_window = distances - distances.min(axis=1, keepdims=True) <= width
        # When a matching pair spans two cells, only the document in the later cell needs to be replicated.
        in_cell = in_window & (
            np.arange(len(centres)) <= distances.argmin(axis=1)[:, None]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(in_cell.sum(axis=1)),
            in_cell.nonzero()[1].astype(np.int32),
        )


def _merge_labels(
    pivot_labels: np.ndarray,
    labels: np.ndarray,
    pivot_matches: np.ndarray,
    doc_matches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label among connected pivots, then give each document the label of a matching pivot.

    The core label, which is the most common pivot label, takes priority. Returns the labels and the ``is_core`` mask.
    """
    for _ in range(len(pivot_labels)):
        pivot_labels = np.where(pivot_matches, pivot_labels, pivot_labels.max()).min(
            axis=1
        )
    unique_labels, label_counts = np.unique(pivot_labels, return_counts=True)
    core_label = unique_labels[label_counts.argmax()]
    preferred_pivots = (
        doc_matches * (1 + (pivot_labels == core_label))[:, None]
    ).argmax(axis=0)
    labels = np.where(doc_matches.any(axis=0), pivot_labels[preferred_pivots], labels)
    return labels, labels == core_label
