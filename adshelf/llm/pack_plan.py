"""Histogram-based planning for packing pieces of known lengths into windows (Krell et al., 2021).

1. Round lengths up into bins, and enumerate every combination of up to three bins that fills a window.
2. Use non-negative least squares (NNLS) to find the repeat counts of the combinations that best fit the histogram.
3. Round the repeat counts and cap them by the available pieces.
4. Pack the remaining pieces greedily, longest first.

The plan's size and cost depend on the window, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

NUM_BINS = 256
MAX_PACKING_DEPTH = 3
GRADIENT_TOLERANCE = 1e-10


class PackingPattern(NamedTuple):
    """A window layout used ``repeats`` times. ``pieces`` maps each piece length to its count per window."""

    pieces: Counter
    repeats: int


class Slot(NamedTuple):
    """The placement of the pieces of one ``length`` with ranks in ``[first_rank, end_rank)``.

    In the concatenation of all windows, they form runs of ``per_run`` that start every ``stride`` tokens from ``origin``.
    """

    length: int
    first_rank: int
    end_rank: int
    origin: int
    per_run: int
    stride: int


def enumerate_bin_combinations(
    capacity: int, depth: int = MAX_PACKING_DEPTH
) -> np.ndarray:
    """Return all sorted combinations of ``depth`` bins that sum to ``capacity``, one per row. Bin 0 means no piece."""
    prefixes = combinations_with_replacement(range(capacity // 2 + 1), depth - 1)
    return np.array(
        [
            (*prefix, capacity - sum(prefix))
            for prefix in prefixes
            if capacity - sum(prefix) >= max(prefix, default=0)
        ]
    )


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find the non-negative repeat counts that best fit ``histogram``, using the Lawson-Hanson active set method.

    The solution uses at most as many combinations as there are bins, so the rounding error is small.
    """
    packing_matrix = np.zeros((len(combinations), len(histogram)))
    np.add.at(packing_matrix, (np.arange(len(combinations))[:, None], combinations), 1)
    packing_matrix[:, 0] = 0
    scale = max(histogram.max(), 1)
    target = histogram / scale
    active = np.empty(0, int)
    repeats = np.empty(0)
    for _ in range(3 * len(combinations)):
        gradient = (target - repeats @ packing_matrix[active])[combinations].sum(axis=1)
        gradient[active] = 0
        if gradient.max() <= GRADIENT_TOLERANCE:
            break
        active = np.append(active, gradient.argmax())
        repeats = np.append(repeats, 0)
        while True:
            basis = packing_matrix[active]
            solution = np.linalg.solve(basis @ basis.T, basis @ target)
            is_negative = solution < 0
            if not is_negative.any():
                break
            step_sizes = np.where(
                is_negative,
                repeats / np.where(is_negative, repeats - solution, 1),
                np.inf,
            )
            repeats += step_sizes.min() * (solution - repeats)
            active = np.delete(active, step_sizes.argmin())
            repeats = np.delete(repeats, step_sizes.argmin())
        repeats = solution
    return np.bincount(active, repeats * scale, len(combinations))


def _allocate_pieces(
    available: Counter, pieces: Counter, max_repeats: float = float("inf")
) -> PackingPattern:
    """Allocate as many windows of ``pieces`` as possible, up to ``max_repeats``, and subtract them from ``available``."""
    repeats = min(
        max_repeats, *(available[length] // count for length, count in pieces.items())
    )
    available.subtract({length: count * repeats for length, count in pieces.items()})
    return PackingPattern(pieces, repeats)


def _plan_nnls_patterns(available: Counter, window: int) -> Iterator[PackingPattern]:
    bin_width = -(-window // NUM_BINS)
    capacity = window // bin_width
    bins = [
        range(0),
        *(
            range(bin_idx * bin_width, (bin_idx - 1) * bin_width, -1)
            for bin_idx in range(1, capacity + 1)
        ),
    ]
    combinations = enumerate_bin_combinations(capacity)
    histogram = np.array(
        [sum(available[length] for length in lengths) for lengths in bins]
    )
    for combination, remaining_repeats in zip(
        combinations.tolist(),
        map(round, solve_repeat_counts(combinations, histogram).tolist()),
    ):
        while remaining_repeats:
            pieces = Counter()
            for bin_idx in filter(None, combination):
                pieces[
                    next(
                        (
                            length
                            for length in bins[bin_idx]
                            if available[length] > pieces[length]
                        ),
                        None,
                    )
                ] += 1
            if None in pieces:
                break
            pattern = _allocate_pieces(available, pieces, remaining_repeats)
            remaining_repeats -= pattern.repeats
            yield pattern


def _plan_greedy_patterns(available: Counter, window: int) -> Iterator[PackingPattern]:
    lengths = sorted(+available)
    while lengths:
        pieces = Counter()
        free_space = window
        idx = len(lengths)
        while idx := bisect_right(lengths, free_space, hi=idx):
            idx -= 1
            length = lengths[idx]
            pieces[length] = min(available[length], free_space // length)
            free_space -= pieces[length] * length
        yield _allocate_pieces(available, pieces)
        for length in pieces:
            if not available[length]:
                lengths.remove(length)


def plan_packing_patterns(
    histogram: Mapping[int, int], window: int
) -> list[PackingPattern]:
    """Return packing patterns that together use exactly the pieces in ``histogram``, a mapping of length to count."""
    available = Counter(histogram)
    return [
        *_plan_nnls_patterns(available, window),
        *_plan_greedy_patterns(available, window),
    ]


def plan_slots(
    histogram: Mapping[int, int], window: int, max_padding: int
) -> list[Slot]:
    """Assign every piece a slot. Pieces of patterns with over ``max_padding`` pad tokens are concatenated at the end."""
    slots = []
    next_rank = Counter()
    leftover = Counter()
    origin = 0

    def add_slot(
        length: int, count: int, start: int, per_run: int, stride: int
    ) -> None:
        slots.append(
            Slot(
                length,
                next_rank[length],
                next_rank[length] + count,
                start,
                per_run,
                stride,
            )
        )
        next_rank[length] += count

    for pieces, repeats in plan_packing_patterns(histogram, window):
        if window - sum(pieces.elements()) > max_padding:
            leftover.update(
                {length: count * repeats for length, count in pieces.items()}
            )
            continue
        offset = 0
        for length, count in pieces.items():
            add_slot(length, count * repeats, origin + offset, count, window)
            offset += count * length
        origin += repeats * window
    for length, count in sorted(leftover.items(), reverse=True):
        add_slot(length, count, origin, 1, length)
        origin += count * length
    return slots
