"""Bin packing of context windows from a size histogram, so planning cost is independent of corpus size."""

from collections import Counter
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackingStrategy:
    """A window layout with `sizes[s]` pieces of size s, used for `repeats` windows."""

    sizes: Counter
    repeats: int


def plan_windows(histogram: np.ndarray, depth: int) -> list[PackingStrategy]:
    """Return packing strategies that use each of the `histogram[s]` pieces of size s exactly once.

    The last histogram index is the window capacity. Least squares determines the repeat count of each exact
    packing of at most `depth` pieces. The counts are rounded and capped by the available pieces, and the remainder
    is packed greedily.
    """
    remaining = histogram.astype(np.int64)
    packings = enumerate_exact_packings(len(remaining) - 1, depth)
    repeats = fit_repeats(packings, remaining)
    strategies = []

    def add_strategy(sizes: Counter, max_repeats: int) -> None:
        feasible_repeats = int(
            min(
                max_repeats,
                *(remaining[size] // count for size, count in sizes.items()),
            )
        )
        for size, count in sizes.items():
            remaining[size] -= count * feasible_repeats
        if feasible_repeats:
            strategies.append(PackingStrategy(sizes, feasible_repeats))

    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        add_strategy(
            Counter(filter(None, packings[index].tolist())), round(repeats[index])
        )
    while remaining.any():
        add_strategy(_pack_largest_first(remaining), remaining.max())
    return strategies


def enumerate_exact_packings(capacity: int, depth: int) -> np.ndarray:
    """Return all integer partitions of `capacity` into at most `depth` parts, as descending zero-padded rows."""
    packings = np.empty((1, 0), np.int64)
    for slots in range(depth, 0, -1):
        free_space = capacity - packings.sum(axis=1)
        min_size = -(-free_space // slots)
        max_size = np.minimum(free_space, packings.min(axis=1, initial=capacity))
        num_choices = max_size - min_size + 1
        offsets = np.arange(num_choices.sum()) - np.repeat(
            np.cumsum(num_choices) - num_choices, num_choices
        )
        packings = np.column_stack(
            [
                np.repeat(packings, num_choices, axis=0),
                np.repeat(max_size, num_choices) - offsets,
            ]
        )
    return packings


def fit_repeats(packings: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each packing to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects no more packings than there are sizes, which keeps the
    repeat counts large enough to round.
    """
    scale = max(1, histogram.max())
    target = histogram[1:] / scale
    selected = np.empty(0, int)
    repeats = np.empty(0)
    basis = np.empty((len(target), 0))
    error = np.inf
    while True:
        residual = np.append(0, target - basis @ repeats)
        gains = sum(residual[sizes] for sizes in packings.T)
        best = gains.argmax()
        prev_error = error
        error = residual @ residual
        if gains[best] <= _TOLERANCE or error >= prev_error:
            return np.bincount(selected, repeats * scale, len(packings))
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        basis = np.column_stack(
            [basis, np.bincount(packings[best], minlength=len(histogram))[1:]]
        )
        while (
            (unconstrained := np.linalg.solve(basis.T @ basis, basis.T @ target)) < 0
        ).any():
            negative = np.flatnonzero(unconstrained < 0)
            steps = repeats[negative] / (repeats[negative] - unconstrained[negative])
            keep_mask = np.arange(len(selected)) != negative[steps.argmin()]
            selected = selected[keep_mask]
            repeats = (repeats + steps.min() * (unconstrained - repeats))[keep_mask]
            basis = basis[:, keep_mask]
        repeats = unconstrained


def _pack_largest_first(remaining: np.ndarray) -> Counter:
    """Greedily fill one window with the largest remaining pieces that fit."""
    sizes, free_space = Counter(), len(remaining) - 1
    for size in np.flatnonzero(remaining)[::-1].tolist():
        if size <= free_space:
            sizes[size] = int(min(remaining[size], free_space // size))
            free_space -= size * sizes[size]
    return sizes
