"""Plan how to pack pieces into windows, using only the histogram of their lengths.

This follows the least-squares histogram packing of Krell et al. (2021). Its cost depends on the
window size and is independent of the number of pieces.
"""

import math
from bisect import bisect_right
import warnings
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 512
STEPS_PER_CLASS = 10


class Layout(NamedTuple):
    """A packing pattern: piece counts by length for one window, and how many windows use it."""

    pieces: Counter
    repeats: int


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Return layouts that use every piece exactly once. No length may exceed `window`.

    Lengths are rounded up to length classes. Repeat counts for all combinations of up to three
    classes that fill a window are fitted to the histogram and rounded. Any remaining pieces are
    packed greedily.
    """
    class_width = math.ceil(window / LENGTH_CLASSES)
    demand = np.zeros(math.ceil(window / class_width) + 1)
    for length, count in histogram.items():
        demand[math.ceil(length / class_width)] += count
    combinations = full_combinations(np.flatnonzero(demand), window // class_width)
    repeats = fit_repeats(combinations, demand)
    remaining, layouts = +Counter(histogram), []
    for idx in sorted(np.flatnonzero(repeats > 0.5), key=lambda i: -repeats[i]):
        ranges = [
            range(c * class_width, (c - 1) * class_width, -1)
            for c in combinations[idx]
            if c
        ]
        layouts += _fill_from_length_ranges(ranges, round(repeats[idx]), remaining)
    return layouts + list(_pack_greedily(remaining, window))


def full_combinations(classes: np.ndarray, capacity: int) -> np.ndarray:
    """Return all sorted triples of `classes` that sum to `capacity`; 0 marks an unused slot."""
    candidates = np.append(0, classes)
    first, second = (grid.ravel() for grid in np.meshgrid(candidates, candidates))
    third = capacity - first - second
    is_valid = (first <= second) & (second <= third) & np.isin(third, classes)
    return np.stack([first, second, third], axis=1)[is_valid]


def fit_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit repeat counts by non-negative least squares, using the Lawson-Hanson active-set method.

    The solution uses at most as many combinations as there are classes, so rounding the repeat
    counts leaves few pieces unassigned.
    """
    selected = np.zeros(0, int)
    repeats = np.zeros(0)
    gram_inverse = np.zeros((0, 0))
    rhs = demand[combinations].sum(axis=1)
    for _ in range(STEPS_PER_CLASS * len(demand)):
        supply = np.bincount(
            combinations[selected].ravel(), np.repeat(repeats, 3), len(demand)
        )
        neg_gradient = np.append(0, (demand - supply)[1:])[combinations].sum(axis=1)
        if neg_gradient.max(initial=0) <= 1e-7 * demand.max():
            break
        selected = np.append(selected, neg_gradient.argmax())
        repeats = np.append(repeats, 0)
        gram_inverse = _extend_gram_inverse(
            gram_inverse, combinations[selected], len(demand)
        )
        while (solution := (gram_inverse * rhs[selected]).sum(axis=1)).min() < 0:
            step_sizes = np.full(len(selected), np.inf)
            np.divide(repeats, repeats - solution, out=step_sizes, where=solution < 0)
            drop_idx = step_sizes.argmin()
            repeats = np.delete(
                repeats + step_sizes[drop_idx] * (solution - repeats), drop_idx
            )
            selected = np.delete(selected, drop_idx)
            gram_inverse = _shrink_gram_inverse(gram_inverse, drop_idx)
        repeats = solution
    else:
        warnings.warn(
            "the fit has not converged, so more pieces are packed greedily",
            stacklevel=2,
        )
    return np.bincount(selected, repeats, len(combinations))


def _extend_gram_inverse(
    inverse: np.ndarray, selected: np.ndarray, num_classes: int
) -> np.ndarray:
    """Update the inverse Gram matrix to include the last combination in `selected`."""
    column = np.bincount(selected[-1], selected[-1] > 0, num_classes)
    products = column[selected].sum(axis=1)
    direction = np.append(-(inverse * products[:-1]).sum(axis=1), 1)
    return np.pad(inverse, (0, 1)) + np.outer(
        direction, direction / (direction * products).sum()
    )


def _shrink_gram_inverse(inverse: np.ndarray, drop_idx: int) -> np.ndarray:
    reduced = inverse - np.outer(
        inverse[drop_idx], inverse[drop_idx] / inverse[drop_idx, drop_idx]
    )
    return np.delete(np.delete(reduced, drop_idx, axis=0), drop_idx, axis=1)


def _fill_from_length_ranges(
    ranges: list[range], max_windows: int, remaining: Counter
) -> Iterator[Layout]:
    """Fill up to `max_windows` windows with one remaining piece from each length range."""
    while max_windows:
        available, pieces = {
            n: remaining[n] for lengths in ranges for n in lengths
        }, Counter()
        for lengths in ranges:
            length = next((n for n in lengths if available[n] > pieces[n]), None)
            if length is None:
                return
            pieces[length] += 1
        layout = _allocate_layout(pieces, remaining, max_windows)
        max_windows -= layout.repeats
        yield layout


def _pack_greedily(remaining: Counter, window: int) -> Iterator[Layout]:
    """Fill windows with the longest pieces that fit, repeating each layout while enough remain."""
    while lengths := sorted(remaining):
        pieces = Counter()
        free_space = window
        end = len(lengths)
        while (end := bisect_right(lengths, free_space, hi=end) - 1) >= 0:
            length = lengths[end]
            pieces[length] = min(remaining[length], free_space // length)
            free_space -= length * pieces[length]
        yield _allocate_layout(pieces, remaining, math.inf)


def _allocate_layout(pieces: Counter, remaining: Counter, max_windows: float) -> Layout:
    repeats = min(
        max_windows, *(remaining[length] // copies for length, copies in pieces.items())
    )
    for length, copies in pieces.items():
        remaining[length] -= copies * repeats
        if not remaining[length]:
            del remaining[length]
    return Layout(pieces, repeats)
