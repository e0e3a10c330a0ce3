"""Plan sequence packing from a histogram of chunk lengths (Krell, Kosec, Perez and Fitzgibbon, 2021).

The cost depends only on the window size, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from math import ceil

import numpy as np

PackingPlan = Counter[tuple[int, ...]]

# Lengths are rounded up into at most this many bins, so that all combinations of three can be enumerated.
LENGTH_CLASSES = 512


def plan_sequences(histogram: Mapping[int, int], window: int) -> PackingPlan:
    """Return the number of sequences to build per combination of lengths, using every chunk exactly once.

    Non-negative least squares finds how often each combination of up to three lengths that fills the window must be
    repeated to reproduce the histogram. The repeat counts are rounded, and the remaining chunks are packed greedily.
    """
    remaining = Counter(histogram)
    plan: PackingPlan = Counter({(window,): remaining.pop(window, 0)})
    bin_width = ceil(window / LENGTH_CLASSES)
    n_bins = window // bin_width
    bins: dict[int, list[int]] = defaultdict(list)
    for length in sorted(remaining, reverse=True):
        bins[ceil(length / bin_width)].append(length)
    demand = np.array(
        [sum(remaining[length] for length in bins[size]) for size in range(n_bins + 1)],
        float,
    )

    combinations = enumerate_combinations(n_bins)
    combinations = combinations[
        ((demand[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    # Weight residuals by length, since long leftover chunks are harder to pack than short ones.
    weights = np.linspace(0, 1, n_bins + 1)
    repeats = np.rint(solve_repeat_counts(combinations, demand, weights)).astype(
        np.int64
    )
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        plan += _fill_sequences(
            [bins[size] for size in combinations[idx] if size],
            int(repeats[idx]),
            remaining,
        )
    return plan + _pack_best_fit(+remaining, window)


def enumerate_combinations(total: int) -> np.ndarray:
    """Return all integer partitions of ``total`` into at most three parts, each sorted descending and zero-padded."""
    middle, smallest = np.mgrid[: total // 2 + 1, : total // 3 + 1].reshape(2, -1)
    largest = total - middle - smallest
    return np.column_stack([largest, middle, smallest])[
        (smallest <= middle) & (middle <= largest)
    ]


def solve_repeat_counts(
    combinations: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimize the weighted squared error against ``demand``.

    The active-set method of Lawson and Hanson (1974) selects at most as many combinations as there are sizes, so the
    rounding error is small. Their inverse Gram matrix is updated incrementally rather than recomputed at each step.
    """
    n_sizes = len(demand)
    slots = combinations.T.copy()
    gram_inv = np.zeros((n_sizes, n_sizes))
    selected = np.empty(0, np.intp)
    coefs = np.empty(0)

    def compute_supply(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return np.bincount(
            combinations[indices].ravel(), repeats.repeat(3), n_sizes
        ) * (np.arange(n_sizes) > 0)

    for _ in range(3 * n_sizes * bool(len(combinations))):
        neg_gradient = (
            (weights * (demand - compute_supply(selected, coefs)))
            .take(slots)
            .sum(axis=0)
        )
        best = neg_gradient.argmax()
        n_selected = len(selected)
        column = compute_supply(np.array([best]), np.ones(1))
        inner_products = (weights * column)[combinations[selected]].sum(axis=1)
        direction = np.append(-gram_inv[:n_selected, :n_selected] @ inner_products, 1)
        schur_complement = (weights * column) @ column + inner_products @ direction[:-1]
        if neg_gradient[best] <= 1e-7 * demand.max() or schur_complement <= 1e-9:
            break
        gram_inv[n_selected, :] = gram_inv[:, n_selected] = 0
        gram_inv[: n_selected + 1, : n_selected + 1] += np.outer(
            direction, direction / schur_complement
        )
        selected = np.append(selected, best)
        coefs = np.append(coefs, 0)
        target = coefs + direction * neg_gradient[best] / schur_complement

        while (target < 0).any():
            step_limits = np.divide(
                coefs,
                coefs - target,
                out=np.full(len(selected), np.inf),
                where=target < 0,
            )
            pivot = step_limits.argmin()
            last = len(selected) - 1
            coefs += step_limits[pivot] * (target - coefs)
            pivot_column = gram_inv[: last + 1, pivot].copy()
            target -= pivot_column * target[pivot] / pivot_column[pivot]
            gram_inv[: last + 1, : last + 1] -= np.outer(
                pivot_column, pivot_column / pivot_column[pivot]
            )
            gram_inv[pivot, :] = gram_inv[last, :]
            gram_inv[:, pivot] = gram_inv[:, last]
            selected[pivot], coefs[pivot], target[pivot] = (
                selected[last],
                coefs[last],
                target[last],
            )
            selected = selected[:last]
            coefs = coefs[:last]
            target = target[:last]
        coefs = target

    return np.bincount(selected, coefs, len(combinations))


def _fill_sequences(
    slots: list[list[int]], repeats: int, remaining: Counter[int]
) -> PackingPlan:
    """Fill up to ``repeats`` sequences using each slot's first available length. Updates ``remaining`` in place."""
    plan: PackingPlan = Counter()
    while repeats:
        lengths: Counter[int] = Counter()
        for slot in slots:
            available = [
                length for length in slot if remaining[length] > lengths[length]
            ]
            if not available:
                return plan
            lengths[available[0]] += 1
        count = min(
            repeats,
            *(remaining[length] // needed for length, needed in lengths.items()),
        )
        remaining.subtract(
            {length: needed * count for length, needed in lengths.items()}
        )
        plan[tuple(lengths.elements())] += count
        repeats -= count
    return plan


def _pack_best_fit(remaining: Counter[int], window: int) -> PackingPlan:
    """Pack chunks with best-fit decreasing bin packing, filling identical sequences as a batch."""
    by_capacity: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, n_chunks in sorted(remaining.items(), reverse=True):
        while n_chunks:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity.get(capacity)
                ),
                window,
            )
            lengths, sequences = (
                by_capacity[capacity].pop() if capacity < window else ((), n_chunks)
            )
            per_sequence = min(capacity // length, n_chunks)
            n_filled = min(sequences, n_chunks // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                (lengths + (length,) * per_sequence, n_filled)
            )
            if lengths and n_filled < sequences:
                by_capacity[capacity].append((lengths, sequences - n_filled))
            n_chunks -= per_sequence * n_filled
    plan: PackingPlan = Counter()
    for sequences in by_capacity.values():
        for lengths, count in sequences:
            plan[lengths] += count
    return plan
