"""Compute a bin-packing plan for sequences from a histogram of piece lengths.

A *configuration* is a multiset of lengths that fits into one sequence. The configuration linear
program (Gilmore and Gomory, 1961) minimizes the fractional number of sequences whose
configurations cover the demand for every length.

It is solved by multiplicative weights. Each length has a weight, which increases while its supply
is below demand and decreases while it is above, and a configuration is used in proportion to the
product of its pieces' weights. The scaled logarithm of a weight is the length's dual price.
Solving a knapsack problem over those prices yields new configurations (column generation) and a
lower bound. Runtime depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np

Configuration = tuple[int, ...]

PRICING_STEPS = 40
UPDATES_PER_PRICING = 60
# The ratio of log weight to price. Higher values suppress inefficient configurations.
SHARPNESS = (20.0, 2000.0)
# Log-weight penalty per piece during pricing. Without it, the knapsack would amplify a slight
# error in the price of a very short length into a configuration with hundreds of such pieces.
PIECE_PENALTY = 5.0


@dataclass(frozen=True)
class PackingPlan:
    """Sequence counts per configuration, covering exactly the pieces in the histogram."""

    sequences: dict[Configuration, int]
    lower_bound: int

    @property
    def n_sequences(self) -> int:
        return sum(self.sequences.values())


def plan_packing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Solve the LP relaxation, then round down or to nearest, whichever uses fewer sequences."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}")
    if not histogram:
        return PackingPlan({}, 0)
    usage, lower_bound = solve_relaxation(histogram, capacity)
    solutions = [
        _round_solution(usage, histogram, capacity, round_func)
        for round_func in (math.floor, round)
    ]
    return PackingPlan(
        dict(min(solutions, key=Counter.total)), math.ceil(lower_bound * (1 - 1e-12))
    )


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> tuple[dict[Configuration, float], float]:
    """Return fractional sequence counts per configuration and a lower bound for any packing."""
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths], float)
    # Slightly convex prices bias the initial configurations towards pairs over many short pieces.
    prices = (lengths / capacity) ** 1.05
    pool: list[Configuration] = [(length,) for length in lengths.tolist()]

    for sharpness in np.geomspace(*SHARPNESS, PRICING_STEPS):
        candidates, _ = _best_configurations(
            lengths, prices - PIECE_PENALTY / sharpness, capacity
        )
        pool = list(dict.fromkeys(pool + candidates))
        prices, usage = _update_weights(pool, lengths, demand, prices, sharpness)
        in_use = (usage > 1e-4 * demand.min()) | (np.arange(len(pool)) < len(lengths))
        pool = list(compress(pool, in_use))
        usage = usage[in_use]

    # Any prices give a lower bound once scaled to be dual feasible (no configuration exceeds 1).
    _, max_value = _best_configurations(lengths, prices, capacity)
    lower_bound = max(
        demand @ lengths / capacity, demand @ prices / max(max_value, 1e-9)
    )
    return dict(zip(pool, usage.tolist())), float(lower_bound)


def _best_configurations(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[list[Configuration], float]:
    """Return the highest-value configuration containing each length, and the maximum value."""
    best_value = np.zeros(capacity + 1)
    best_pieces: list[Configuration] = [()] * (capacity + 1)
    n_feasible = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for free_space in range(lengths[0], capacity + 1):
        values = (
            prices[: n_feasible[free_space]]
            + best_value[free_space - lengths[: n_feasible[free_space]]]
        )
        best_idx = values.argmax()
        length = int(lengths[best_idx])
        best_value[free_space], best_pieces[free_space] = values[best_idx], (
            length,
            *best_pieces[free_space - length],
        )
    candidates = [
        _to_configuration((length, *best_pieces[capacity - length]))
        for length in lengths.tolist()
    ]
    return candidates, float(best_value[capacity])


def _update_weights(
    pool: list[Configuration],
    lengths: np.ndarray,
    demand: np.ndarray,
    prices: np.ndarray,
    sharpness: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Update the weights so the pool approximately meets demand; return prices and usage."""
    sizes = np.array([len(configuration) for configuration in pool])
    config_indices = np.repeat(np.arange(len(pool)), sizes)
    length_indices = np.searchsorted(
        lengths, np.fromiter(chain.from_iterable(pool), int)
    )
    config_size_per_piece = sizes[config_indices]
    log_weights = prices * sharpness
    for _ in range(UPDATES_PER_PRICING):
        usage = np.exp(
            np.clip(
                np.bincount(config_indices, log_weights[length_indices]) - sharpness,
                -300,
                300,
            )
        )
        piece_usage = usage[config_indices]
        supply = np.bincount(length_indices, piece_usage)
        # All weights in a configuration update at once, so damp the step by configuration size.
        step = supply / np.bincount(length_indices, piece_usage * config_size_per_piece)
        log_weights = np.maximum(log_weights + step * np.log(demand / supply), 0)
    return log_weights / sharpness, usage


def _round_solution(
    usage: Mapping[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    round_func: Callable[[float], int],
) -> Counter[Configuration]:
    """Round the sequence counts, capped by the available pieces, and pack the rest by best fit."""
    remaining = Counter(histogram)
    sequences = Counter()
    for configuration in sorted(usage, key=usage.get, reverse=True):
        required = Counter(configuration)
        max_sequences = min(
            remaining[length] // copies for length, copies in required.items()
        )
        if n_sequences := min(round_func(usage[configuration]), max_sequences):
            sequences[configuration] = n_sequences
            remaining.subtract(
                {length: copies * n_sequences for length, copies in required.items()}
            )
    return best_fit(+remaining, capacity, sequences)


def best_fit(
    histogram: Mapping[int, int],
    capacity: int,
    initial_sequences: Mapping[Configuration, int],
) -> Counter[Configuration]:
    """Pack pieces by best-fit decreasing: longest first, each into the fullest sequence it fits.

    Identical sequences are filled in bulk, so the counts can be arbitrarily large.
    """
    groups = sorted(
        (capacity - sum(pieces), pieces, count)
        for pieces, count in initial_sequences.items()
    )
    groups.append((capacity, (), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pieces, count = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            insort(
                groups,
                (free_space - copies * length, pieces + (length,) * copies, n_filled),
            )
            if n_filled < count:
                insort(groups, (free_space, pieces, count - n_filled))
            remaining -= copies * n_filled
    sequences = Counter()
    for _, pieces, count in groups:
        if pieces:
            sequences[_to_configuration(pieces)] += count
    return sequences


def _to_configuration(pieces: Configuration) -> Configuration:
    return tuple(sorted(pieces, reverse=True))
