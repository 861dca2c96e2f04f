"""Plan sequence packing from a histogram of item lengths.

A configuration is a multiset of lengths that fits in one sequence. The Gilmore-Gomory configuration
LP minimizes the fractional number of sequences needed to cover the demand for every length. It is
solved with multiplicative weights, following Garg, Könemann and Fleischer, and then rounded.
Time and memory depend on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Configuration = tuple[int, ...]

# Prices are initialized to length ** LONG_PIECE_BIAS because long items are the hardest to pack.
LONG_PIECE_BIAS = 1.05
# Approximate number of solver steps. Fewer distinct lengths give a smaller step size.
STEPS = 4096
# (learning rate, tolerance) pairs. A low rate suits lengths that can fill sequences completely, as
# document lengths usually can. A high rate finds the best trade-off when padding is unavoidable.
SCHEDULES = ((0.02, 0.005), (8.0, 0.1))
# Skip the remaining schedules once a plan is within this factor of the lower bound.
OPTIMALITY_TOLERANCE = 1.001
# Limits on the fraction of capacity a configuration may leave unused and still be kept in rounding.
WASTE_LIMITS = (1.0, 0.05, 0.002)


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration, packing exactly ``demand[length]`` of each length.

    The sequence capacity is the last index of ``demand``.
    """
    plans = []
    for learning_rate, tolerance in SCHEDULES:
        solution = solve_lp_relaxation(demand, learning_rate, tolerance)
        plans += [
            _round_solution(solution, demand, max_waste) for max_waste in WASTE_LIMITS
        ]
        if min(map(Counter.total, plans)) <= math.ceil(
            OPTIMALITY_TOLERANCE * lower_bound(demand)
        ):
            break
    return min(plans, key=Counter.total)


def lower_bound(demand: np.ndarray) -> int:
    """Return the Martello-Toth lower bound on the number of sequences.

    For each length k up to half the capacity, items shorter than k are ignored, and items that
    leave less than k free space count as a full sequence.
    """
    capacity = len(demand) - 1
    cum_tokens = np.cumsum(demand * np.arange(len(demand)))
    cum_items = np.cumsum(demand)
    k = np.arange(1, (capacity + 1) // 2 + 1)
    medium_tokens = cum_tokens[capacity - k] - cum_tokens[k - 1]
    return int(
        np.max(cum_items[-1] - cum_items[capacity - k] + -(-medium_tokens // capacity))
    )


def solve_lp_relaxation(
    demand: np.ndarray, learning_rate: float, tolerance: float
) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover the demand.

    Each length has a price, which is multiplied by ``exp(-learning_rate * fraction)`` whenever a
    fraction of its demand is covered, and set to zero once it is fully covered. A knapsack solver
    finds the highest-priced configurations, which prioritizes the least-covered lengths. Each is
    used until its price drops below ``1 - tolerance`` times that iteration's highest price.
    """
    prices = np.where(demand > 0, np.arange(len(demand)) ** LONG_PIECE_BIAS, 0).tolist()
    total = demand.tolist()
    uncovered = demand.astype(float).tolist()
    step = max(np.count_nonzero(demand) / STEPS, 0.01)
    solution: dict[Configuration, float] = defaultdict(float)
    while any(prices):
        for configuration, min_price in _highest_price_configurations(
            np.array(prices), tolerance
        ):
            while sum(prices[length] for length in configuration) >= min_price:
                counts = Counter(configuration).items()
                amount = min(
                    min(uncovered[size], step * total[size]) / n for size, n in counts
                )
                if not amount:
                    break
                solution[configuration] += amount
                for length, n in counts:
                    uncovered[length] -= amount * n
                    prices[length] *= math.exp(
                        -learning_rate * amount * n / total[length]
                    )
                    if uncovered[length] < 1e-9 * total[length]:
                        uncovered[length] = prices[length] = 0
    return solution


def _highest_price_configurations(
    prices: np.ndarray, tolerance: float
) -> Iterator[tuple[Configuration, float]]:
    """Yield configurations priced within ``tolerance`` of the maximum, each with the price cutoff.

    A single knapsack table gives the highest-priced configuration containing each length.
    """
    capacity = len(prices) - 1
    best_price, last_item = _solve_knapsack(prices)
    totals = np.where(prices > 0, prices + best_price[::-1], 0)
    cutoff = (1 - tolerance) * totals.max()
    for first in np.argsort(-totals, kind="stable")[
        : np.count_nonzero(totals >= cutoff)
    ].tolist():
        lengths, space = [first], capacity - first
        while length := last_item[space]:
            lengths.append(length)
            space -= length
        yield tuple(sorted(lengths, reverse=True)), cutoff


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning the best price and last item length per capacity."""
    item_prices = np.where(prices > 0, prices, -np.inf)
    item_prices[0] = 0
    reversed_prices = item_prices[::-1].copy()
    best_price = np.zeros(len(prices))
    last_item = [0] * len(prices)
    for capacity in range(1, len(prices)):
        totals = best_price[: capacity + 1] + reversed_prices[-capacity - 1 :]
        remainder = int(totals.argmax())
        best_price[capacity], last_item[capacity] = (
            totals[remainder],
            capacity - remainder,
        )
    return best_price, last_item


def _round_solution(
    solution: dict[Configuration, float], demand: np.ndarray, max_waste: float
) -> Counter[Configuration]:
    """Round the LP solution to integer counts and pack the remainder with best-fit decreasing."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    plan: Counter[Configuration] = Counter()
    for configuration, amount in sorted(solution.items(), key=lambda entry: -entry[1]):
        if sum(configuration) >= (1 - max_waste) * capacity:
            max_count = min(
                remaining[length] // n for length, n in Counter(configuration).items()
            )
            plan[configuration] = count = min(max_count, round(amount))
            for length in configuration:
                remaining[length] -= count
    return best_fit_decreasing(+plan, remaining)


def best_fit_decreasing(
    plan: Counter[Configuration], demand: list[int]
) -> Counter[Configuration]:
    """Add items to a plan, longest first, placing each where it leaves the least free space.

    Sequences with the same configuration are filled in bulk, so large counts add no runtime.
    """
    capacity = len(demand) - 1
    by_space: list[list[tuple[Configuration, int]]] = [[] for _ in demand]
    for configuration, count in [*plan.items(), ((), sum(demand))]:
        by_space[capacity - sum(configuration)].append((configuration, count))
    for length in range(capacity, 0, -1):
        space, remaining = length, demand[length]
        while remaining:
            while not by_space[space]:
                space += 1
            configuration, count = by_space[space].pop()
            per_seq = min(space // length, remaining)
            filled = min(count, remaining // per_seq)
            by_space[space - per_seq * length].append(
                (configuration + (length,) * per_seq, filled)
            )
            if filled < count:
                by_space[space].append((configuration, count - filled))
            remaining -= filled * per_seq
    result: Counter[Configuration] = Counter()
    for sequences in by_space[:capacity]:
        for configuration, count in sequences:
            result[tuple(sorted(configuration, reverse=True))] += count
    return result
