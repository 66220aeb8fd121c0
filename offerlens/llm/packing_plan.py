"""Plan the bin packing of pieces into sequences, using only the histogram of piece lengths.

A configuration is a multiset of lengths that fits into one sequence. The configuration linear program minimises the
fractional number of sequences needed to cover the demand for every length. It is solved by multiplicative weights
(Plotkin, Shmoys and Tardos 1995; Young 2001), with a knapsack subproblem that finds the highest-value configuration at
the current prices (Gilmore and Gomory 1961). Runtime depends on the capacity, not on the number of documents.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, deque

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of any length's demand covered in one step.
_STEP = 1 / 8
# (rate, slack) pairs. Fully covering a length multiplies its price by exp(-rate), and a configuration is used if its
# value is within the fraction ``slack`` of the maximum. The first pair suits histograms that can be packed almost
# without waste, and the second suits those in which some lengths are much harder to pack than others.
_SCHEDULES = ((0.002, 0.005), (0.2, 0.02))
# Per-token price added to a length's effective size, so that every length has a positive value.
_MIN_PRICE = 0.01
# Skip the remaining schedules once a plan is within this fraction of the lower bound.
_OPTIMALITY_TOLERANCE = 0.0005


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, given the piece counts ``demand[length]``.

    The capacity is the last index of ``demand``. The plan has exactly one slot for every piece.
    """
    plans = []
    for rate, slack in _SCHEDULES:
        plans.append(
            round_solution(solve_configuration_lp(demand, rate, slack), demand)
        )
        if plans[-1].total() <= lower_bound(demand) * (1 + _OPTIMALITY_TOLERANCE):
            break
    return min(plans, key=Counter.total)


def lower_bound(demand: np.ndarray) -> int:
    """Return a lower bound on the number of sequences in any plan."""
    return -(-int(_compute_effective_sizes(demand) @ demand) // (len(demand) - 1))


def solve_configuration_lp(
    demand: np.ndarray, rate: float, slack: float
) -> Counter[Configuration]:
    """Return fractional sequence counts per configuration that cover the demand exactly.

    Each length's initial price is based on its effective size. Every use decays the price according to the fraction of
    demand covered, so less-covered lengths are preferred, and a fully covered length is excluded by a price of zero.
    Prices only decrease, so a knapsack table remains an upper bound and can be reused for many steps.
    """
    capacity = len(demand) - 1
    uncovered = demand.astype(float)
    prices = (
        _compute_effective_sizes(demand) + _MIN_PRICE * np.arange(capacity + 1)
    ) * (demand > 0)
    solution: Counter[Configuration] = Counter()
    while prices.any():
        best_values = _solve_unbounded_knapsack(prices)
        target_value = best_values[capacity] * (1 - slack)
        queue = deque(
            np.flatnonzero(prices + best_values[::-1] >= target_value)[::-1].tolist()
        )
        while queue:
            first_length = queue.popleft()
            if not (
                prices[first_length]
                and (
                    configuration := _backtrack_configuration(
                        first_length, prices, best_values, target_value, slack / 2
                    )
                )
            ):
                continue
            length_counts = Counter(configuration).items()
            step_size = min(
                min(uncovered[length], max(1, _STEP * demand[length])) / n
                for length, n in length_counts
            )
            # Prefer integer steps, which incur no rounding loss.
            step_size = math.floor(step_size) or min(
                1, *(uncovered[length] / n for length, n in length_counts)
            )
            solution[configuration] += step_size
            for length, n in length_counts:
                uncovered[length] -= step_size * n
                prices[length] *= (
                    math.exp(-rate * step_size * n / demand[length])
                    if uncovered[length] > 1e-6
                    else 0
                )
            queue.append(first_length)
    return solution


def round_solution(
    solution: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Round every configuration's count down, then pack the remaining pieces using best-fit decreasing.

    Rounding leaves less than one sequence per configuration to repack, regardless of the demand.
    """
    capacity = len(demand) - 1
    plan = +Counter(
        {
            configuration: int(fractional_count)
            for configuration, fractional_count in solution.items()
        }
    )
    residual_demand = demand.copy()
    for configuration, count in plan.items():
        np.subtract.at(residual_demand, list(configuration), count)
    by_free_space = sorted(
        (capacity - sum(configuration), configuration) for configuration in plan
    )
    for length in np.repeat(np.arange(capacity + 1), residual_demand)[::-1].tolist():
        index = bisect_left(by_free_space, (length,))
        free_space, old_configuration = (
            by_free_space[index] if index < len(by_free_space) else (capacity, ())
        )
        if old_configuration:
            plan[old_configuration] -= 1
            if not plan[old_configuration]:
                del plan[old_configuration], by_free_space[index]
        new_configuration = tuple(sorted((*old_configuration, length), reverse=True))
        if new_configuration not in plan:
            insort(by_free_space, (free_space - length, new_configuration))
        plan[new_configuration] += 1
    return plan


def _compute_effective_sizes(demand: np.ndarray) -> np.ndarray:
    """Compute per-length sizes that sum to at most the capacity in any configuration (Martello and Toth 1990).

    For a threshold k, pieces that leave fewer than k tokens free count as a full sequence, and pieces shorter than k
    count as zero. The threshold is chosen to maximise the total size of the demand.
    """
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))

    def compute_sizes(k: int) -> np.ndarray:
        return np.where(lengths > capacity - k, capacity, lengths * (lengths >= k))

    return max(map(compute_sizes, range(1, (capacity + 1) // 2 + 1)), key=demand.dot)


def _solve_unbounded_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the maximum total price for every capacity, allowing each length to be used any number of times."""
    best_values = np.zeros(len(prices))
    for capacity in range(int(np.argmax(prices > 0)), len(prices)):
        best_values[capacity] = (prices[capacity:0:-1] + best_values[:capacity]).max()
    return best_values


def _backtrack_configuration(
    first_length: int,
    prices: np.ndarray,
    best_values: np.ndarray,
    target_value: float,
    tolerance: float,
) -> Configuration | None:
    """Backtrack through the knapsack table from ``first_length``; return None if that no longer reaches ``target_value``.

    Ties within ``tolerance`` go to the longest length, which saves short ones for filling gaps.
    """
    lengths = [first_length]
    free_space = len(prices) - 1 - first_length
    remaining_value = target_value - prices[first_length]
    while (candidate_prices := prices[free_space:0:-1]).any():
        values = (candidate_prices + best_values[:free_space]) * (candidate_prices > 0)
        if (max_value := values.max()) < remaining_value:
            return None
        lengths.append(
            free_space
            - int(
                np.argmax(
                    values
                    >= max(
                        max_value * (1 - tolerance), (max_value + remaining_value) / 2
                    )
                )
            )
        )
        free_space = free_space - lengths[-1]
        remaining_value = remaining_value - prices[lengths[-1]]
    return tuple(sorted(lengths, reverse=True)) if remaining_value <= 0 else None
