"""Exact solver that minimizes total weighted tardiness.

For orders of equal weight, earliest-due-date order is optimal. With two weights, an optimal
lineup is therefore a merge of the rush and non-rush orders, each sorted by due date. Finding that
merge is a shortest-path problem solved by dynamic programming: the only state after ``k`` slots is
the number assigned to rush orders. This takes O(n^2) steps for n orders and is vectorized across
the problems in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.plans.problems import lineup_cost_sql
from shiftloom.rules import RUSH_WEIGHT
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

# Bounds the solver's memory usage when the order cap is large.
_MAX_STEPS_PER_BATCH = 1 << 22


def with_best_lineup(problems: DataFrame) -> DataFrame:
    """Add the optimal ``lineup`` of ``orders`` for ``slots`` and its ``weighted_tardiness``.

    ``orders`` must be sorted with rush orders first, then by due minutes. Both output columns are
    null unless ``orders`` is non-empty and the same length as ``slots``.
    """
    solve_udf = F.arrow_udf(_solve, "ARRAY<INT>")
    solver_input = F.expr("""IF(size(orders) > 0 AND size(slots) = size(orders),
              zip_with(orders, slots, (o, s) -> named_struct(
                  'weight', o.weight, 'due', o.due_minutes, 'end', s.end_minutes)),
              NULL)""")
    return problems.withColumn("_picks", solve_udf(solver_input)).selectExpr(
        *problems.columns,
        "transform(_picks, pick -> orders[pick]) AS lineup",
        f"{lineup_cost_sql('lineup')} AS weighted_tardiness",
    )


def solve_batched_by_size(
    problems: pa.Array, values: Sequence[pa.Array], solve_fn: Callable[..., np.ndarray]
) -> pa.Array:
    """Return the index of the order assigned to each slot, for each list in ``problems``.

    ``solve_fn`` receives a batch of equal-sized problems, as one matrix per array in ``values``.
    """
    sizes = problems.value_lengths().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    columns = [column.to_numpy() for column in values]
    result = np.empty(offsets[-1], np.int32)
    for size in np.unique(sizes[sizes > 0]).tolist():
        indices = offsets[:-1][sizes == size, None] + np.arange(size)
        num_batches = min(len(indices), 1 + indices.size * size // _MAX_STEPS_PER_BATCH)
        for batch in np.array_split(indices, num_batches):
            result[batch] = solve_fn(*(column[batch] for column in columns))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), result, mask=problems.is_null()
    )


def _solve(problems: pa.Array) -> pa.Array:
    return solve_batched_by_size(
        problems, problems.flatten().flatten(), _find_optimal_merges
    )


def _find_optimal_merges(
    weights: np.ndarray, dues: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Solve a batch of equal-sized problems, one per matrix row."""
    num_problems, size = ends.shape
    problem_idx = np.arange(num_problems)[:, None]
    num_rush = (weights == RUSH_WEIGHT).sum(axis=1, keepdims=True)

    def compute_cost(
        order_idx: np.ndarray, limit: np.ndarray | int, slot: int
    ) -> np.ndarray:
        clipped_idx = order_idx.clip(0, size - 1)
        tardiness = np.maximum(ends[:, [slot]] - dues[problem_idx, clipped_idx], 0.0)
        return np.where(
            order_idx < limit, weights[problem_idx, clipped_idx] * tardiness, np.inf
        )

    # min_cost[p, r] is problem p's minimum cost for the slots so far, with r rush orders assigned.
    rush_assigned = np.arange(size + 1)
    min_cost = np.tile(np.where(rush_assigned == 0, 0, np.inf), (num_problems, 1))
    chose_rush = []
    for slot in range(size):
        non_rush_cost = min_cost + compute_cost(
            num_rush + slot - rush_assigned, size, slot
        )
        rush_cost = np.roll(
            min_cost + compute_cost(rush_assigned, num_rush, slot), 1, axis=1
        )
        chose_rush.append(rush_cost < non_rush_cost)
        min_cost = np.minimum(rush_cost, non_rush_cost)

    lineups = np.empty((num_problems, size), np.int32)
    rush_remaining = num_rush
    for slot in reversed(range(size)):
        is_rush = chose_rush[slot][problem_idx, rush_remaining]
        lineups[:, [slot]] = np.where(
            is_rush, rush_remaining - 1, num_rush + slot - rush_remaining
        )
        rush_remaining = rush_remaining - is_rush
    return lineups
