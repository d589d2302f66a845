"""Local search that improves a lineup through pairwise order swaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.plans.problems import lineup_cost_sql
from shiftloom.plans.solver import solve_batched_by_size
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)


def improve_by_swaps(plans: DataFrame) -> DataFrame:
    """Improve each ``lineup`` until no swap lowers its cost; add ``start_cost`` and ``final_cost``.

    Unlike the exact solver, this supports arbitrary weights and only moves orders to reduce cost,
    so it suits plans that are already in use. Lineup length is bounded by the order cap.
    """
    swap_udf = F.arrow_udf(_search, "ARRAY<INT>")
    return (
        plans.withColumn("start_cost", F.expr(lineup_cost_sql("lineup")))
        .withColumn(
            "_picks",
            swap_udf("lineup.weight", "lineup.due_minutes", "slots.end_minutes"),
        )
        .withColumn("lineup", F.expr("transform(_picks, pick -> lineup[pick])"))
        .withColumn("final_cost", F.expr(lineup_cost_sql("lineup")))
        .drop("_picks")
    )


def _search(weights: pa.Array, dues: pa.Array, ends: pa.Array) -> pa.Array:
    return solve_batched_by_size(
        ends, [array.flatten() for array in (weights, dues, ends)], _steepest_descent
    )


def _steepest_descent(
    weights: np.ndarray, dues: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Repeatedly apply the best swap to equal-sized plans; return each slot's order index."""
    num_plans, size = ends.shape
    cost_matrix = weights[:, :, None] * np.maximum(
        ends[:, None] - dues[:, :, None], np.int64(0)
    )
    lineups = np.tile(np.arange(size), (num_plans, 1))
    active = np.arange(num_plans)
    while len(active):
        costs = cost_matrix[active[:, None], lineups[active]]
        move_gain = costs.diagonal(axis1=1, axis2=2)[:, :, None] - costs
        swap_gain = (move_gain + move_gain.swapaxes(1, 2)).reshape(len(active), -1)
        can_improve = swap_gain.max(axis=1) > 0
        active, (i, j) = active[can_improve], np.divmod(
            swap_gain.argmax(axis=1)[can_improve], size
        )
        lineups[active, i], lineups[active, j] = lineups[active, j], lineups[active, i]
    return lineups
