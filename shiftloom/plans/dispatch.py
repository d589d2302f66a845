"""Fast dispatching heuristics that a shift leader can follow, and their optimality gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.plans.problems import lineup_cost_sql
from shiftloom.rules import HORIZON_MINUTES, RUSH_WEIGHT

# Minutes subtracted from the due time of rush orders. The last value sorts all rush orders first.
HEAD_STARTS = (0, 75, 150, 300, HORIZON_MINUTES + 1)


def rush_first(problems: DataFrame) -> DataFrame:
    """Sequence the orders of each feasible problem by urgency."""
    return problems.filter("outcome = 'scheduled'").withColumn(
        "lineup", F.col("orders")
    )


def dispatch_best_head_start(
    problems: DataFrame, head_starts: Sequence[int] = HEAD_STARTS
) -> DataFrame:
    """Sequence orders by due time for each rush ``head_start`` and keep the lowest-cost result."""
    trials = f"""transform(array({", ".join(map(str, head_starts))}), minutes -> named_struct(
        'head_start', minutes, 'lineup', {_sort_by_due_time_sql("minutes")}))"""
    scored_trials = f"""transform({trials}, trial -> named_struct(
        'weighted_tardiness', {lineup_cost_sql("trial.lineup")},
        'head_start', trial.head_start,
        'lineup', trial.lineup))"""
    feasible = problems.filter("outcome = 'scheduled'")
    return feasible.selectExpr("*", f"inline(array(array_min({scored_trials})))")


def compute_optimality_gap(problems: DataFrame) -> DataFrame:
    """Compute an upper bound on the cost gap between :func:`rush_first` and the optimal plan.

    Earliest-due-date sequencing is optimal without weights, and weights only add cost, so its
    unweighted tardiness is a ``lower_bound`` for every plan.
    """
    return rush_first(problems).selectExpr(
        "site_id",
        f"{lineup_cost_sql(_sort_by_due_time_sql('0'), weighted=False)} AS lower_bound",
        f"{lineup_cost_sql('lineup')} AS dispatch_cost",
        "dispatch_cost - lower_bound AS gap",
    )


def _sort_by_due_time_sql(head_start: str) -> str:
    adjusted_due = f"o.due_minutes - IF(o.weight = {RUSH_WEIGHT}, {head_start}, 0)"
    keyed_orders = (
        f"transform(orders, o -> named_struct('due', {adjusted_due}, 'ranked', o))"
    )
    return f"sort_array({keyed_orders}).ranked"
