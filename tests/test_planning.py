"""Tests that plans satisfy the scheduling constraints and match brute-force costs."""

import itertools
import random

import pytest

from shiftloom.analytics.state import PlantHistory
from shiftloom.plans.backlog import schedule_rolling_horizons
from shiftloom.plans.capacity import with_unbounded_slots
from shiftloom.plans.durations import with_job_minutes
from shiftloom.plans.inputs import PlanInputs
from shiftloom.plans.site_plans import SitePlanStore
from shiftloom.plans.solver import with_best_lineup
from shiftloom.queries import planning
from shiftloom.rules import PlanLimits
from shiftloom.sources.feeds import MACHINE, MATERIAL, SCHEDULE, WORKORDER
from tests.support import brute_force
from tests.support.brute_force import MINUTE, cost
from tests.support.datasets import (
    assert_same_rows,
    at,
    event,
    group_rows,
    select_columns,
    collect_rows,
)
from tests.support.plan_checks import assert_optimal_plan


def test_solved_plans_are_valid_and_optimal(dataset):
    sites = brute_force.sites_from_history(dataset)
    plans = group_rows(dataset.run(planning.solve_schedule), "site_id")
    assert set(plans) == {
        key for key, site in sites.items() if site.outcome() == "scheduled"
    }
    for site_id, plan in plans.items():
        assert_optimal_plan(plan, sites[site_id])
        assert {row["weighted_tardiness"] for row in plan} == {
            sites[site_id].least_cost()
        }


def test_every_site_gets_outcome_under_custom_horizon_and_order_cap(odd_plant, folder):
    sites = brute_force.sites_from_history(odd_plant)
    plan_store = SitePlanStore(folder)
    inputs = PlanInputs.of(PlantHistory.of(odd_plant.tables))
    seen_outcomes = set()
    for cap, horizon in [(55, 3000), (12, 200)]:
        plan_store.solve(inputs, PlanLimits(horizon, cap))
        expected = [
            {
                "site_id": site_id,
                "now": site.now,
                "outcome": site.outcome(cap, horizon),
                "orders_selected": len(site.selected(cap)),
                "real_due_orders": sum(
                    o["due_date"] is not None for o in site.selected(cap)
                ),
                "weighted_tardiness": site.least_cost(cap, horizon),
            }
            for site_id, site in sites.items()
        ]
        assert_same_rows(collect_rows(plan_store.outcomes()), expected)
        seen_outcomes |= set(group_rows(expected, "outcome"))
    assert seen_outcomes == {"scheduled", "empty", "no_machines", "infeasible"}


def test_solver_finds_minimum_cost_permutation(spark):
    rng, problems = random.Random(5), []
    for _ in range(300):
        size = rng.randint(1, 6)
        orders = [(rng.choice([1, 3]), rng.randrange(0, 120, 10)) for _ in range(size)]
        slots = sorted((rng.randrange(10, 150, 10),) for _ in range(size))
        problems.append(
            (sorted(orders, key=lambda order: (-order[0], order[1])), slots)
        )
    schema = """orders ARRAY<STRUCT<weight INT, due_minutes INT>>,
                slots ARRAY<STRUCT<end_minutes INT>>"""
    rush_first_suboptimal_count = 0
    for row in collect_rows(with_best_lineup(spark.createDataFrame(problems, schema))):
        slot_ends = [slot["end_minutes"] for slot in row["slots"]]
        min_cost = min(
            sum(map(cost, perm, slot_ends))
            for perm in itertools.permutations(row["orders"])
        )
        assert_same_rows(row["lineup"], row["orders"])
        assert (
            row["weighted_tardiness"]
            == sum(map(cost, row["lineup"], slot_ends))
            == min_cost
        )
        assert brute_force.least_cost(row["orders"], slot_ends) == min_cost
        rush_first_suboptimal_count += (
            sum(map(cost, row["orders"], slot_ends)) > min_cost
        )
    assert rush_first_suboptimal_count > 20


def test_pairwise_swaps_converge_to_local_optimum(dataset):
    initial_plans = group_rows(dataset.run(planning.dispatch_rush_first), "site_id")
    plans = group_rows(dataset.run(planning.improve_schedule_by_swaps), "site_id")
    assert set(plans) == set(initial_plans)
    for site_id, plan in plans.items():
        for columns in (
            ["machine_id", "end_minutes"],
            ["order_id", "weight", "due_minutes"],
        ):
            assert_same_rows(
                select_columns(plan, *columns),
                select_columns(initial_plans[site_id], *columns),
            )
        before, after = (
            sum(cost(o, o["end_minutes"]) for o in p)
            for p in (initial_plans[site_id], plan)
        )
        assert {(row["start_cost"], row["final_cost"]) for row in plan} == {
            (before, after)
        }
        assert (
            after == sum(row["weight"] * row["tardy_minutes"] for row in plan) <= before
        )
        for a, b in itertools.combinations(plan, 2):
            current_cost = cost(a, a["end_minutes"]) + cost(b, b["end_minutes"])
            assert current_cost <= cost(a, b["end_minutes"]) + cost(b, a["end_minutes"])


def solve_horizons_sequentially(sites):
    columns = [
        "site_id",
        "order_id",
        "round_no",
        "machine_id",
        "end_minutes",
        "planned_end_at",
    ]
    rows = []
    for site_id, site in sites.items():
        remaining, slots, round_no = site.orders, site.slots(), 0
        while remaining and slots:
            horizon_start = site.now + round_no * 600 * MINUTE
            round_no = round_no + 1
            remaining = site.ranked(remaining, horizon_start)
            for order, (end, machine_id) in zip(remaining, slots):
                assignment = [round_no, machine_id, end, horizon_start + end * MINUTE]
                rows.append([site_id, order["order_id"], *assignment])
            remaining = remaining[len(slots) :]
        rows += [
            [site_id, order["order_id"], None, None, None, None] for order in remaining
        ]
    return [dict(zip(columns, row)) for row in rows]


def test_rolling_horizons_match_sequential_planning(dataset):
    expected = solve_horizons_sequentially(brute_force.sites_from_history(dataset))
    assert_same_rows(dataset.run(planning.plan_rolling_horizons), expected)


def test_rolling_horizons_rerank_long_backlogs_with_tied_due_times(spark):
    rng = random.Random(11)
    sites = {}
    orders = []
    machines = []
    for site_id in range(150):
        due_dates = [None] * rng.randrange(12) + [
            at(days=n).date() for n in range(-1, 9)
        ]
        backlog = [
            {
                "order_id": f"O-{n}",
                "weight": rng.choice([1, 3]),
                "due_date": rng.choice(due_dates),
            }
            for n in range(rng.randrange(1, 70))
        ]
        durations = {
            f"M-{n}": rng.choice([150, 300, 600, 601])
            for n in range(rng.randrange(1, 3))
        }
        site = sites[site_id] = brute_force.SiteState(
            at(hours=rng.randrange(24)), 2, durations, backlog
        )
        machines += [
            (site_id, machine_id, "idle", minutes)
            for machine_id, minutes in durations.items()
        ]
        for order in site.ranked(backlog, site.now):
            priority = "rush" * (order["weight"] == 3)
            has_due_date = order["due_date"] is not None
            orders.append(
                (
                    site_id,
                    order["order_id"],
                    priority,
                    order["due_at"],
                    has_due_date,
                    site.now,
                )
            )
    order_schema = """site_id LONG, order_id STRING, priority STRING, due_at TIMESTAMP_NTZ,
                      has_real_due_date BOOLEAN, now TIMESTAMP_NTZ"""
    machine_schema = "site_id LONG, machine_id STRING, status STRING, job_minutes INT"
    inputs = PlanInputs(
        sites=None,
        orders=spark.createDataFrame(orders, order_schema),
        machines=spark.createDataFrame(machines, machine_schema),
    )
    assert_same_rows(
        collect_rows(schedule_rolling_horizons(inputs)),
        solve_horizons_sequentially(sites),
    )


def test_unbounded_slots_cover_long_backlog_on_few_machines(spark):
    machines = [("A", 7, 0), ("B", 3, 500), ("C", 1000, 10**7)]
    machines_df = spark.createDataFrame(
        machines, "machine_id STRING, job_minutes INT, free_at INT"
    )
    orders_df = spark.range(1, 30_001).selectExpr("1L AS site_id", "id AS order_rank")
    assigned_df = with_unbounded_slots(
        orders_df, machines_df.selectExpr("*", "1L site_id", "'idle' status")
    )
    slots = sorted(
        (free_at + k * d, name)
        for name, d, free_at in machines
        for k in range(1, 30_001)
    )
    actual = (
        assigned_df.orderBy("order_rank").select("end_minutes", "machine_id").collect()
    )
    assert actual == slots[:30_000]


def test_job_minutes_round_half_to_even_and_are_at_least_one(spark):
    class StubEstimator:
        def predict(self, df, output_col):
            return df.withColumnRenamed("given", output_col)

    cases = [
        ("CNC", 57.5, 72),
        ("Weld", 58.5, 74),
        ("Paint", -90.0, 1),
        (None, None, None),
    ]
    machines_df = spark.createDataFrame(
        cases, "type STRING, given DOUBLE, expected INT"
    )
    for row in with_job_minutes(machines_df, StubEstimator()).collect():
        assert row.job_minutes == row.expected


def test_limits_must_be_positive():
    with pytest.raises(ValueError):
        PlanLimits(order_cap=0)


def test_repair_reschedules_only_affected_orders(inputs):
    solved_at = at(hours=8)
    now = at(hours=8, minutes=10)
    inputs.add_history(
        MACHINE,
        [
            event(1, at(hours=1), machine_id="A", status="running", type="CNC"),
            event(2, at(hours=1, minutes=45), machine_id="A", status="idle"),
            event(3, at(hours=2), machine_id="B", status="idle"),
            event(4, now, machine_id="C", status="down"),
            event(5, now, site_id=2, machine_id="C", status="down"),
        ],
    )
    plan = [
        (1, "kept", "A", 60),
        (1, "escalated-early", "B", 60),
        (1, "escalated-late", "B", 600),
        (1, "stranded", "C", 60),
        (1, "done", "A", 120),
        (1, "lapsed", "A", 10),
        (1, "lapsed-rush", "B", 5),
        (2, "stranded", "C", 60),
    ]
    columns = ["site_id", "order_id", "machine_id", "end_minutes"]
    inputs.add_history(
        SCHEDULE,
        [
            {"seq": n, "solved_at": solved_at, **dict(zip(columns, row))}
            for n, row in enumerate(plan)
        ],
    )
    orders = [row[:2] for row in plan] + [(1, "new-rush"), (1, "waiting")]
    inputs.add_history(
        WORKORDER,
        [
            event(
                n, at(), site_id, order_id=order_id, status="queued", priority="normal"
            )
            for n, (site_id, order_id) in enumerate(orders)
        ]
        + [event(99, now, order_id="done", status="complete", priority="normal")],
    )
    escalations = {
        "escalated-early": 3,
        "escalated-late": 2,
        "new-rush": 0,
        "lapsed-rush": 4,
    }
    inputs.add_history(
        MATERIAL,
        [
            event(
                days,
                now,
                order_id=order_id,
                event="rush_escalation",
                due_date=at(days=days).date(),
            )
            for order_id, days in escalations.items()
        ]
        + [event(9, solved_at, order_id="kept", event="rush_escalation")],
    )
    actual = {
        (row["site_id"], row["order_id"]): (
            row["action"],
            row["machine_id"],
            row["planned_end_at"],
        )
        for row in inputs.run(planning.reschedule_affected_orders)
    }
    assert actual == {
        (1, "kept"): ("pinned", "A", at(hours=9)),
        (1, "escalated-early"): ("pinned", "B", at(hours=9)),
        (1, "new-rush"): ("replanned", "A", at(hours=10)),
        (1, "escalated-late"): ("replanned", "A", at(hours=11)),
        (1, "lapsed-rush"): ("replanned", "A", at(hours=12)),
        (1, "stranded"): ("replanned", "A", at(hours=13)),
        (1, "lapsed"): ("overdue", None, None),
        (2, "stranded"): ("unplaced", None, None),
    }


def test_repaired_plans_never_double_book_or_use_a_down_machine(dataset):
    sites = brute_force.sites_from_history(dataset)
    rows = dataset.run(planning.reschedule_affected_orders)
    assert len(group_rows(rows, "site_id", "order_id")) == len(rows)
    for (site_id, machine_id), jobs in group_rows(
        rows, "site_id", "machine_id"
    ).items():
        site, by_action = sites[site_id], group_rows(jobs, "action")
        assert {job["order_id"] for job in jobs} <= {
            order["order_id"] for order in site.orders
        }
        assert bool({"unplaced", "overdue"} & set(by_action)) == (machine_id is None)
        assert "unplaced" not in by_action or not site.job_minutes
        assert machine_id is None or all(
            job["planned_end_at"] > site.now for job in jobs
        )
        for job in by_action.get("overdue", []):
            assert job["cause"] is None and job["prev_end_at"] <= site.now
        free_at = site.now
        for job in by_action.get("pinned", []):
            assert machine_id == job["prev_machine_id"]
            assert job["planned_end_at"] == job["prev_end_at"]
            assert job["cause"] != "machine_breakdown"
            free_at = max(free_at, job["planned_end_at"])
        for job in sorted(
            by_action.get("replanned", []), key=lambda job: job["planned_end_at"]
        ):
            assert job["cause"] is not None
            assert (
                job["planned_end_at"] - site.job_minutes[machine_id] * MINUTE >= free_at
            )
            free_at = job["planned_end_at"]
