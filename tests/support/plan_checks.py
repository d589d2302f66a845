"""Assertions for the invariants that every solved plan must satisfy."""

from tests.support.brute_force import cost
from tests.support.datasets import assert_same_rows, group_rows, select_columns


def assert_optimal_plan(plan, site):
    """Assert that the plan is a feasible, minimum-cost schedule of the site's selected orders."""
    columns = ["order_id", "weight", "due_minutes"]
    assert_same_rows(
        select_columns(plan, *columns), select_columns(site.selected(), *columns)
    )
    for machine_id, jobs in group_rows(plan, "machine_id").items():
        available_at = 0
        duration = site.job_minutes[machine_id]
        for job in sorted(jobs, key=lambda job: job["end_minutes"]):
            start = job["end_minutes"] - duration
            assert available_at <= start == job.get("start_minutes", start), job
            assert job["tardy_minutes"] == max(
                job["end_minutes"] - job["due_minutes"], 0
            ), job
            available_at = job["end_minutes"]
        assert available_at <= 600, jobs
    assert sum(cost(job, job["end_minutes"]) for job in plan) == site.least_cost(), plan
