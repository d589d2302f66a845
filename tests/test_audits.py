"""Tests for reports and audits on a small synthetic dataset with hand-computed expected values."""

import pytest

from shiftloom.queries import audits, machines, models
from shiftloom.sources.feeds import MACHINE, SCHEDULE, WORKORDER
from tests.support.datasets import Dataset, at, event

MINUTES_PER_DAY = 1440

# (minute, machine_id, status, extra fields: a run's type or a breakdown's reason and estimate)
# A runs for 30 and 50 minutes on the first day and 60 on the second; B runs for 20 and 10.
MACHINE_REPORTS = [
    (0, "A", "running", {"type": "CNC"}),
    (30, "A", "idle", {}),
    (40, "A", "running", {"type": "CNC"}),
    (90, "A", "down", {"reason": "jam", "expected_repair_min": 25.0}),
    (110, "A", "idle", {}),
    (0, "B", "running", {"type": "Weld"}),
    (20, "B", "idle", {}),
    (MINUTES_PER_DAY, "A", "running", {"type": "CNC"}),
    (MINUTES_PER_DAY + 60, "A", "down", {"reason": "jam", "expected_repair_min": -1.0}),
    (MINUTES_PER_DAY + 100, "A", "idle", {}),
    (MINUTES_PER_DAY, "B", "running", {"type": "CNC"}),
    (MINUTES_PER_DAY + 10, "B", "idle", {}),
    (MINUTES_PER_DAY + 120, "C", "down", {"reason": "power"}),
]

# (minute the plan was solved, order_id, machine_id, end_minutes)
PLANS = [
    (100, "kept", "B", 55),
    (100, "moved", "A", 55),
    (100, "retimed", "B", 100),
    (100, "dropped", "B", 601),
    (100, "dropped", "unknown", 5),
    (MINUTES_PER_DAY, "kept", "B", 55),
    (MINUTES_PER_DAY, "moved", "C", 200),
    (MINUTES_PER_DAY, "retimed", "B", 200),
    (MINUTES_PER_DAY, "added", "B", 255),
]
COMPLETIONS = [
    (MINUTES_PER_DAY + 45, "kept"),
    (MINUTES_PER_DAY + 115, "dropped"),
    (MINUTES_PER_DAY + 5, "never planned"),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    dataset = Dataset.create(spark, tmp_path_factory.mktemp("audited"))
    dataset.add_history(
        MACHINE,
        [
            event(
                seq,
                at(minutes=minute),
                machine_id=machine_id,
                status=status,
                **extra_fields
            )
            for seq, (minute, machine_id, status, extra_fields) in enumerate(
                MACHINE_REPORTS
            )
        ],
    )
    dataset.add_history(
        SCHEDULE,
        [
            event(
                seq,
                None,
                solved_at=at(minutes=m),
                order_id=order_id,
                machine_id=machine_id,
                end_minutes=end,
            )
            for seq, (m, order_id, machine_id, end) in enumerate(PLANS)
        ],
    )
    dataset.add_history(
        WORKORDER,
        [
            event(m, at(minutes=m), order_id=order_id, status="complete")
            for m, order_id in COMPLETIONS
        ],
    )
    return lambda query: sorted(tuple(row.values()) for row in dataset.run(query))


def test_reports_schedule_constraint_violations(result):
    # A job on a CNC machine takes 37.5 + 15 minutes, which rounds to 52.
    assert result(audits.validate_published_schedules) == [
        (1, at(minutes=100), 5, 1, 1, 1, 1, False),
        (1, at(days=1), 4, 0, 0, 0, 0, True),
    ]


def test_schedule_churn(result):
    assert result(audits.schedule_churn) == [
        (1, at(minutes=100), None, 4, 0, 0, 0, 0),
        (1, at(days=1), at(minutes=100), 1, 1, 1, 1, 1),
    ]


def test_plan_adherence(result):
    # One order completed 10 minutes early, and another a day and 10 minutes late.
    assert result(audits.plan_adherence) == [
        (1, at(days=1).date(), 3, 2, 1, MINUTES_PER_DAY / 2)
    ]


def test_exposure_counts_remaining_jobs_and_assigns_full_risk_to_down_machines(result):
    assert result(audits.plan_breakdown_exposure) == [
        (1, "B", "CNC", 2, 0.75, 0.5 + 0.75),
        (1, "C", None, 1, 1, 1),
    ]


def test_machine_reliability(result):
    assert result(machines.machine_reliability) == [
        (1, "A", 3, 140, 2, 70, 2, 30),
        (1, "B", 2, 30, 0, None, 0, None),
        (1, "C", 0, 0, 0, None, 0, None),
    ]


def test_repair_estimate_accuracy(result):
    assert result(machines.repair_estimate_accuracy) == [("jam", 2, 60, 30, 1, 5)]


def test_cycle_time_backtest(result):
    first_day = at().date()
    second_day = at(days=1).date()
    assert result(models.backtest_cycle_time_mae) == [
        ("CNC", first_day, 0, 2, None, None),
        ("CNC", second_day, 2, 2, 40, 25),
        ("Weld", first_day, 0, 1, None, None),
    ]


def test_breakdown_backtest(result):
    assert result(models.backtest_breakdown_auc) == [
        ("machine", 2, 1, 1),
        ("type", 2, 1, 0.5),
    ]
