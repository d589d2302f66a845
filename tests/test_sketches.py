"""Tests that approximate reports match exact results within their stated error bounds."""

from collections import Counter
from datetime import timedelta

import pytest

from shiftloom.queries import machines, orders
from shiftloom.sources.feeds import MACHINE, WORKORDER
from tests.support.datasets import group_rows


def group_by_day(rows):
    return group_rows([{**row, "day": row["event_time"].date()} for row in rows], "day")


def test_approx_active_orders(dataset):
    rows_by_day = group_by_day(dataset.history(WORKORDER))
    daily_orders = {
        day: set(group_rows(rows, "site_id", "order_id"))
        for day, rows in rows_by_day.items()
    }
    result = dataset.run(orders.approx_active_orders)
    assert sorted(row["event_date"] for row in result) == sorted(rows_by_day)
    for row in result:
        day = row["event_date"]
        weekly_orders = set().union(
            *(daily_orders.get(day - timedelta(days=lag), ()) for lag in range(7))
        )
        assert row["reports"] == len(rows_by_day[day])
        assert row["orders_day"] == pytest.approx(
            len(daily_orders[day]), rel=0.03, abs=1
        )
        assert row["orders_week"] == pytest.approx(len(weekly_orders), rel=0.03, abs=1)


def test_approx_noisiest_machines(dataset):
    rows_by_day = group_by_day(dataset.history(MACHINE))
    result = group_rows(dataset.run(machines.approx_noisiest_machines), "event_date")
    assert set(result) <= set(rows_by_day)
    for day, rows in rows_by_day.items():
        counts = Counter((row["site_id"], row["machine_id"]) for row in rows)
        reported = group_rows(result.get(day, []), "site_id", "machine_id")
        assert {
            machine for machine, n in counts.items() if n >= 0.01 * len(rows)
        } <= set(reported)
        for machine, (row,) in reported.items():
            assert counts[machine] >= 0.005 * len(rows) and row["day_rows"] == len(rows)
            assert abs(row["estimated_rows"] - counts[machine]) <= 0.0005 * len(rows)


def test_approx_run_duration_quantiles(dataset):
    runs = group_rows(dataset.run(machines.machine_runs), "type")
    result = dataset.run(machines.approx_run_duration_quantiles)
    assert {row["type"]: row["runs"] for row in result} == {
        k: len(v) for k, v in runs.items()
    }
    for row in result:
        durations = [run["duration_minutes"] for run in runs[row["type"]]]
        for percentile in (50, 90, 99):
            estimate, rank = row[f"p{percentile}_minutes"], percentile / 100 * len(
                durations
            )
            rank_tolerance = 0.002 * len(durations) + 1
            assert estimate in durations
            assert sum(d < estimate for d in durations) <= rank + rank_tolerance
            assert sum(d <= estimate for d in durations) >= rank - rank_tolerance
