"""End-to-end tests that run full deployments through the CLI."""

import pytest

from shiftloom import cli
from shiftloom.commissioning import Deployment
from shiftloom.models.registry import BREAKDOWN_RISK, CYCLE_TIME
from shiftloom.queries import live, planning
from shiftloom.queries.definitions import load_sql_definitions
from shiftloom.sources.feeds import MACHINE, PLANT_FEEDS, SCHEDULE, WORKORDER
from tests.support import brute_force, wire
from tests.support.datasets import (
    assert_same_rows,
    at,
    event,
    group_rows,
    select_columns,
    collect_rows,
)
from tests.support.plan_checks import assert_optimal_plan


@pytest.fixture
def run(spark, folder, tmp_path_factory):
    """Provide a function that runs a CLI command in the test's home folder and returns its rows."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        home_args = [] if args[0] == "query" else ["--home", folder.path]
        cli.main([*map(str, args), *home_args, "--out", output_path], spark)
        return collect_rows(spark.read.parquet(output_path))

    return run_command


def test_commissioning_builds_and_stores_plans_from_raw_messages(
    spark, dataset, folder, run
):
    outcomes = run("commission", "--messages", dataset.path)
    deployment = Deployment(folder)
    assert set(
        group_rows(collect_rows(deployment.models.training_runs()), "model")
    ) == {CYCLE_TIME, BREAKDOWN_RISK}

    events = [
        wire.decode_accepted(feed, dataset.messages(feed)) for feed in PLANT_FEEDS
    ]
    types_df = spark.createDataFrame(
        zip({None, *group_rows(events[0], "type")}), "type STRING"
    )
    minutes_by_type = dict(
        deployment.models.load(CYCLE_TIME).predict(types_df, "minutes").collect()
    )
    sites = brute_force.build_site_states(events, minutes_by_type.get)
    expected = {site_id: site.outcome() for site_id, site in sites.items()}
    assert {row["site_id"]: row["outcome"] for row in outcomes} == expected

    orders = collect_rows(deployment.plans.orders())
    for site_id, plan in group_rows(orders, "site_id").items():
        if sites[site_id].outcome() == "scheduled":
            assert_optimal_plan(plan, sites[site_id])
        else:
            assert [row["machine_id"] for row in plan] == [None] * len(
                sites[site_id].selected()
            )
    columns = ["site_id", "order_id", "machine_id", "end_minutes", "tardy_minutes"]
    planned_orders = [row for row in orders if row["machine_id"] is not None]
    schedule_history = collect_rows(deployment.store().history(SCHEDULE))
    assert_same_rows(
        select_columns(schedule_history, *columns),
        select_columns(planned_orders, *columns),
    )


def test_jobs_share_one_store(odd_plant, run):
    def run_reference_sql(name):
        return odd_plant.sql(load_sql_definitions()[name]).to_pylist()

    run("import", "--tables", odd_plant.path)
    assert_same_rows(run("dashboard"), run_reference_sql("refresh_dashboard"))
    assert_same_rows(
        run("follow-history", "order-counts"),
        run_reference_sql("stream_order_status_summary"),
    )
    with pytest.raises(SystemExit, match="train the cycle-time model first"):
        run("solve")
    plans = group_rows(run("solve", "--run-times", "mean", "--order-cap", 2), "site_id")
    assert max(map(len, plans.values())) == 2
    assert {row["model"] for row in run("train", "site-cycle-time")} == {
        "site_cycle_time"
    }
    assert_same_rows(run("expire"), run_reference_sql("expire_history"))
    staffing = run("query", "shift_staffing", "--tables", odd_plant.path)
    assert_same_rows(staffing, run_reference_sql("shift_staffing"))


def test_ingest_is_idempotent_across_reruns_and_resets(odd_plant, run):
    args = ["ingest", "--messages", odd_plant.path, "--feeds", "operator"]
    first_result = run(*args)
    assert first_result
    assert_same_rows(run(*args), first_result)
    assert_same_rows(run(*args, "--reset"), first_result)


def test_breakdown_triggers_replan_and_updates_schedule_history(inputs, folder, run):
    inputs.add_history(MACHINE, [event(1, at(), machine_id="spare", status="idle")])
    inputs.add_history(
        WORKORDER, [event(1, at(), order_id="O-1", status="queued", priority="")]
    )
    inputs.add_messages(
        MACHINE, [wire.message(MACHINE, 1, at(9), machine_id="M-1", status="down")]
    )
    source_args = ["--messages", inputs.path, "--history", inputs.path]
    (outcome,) = run(
        "plan", *source_args, "--run-times", "mean", "--position", "earliest"
    )
    assert outcome["outcome"] == "scheduled"
    (update,) = Deployment(folder).store().history(SCHEDULE).collect()
    assert (update.order_id, update.machine_id, update.end_minutes) == (
        "O-1",
        "spare",
        15,
    )
    assert (update.trigger_detail, update.solved_at) == ("M-1", at(9))

    machines = run("follow-feeds", "machines", *source_args)
    assert {m["machine_id"]: m["status"] for m in machines} == {
        "spare": "idle",
        "M-1": "down",
    }


def add_small_plant_messages(inputs):
    """Add messages for two orders, 20-minute runs on one machine, then a breakdown on another."""
    transitions = [("M-1", "running", "CNC"), ("M-1", "idle", None)] * 10 + [
        ("M-2", "down", None)
    ]
    machine_messages = [
        wire.message(
            MACHINE,
            n,
            at(minutes=20 * n),
            machine_id=machine_id,
            status=status,
            type=machine_type,
        )
        for n, (machine_id, status, machine_type) in enumerate(transitions)
    ]
    order_messages = [
        wire.message(WORKORDER, n, at(), order_id=f"O-{n}", status="queued")
        for n in (1, 2)
    ]
    inputs.add_messages(MACHINE, machine_messages)
    inputs.add_messages(WORKORDER, order_messages)


def test_single_query_schedules_orders_from_raw_messages(inputs):
    add_small_plant_messages(inputs)
    common_fields = {
        "site_id": 1,
        "weight": 1,
        "due_minutes": 600,
        "machine_id": "M-1",
        "job_minutes": 35,
    }
    expected = [
        common_fields
        | {"order_id": f"O-{n}", "end_minutes": 35 * n, "tardy_minutes": 0}
        for n in (1, 2)
    ]
    assert_same_rows(inputs.run(planning.ingest_train_and_schedule), expected)


def test_sequence_numbers_are_unique_across_publishers(inputs, folder, run):
    add_small_plant_messages(inputs)
    run("commission", "--messages", inputs.path)
    run("plan", "--messages", inputs.path, "--position", "earliest")
    schedule_history = (
        Deployment(folder).store().history(SCHEDULE).orderBy("seq").collect()
    )
    assert len({row.seq for row in schedule_history}) == 4
    assert [row.triggered_by for row in schedule_history] == 2 * [
        "initial_plan"
    ] + 2 * ["machine_breakdown"]


def expected_status(dataset):
    machines, orders, _ = (
        group_rows(rows, "site_id") for rows in brute_force.load_events(dataset)
    )
    return [
        {
            "site_id": site_id,
            "reference_now": site.now,
            "machines_tracked": len(
                group_rows(machines.get(site_id, []), "machine_id")
            ),
            "machines_down": site.machines_known - len(site.job_minutes),
            "orders_tracked": len(group_rows(orders.get(site_id, []), "order_id")),
            "open_orders": len(site.orders),
            "orders_selected": len(site.selected()),
            "real_due_orders": sum(
                bool(order["due_date"]) for order in site.selected()
            ),
            "outcome": site.outcome(),
            "weighted_tardiness": site.least_cost(),
        }
        for site_id, site in brute_force.load_site_states(dataset).items()
    ]


def test_plan_and_report_from_current_state_matches_brute_force(dataset):
    assert_same_rows(
        dataset.run(live.plan_and_report_from_current_state), expected_status(dataset)
    )


def test_status_command_requires_only_persisted_state(inputs, run):
    add_small_plant_messages(inputs)
    remapped_message = wire.message(WORKORDER, 3, at(), order_id="O-3", status="queued")
    remapped_message["payload"] = b"\0\0\0\0\5" + remapped_message["payload"][5:]
    inputs.add_messages(WORKORDER, [remapped_message])
    source_args = ["--messages", inputs.path, "--history", inputs.path]
    run("follow-plant", *source_args, "--schema-id", "workorder", 5, 21)
    (site,) = run("status")
    assert (site["machines_down"], site["open_orders"], site["outcome"]) == (
        1,
        3,
        "scheduled",
    )
