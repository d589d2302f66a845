"""Brute-force reference implementations of planning and throttling over lists of rows."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np

from shiftloom.sources.feeds import MACHINE, MATERIAL, PLANT_FEEDS
from tests.support import wire
from tests.support.datasets import group_rows

CHANGEOVER = {"Press": 20, "Assembly": 10, "Paint": 25}
MINUTE = timedelta(minutes=1)


def in_order(events):
    """Sort history rows and decoded messages by ascending event time."""

    def sort_key(event):
        return (
            event["event_time"],
            "msg_id" in event,
            event.get("msg_id", event.get("seq")),
        )

    return sorted(events, key=sort_key)


def last_non_null(events, column):
    return next(
        (e[column] for e in reversed(in_order(events)) if e[column] is not None), None
    )


def mean_run_minutes(machine_history):
    """Return a function that maps a machine type to its mean run time in minutes."""
    runs = []
    for events in map(
        in_order, group_rows(machine_history, "site_id", "machine_id").values()
    ):
        for event, next_event in zip(events, events[1:]):
            if event["status"] == "running" and next_event["status"] in (
                "idle",
                "down",
            ):
                start, end = (
                    e["event_time"].replace(second=0) for e in (event, next_event)
                )
                runs.append({"type": event["type"], "minutes": (end - start) // MINUTE})
    means = {
        name: fmean(r["minutes"] for r in type_runs)
        for name, type_runs in group_rows(runs, "type").items()
    }
    means[None] = fmean(run["minutes"] for run in runs) if runs else 0
    return lambda machine_type: means.get(machine_type, means[None])


@dataclass
class SiteState:
    """Planning state of a single site, derived from its events."""

    now: datetime
    machines_known: int
    job_minutes: dict
    orders: list

    @classmethod
    def of(cls, machine_events, workorder_events, material_events, run_minutes):
        now = max(
            (
                e["event_time"]
                for e in machine_events + workorder_events + material_events
            ),
            default=None,
        )
        events_by_machine = group_rows(machine_events, "machine_id")
        job_minutes = {}
        for machine_id, events in events_by_machine.items():
            if last_non_null(events, "status") != "down":
                machine_type = last_non_null(events, "type")
                minutes = run_minutes(machine_type) + CHANGEOVER.get(machine_type, 15)
                job_minutes[machine_id] = max(1, round(minutes))
        materials_by_order = group_rows(material_events, "order_id")
        orders = [
            {
                "order_id": order_id,
                "weight": 3 if last_non_null(events, "priority") == "rush" else 1,
                "due_date": last_non_null(
                    materials_by_order.get(order_id, []), "due_date"
                ),
            }
            for order_id, events in group_rows(workorder_events, "order_id").items()
            if last_non_null(events, "status") in ("queued", "in_progress")
        ]
        return cls(now, len(events_by_machine), job_minutes, orders)

    def ranked(self, orders, now):
        def get_due_at(order):
            day = order["due_date"]
            return (
                datetime(day.year, day.month, day.day)
                if day
                else now + timedelta(hours=24)
            )

        orders_with_due_at = [
            {**order, "due_at": get_due_at(order)} for order in orders
        ]
        return sorted(
            orders_with_due_at, key=lambda o: (-o["weight"], o["due_at"], o["order_id"])
        )

    def selected(self, order_cap=30, horizon=600):
        return [
            {
                **o,
                "due_minutes": min(max((o["due_at"] - self.now) // MINUTE, 0), horizon),
            }
            for o in self.ranked(self.orders, self.now)[:order_cap]
        ]

    def slots(self, horizon=600):
        return sorted(
            (end, machine_id)
            for machine_id, duration in self.job_minutes.items()
            for end in range(duration, horizon + 1, duration)
        )

    def outcome(self, order_cap=30, horizon=600):
        if not self.orders or not self.machines_known:
            return "empty"
        if not self.job_minutes:
            return "no_machines"
        is_feasible = len(self.slots(horizon)) >= len(self.selected(order_cap))
        return "scheduled" if is_feasible else "infeasible"

    def least_cost(self, order_cap=30, horizon=600):
        if self.outcome(order_cap, horizon) != "scheduled":
            return None
        return least_cost(
            self.selected(order_cap, horizon), [end for end, _ in self.slots(horizon)]
        )


def build_site_states(events, run_minutes):
    """Build a SiteState for each site from the events of the three plant feeds."""
    events_by_site = [group_rows(rows, "site_id") for rows in events]
    return {
        site_id: SiteState.of(
            *(rows.get(site_id, []) for rows in events_by_site), run_minutes
        )
        for site_id in set().union(*events_by_site)
    }


def sites_from_history(dataset):
    events = [dataset.history(feed) for feed in PLANT_FEEDS]
    return build_site_states(events, mean_run_minutes(events[0]))


def load_events(dataset, until=datetime.max):
    """Load each plant feed's history rows and its valid messages received by ``until``."""
    received = (
        [m for m in dataset.messages(f) if m["received_at"] <= until]
        for f in PLANT_FEEDS
    )
    return [
        dataset.history(f) + wire.decode_accepted(f, messages)
        for f, messages in zip(PLANT_FEEDS, received)
    ]


def load_site_states(dataset, until=datetime.max):
    return build_site_states(
        load_events(dataset, until), mean_run_minutes(dataset.history(MACHINE))
    )


def cost(order, end):
    return order["weight"] * max(end - order["due_minutes"], 0)


def least_cost(orders, slot_ends):
    """Return the minimum cost of assigning orders to slots, using shortest augmenting paths."""
    costs = np.array(
        [[cost(order, end) for end in slot_ends] for order in orders], dtype=float
    )
    order_by_slot = {}
    for new_order in range(len(orders)):
        distance, predecessor = costs[new_order].copy(), np.full(len(slot_ends), -1)
        improved = True
        while improved:
            improved = False
            for slot, order in order_by_slot.items():
                new_distance = distance[slot] - costs[order, slot] + costs[order]
                is_shorter = new_distance < distance
                distance[is_shorter], predecessor[is_shorter] = (
                    new_distance[is_shorter],
                    slot,
                )
                improved |= is_shorter.any()
        slot = min(
            range(len(slot_ends)),
            key=lambda s: math.inf if s in order_by_slot else distance[s],
        )
        while predecessor[slot] >= 0:
            order_by_slot[slot], slot = (
                order_by_slot[predecessor[slot]],
                predecessor[slot],
            )
        order_by_slot[slot] = new_order
    return int(sum(costs[order, slot] for slot, order in order_by_slot.items()))


def disruptions(machine_messages, material_messages):
    trigger_rules = [
        (MACHINE, machine_messages, "status", "down", "machine_breakdown"),
        (MATERIAL, material_messages, "event", "rush_escalation", "rush_order"),
    ]
    return [
        {
            "triggered_by": triggered_by,
            "msg_id": row["msg_id"],
            "site_id": row["site_id"],
            "detail": "unknown" if row[feed.key] is None else row[feed.key],
            "received_at": row["received_at"],
        }
        for feed, messages, field, value, triggered_by in trigger_rules
        for row in wire.decode(feed, messages)
        if row.get(field) == value
    ]


def compute_triggers(all_disruptions, cooldown=timedelta(seconds=15)):
    rows = []
    for site_id, pending in group_rows(all_disruptions, "site_id").items():
        pending.sort(key=lambda d: (d["received_at"], d["triggered_by"], d["msg_id"]))
        cooldown_end = datetime.min
        while pending:
            fired_at = max(cooldown_end, pending[0]["received_at"])
            batch = [d for d in pending if d["received_at"] <= fired_at]
            pending, cooldown_end = pending[len(batch) :], fired_at + cooldown
            suffix = f" (+{len(batch) - 1} more disruption(s) during cooldown)"
            rows.append(
                {
                    "site_id": site_id,
                    "fired_at": fired_at,
                    "disruptions": len(batch),
                    "triggered_by": batch[-1]["triggered_by"],
                    "trigger_detail": batch[-1]["detail"] + suffix * (len(batch) > 1)
                    or None,
                }
            )
    return rows


def sites_at_triggers(dataset, run_minutes):
    """Yield each trigger with its point-in-time site state, fully recomputed per trigger."""
    histories = [group_rows(dataset.history(feed), "site_id") for feed in PLANT_FEEDS]
    accepted = [
        group_rows(wire.decode_accepted(f, dataset.messages(f)), "site_id")
        for f in PLANT_FEEDS
    ]
    for trigger in compute_triggers(
        disruptions(dataset.messages(MACHINE), dataset.messages(MATERIAL))
    ):
        known_events = [
            history.get(trigger["site_id"], [])
            + [
                m
                for m in messages.get(trigger["site_id"], [])
                if m["received_at"] <= trigger["fired_at"]
            ]
            for history, messages in zip(histories, accepted)
        ]
        yield trigger, SiteState.of(*known_events, run_minutes)


def replans(dataset):
    """Return each trigger with its replanning outcome."""
    rows = []
    for row, site in sites_at_triggers(
        dataset, mean_run_minutes(dataset.history(MACHINE))
    ):
        rows.append(row)
        row["outcome"] = site.outcome()
        row["orders_published"] = (
            len(site.selected()) if row["outcome"] == "scheduled" else 0
        )
        row["weighted_tardiness"] = site.least_cost()
    return rows
