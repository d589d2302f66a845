"""Generator for a small, fully synthetic dataset of edge cases.

Site 1 is skewed: one machine produces a third of all rows, and one row is duplicated hundreds of
times. All machines at site 3 are down, site 4 has one machine for many orders, site 5 has no
orders, site 6 has no machines, and site 7 has only material events. Each site's latest event is
timed so that due dates tie with the fallback due time.
"""

import itertools
import random
from datetime import date, timedelta

from shiftloom.sources.feeds import (
    FEEDS,
    MACHINE,
    MATERIAL,
    OPERATOR,
    SCHEDULE,
    WORKORDER,
)
from tests.support import wire
from tests.support.datasets import at

_HOURS = 66
NOW = at(hours=_HOURS)

_MACHINES_PER_SITE = {1: 36, 2: 4, 3: 2, 4: 1, 5: 3}
_ORDERS_PER_SITE = {1: 90, 2: 14, 3: 5, 4: 60, 6: 4}
_EDGE_CASE_IDS = ["", "Ö-1", "Ｍ-2", "\U0001f527-3", "xM-M-4", "O-1 "]
_TYPES = ["CNC", "CNC", "Press", "Assembly", "Paint", "Weld", "cnc", "", "Fräse", None]


def write_edge_case_plant(dataset, seed):
    rng = random.Random(seed)
    for feed in FEEDS:
        rows = _generate_history(feed, rng)
        dataset.add_history(feed, rows[::2])
        dataset.add_history(feed, rows[1::2])
        dataset.add_messages(feed, _generate_messages(feed, rows, rng))
    return dataset


def _generate_history(feed, rng):
    count = {MACHINE: 1200, WORKORDER: 900, MATERIAL: 260, OPERATOR: 80, SCHEDULE: 500}[
        feed
    ]
    events = [
        _generate_event(feed, _random_past_time(feed, rng), rng) for _ in range(count)
    ]
    events += [
        _generate_run_end(row, rng) for row in events if row.get("status") == "running"
    ]
    events += _closing_events(feed)
    events += rng.sample(events, count // 30)
    rng.shuffle(events)
    rows = [
        {
            **row,
            "seq": 10**12 + 7 * n,
            "ingested_at": row[feed.time] + _random_delay(rng),
        }
        for n, row in enumerate(events)
    ]
    rows += rng.sample(rows, count // 30) + [rng.choice(rows)] * (count // 4)
    rng.shuffle(rows)
    return rows


def _random_past_time(feed, rng):
    if rng.random() < 0.01:
        return NOW - timedelta(days=90, seconds=rng.choice([-1, 0, 1, 90_000]))
    if feed is SCHEDULE:
        return NOW - timedelta(hours=rng.randrange(1, _HOURS, 4))
    # Low-cardinality hours and seconds produce many ties, bursts and events exactly at midnight.
    seconds = rng.choice([0, 0, 1, 14, 15, 16, 30, 59, 61, 1800])
    return at(seconds, hours=rng.randrange(_HOURS - 2))


def _random_delay(rng):
    return timedelta(seconds=rng.choice([0, 1, 2, 5, -600, 200_000]))


def _entity(prefix, counts_by_site, rng):
    if rng.random() < 0.3:
        return 1, f"{prefix}-0"
    site_id = rng.choices(
        list(counts_by_site), [count + 6 for count in counts_by_site.values()]
    )[0]
    return site_id, _random_entity_id(prefix, counts_by_site[site_id], rng)


def _random_entity_id(prefix, num_entities, rng):
    index = rng.randrange(num_entities)
    return _EDGE_CASE_IDS[index - 10] if 10 <= index < 16 else f"{prefix}-{index}"


def _generate_event(feed, event_time, rng):
    site_id, order_id = _entity("O", _ORDERS_PER_SITE, rng)
    if feed is MACHINE:
        site_id, machine_id = _entity("M", _MACHINES_PER_SITE, rng)
        status = rng.choices(
            ["running", "idle", "down", "Down", ""], [9, 7, 3, 1, 0.3]
        )[0]
        fields = {"machine_id": machine_id, "status": status}
        if status == "running":
            fields["type"] = "CNC" if machine_id == "M-0" else rng.choice(_TYPES)
        if status == "down":
            fields["reason"] = rng.choice(["worn_tool", 'door "B"\nopen', "", None])
            fields["expected_repair_min"] = rng.choice([20.5, 90.0, 0.0, -1.0, None])
    elif feed is WORKORDER:
        statuses = ["queued", "in_progress", "complete", "on_hold_by_qa", "Queued"]
        fields = {
            "order_id": order_id,
            "status": rng.choices(statuses, [8, 5, 3, 1, 1])[0],
            "priority": rng.choices(["normal", "rush", "RUSH", ""], [8, 3, 1, 1])[0],
        }
    elif feed is MATERIAL:
        nearby_dates = [
            NOW.date() + timedelta(days=days) for days in (-2, 0, 1, 2, 2, 3, 7)
        ]
        fields = {
            "order_id": order_id,
            "event": rng.choice(
                ["rush_escalation", "rush_escalation", "due_date_change", ""]
            ),
            "due_date": rng.choice(
                [*nearby_dates, None, None, date(1970, 1, 1), date(2099, 12, 31)]
            ),
        }
    elif feed is OPERATOR:
        fields = {
            "operator_id": f"OP-{rng.randrange(4)}",
            "shift": rng.choice(["A", "B", "a", ""]),
            "available": rng.random() < 0.7,
        }
    else:
        fields = {
            "order_id": order_id,
            "machine_id": _random_entity_id(
                "M", min(_MACHINES_PER_SITE.get(site_id, 0) + 1, 12), rng
            ),
            "end_minutes": rng.choice(
                [0, 1, 60, 120, 240, 600, 601, rng.randrange(600)]
            ),
            "tardy_minutes": rng.choice([0, 0, 5, 300, -1, 2**31 - 1]),
            "triggered_by": rng.choice(["machine_breakdown", "rush_order"]),
            "trigger_detail": rng.choice(["M-1", "", None, "ü" * 100]),
        }
    return {"site_id": site_id, **fields, feed.time: event_time}


def _generate_run_end(start_event, rng):
    return {
        "site_id": start_event["site_id"],
        "machine_id": start_event["machine_id"],
        "status": rng.choices(["idle", "down", "maintenance"], [8, 2, 1])[0],
        "event_time": start_event["event_time"]
        + timedelta(seconds=rng.randrange(1, 5400)),
    }


def _closing_events(feed):
    if feed is MACHINE:
        final_states = [
            (3, "M-0", "down", None),
            (3, "M-1", "down", None),
            (4, "M-0", "running", "Kiln"),
        ]
        columns = ("site_id", "machine_id", "status", "type")
        return [
            {**dict(zip(columns, state)), "event_time": NOW} for state in final_states
        ]
    if feed is MATERIAL:
        final_event = {
            "order_id": "O-999",
            "event": "rush_escalation",
            "event_time": NOW,
        }
        return [{"site_id": site_id, **final_event} for site_id in range(1, 8)]
    return []


def _generate_messages(feed, history, rng):
    # Generate bursts in the hours around midnight, when due dates approach and then pass.
    burst_starts = [NOW + timedelta(hours=hours) for hours in (0, 2, 5, 7)]
    offsets = [0, 0, 0.5, 3, 15, 15, 15.000001, 29.9, 30, 44, 45, 60, 200]
    arrival_times = sorted(
        rng.choice(burst_starts) + timedelta(seconds=rng.choice(offsets))
        for _ in range(240)
    )
    messages = []
    for msg_id, received_at in zip(itertools.count(500, 3), arrival_times):
        event_time = received_at - timedelta(hours=rng.choice([0, 0, 0, 0, 12, 50]))
        row = (
            rng.choice(history)
            if rng.random() < 0.1
            else _generate_event(feed, event_time, rng)
        )
        fields = {name: row.get(name) for name in feed.columns}
        if feed is WORKORDER:
            fields["due_date"] = rng.choice(["2025-03-20", "2025-02-30", None])
        if feed is MACHINE and rng.random() < 0.1:
            fields[rng.choice(list(fields))] = rng.choice(["soon", "", None])
        payload = wire.encode(feed, fields, rng.choice([None, *feed.avro_versions]))
        site_id = row["site_id"]
        random_value = rng.random()
        if random_value < 0.1 and messages:
            site_id, payload = (
                rng.choice(messages)[name] for name in ("site_id", "payload")
            )
        elif random_value < 0.25:
            payload = _corrupt_payload(payload, rng)
        messages.append(wire.raw_message(msg_id, received_at, payload, site_id))
    rng.shuffle(messages)
    return messages


def _corrupt_payload(payload, rng):
    offset = rng.randrange(len(payload))
    mutated = payload[:offset] + bytes([rng.randrange(256)]) + payload[offset + 1 :]
    return rng.choice(
        [None, b"", payload[:offset], mutated, mutated, mutated, payload + b"x"]
    )
