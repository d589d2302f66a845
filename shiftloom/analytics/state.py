"""The current state of machines, orders and operators, and each site's planning time.

An entity's state is a set of *facts*, such as its latest status or its last known type. Each fact
is a struct that starts with the ordering columns of its source event, so ``max`` selects the
latest one. This allows partial aggregation before the shuffle, and gives the same result for
history rows, live messages and stored state, regardless of input order or duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.selection import get_latest_per_key
from shiftloom.sources.feeds import (
    MACHINE,
    MATERIAL,
    OPERATOR,
    PLANT_FEEDS,
    WORKORDER,
    Feed,
)
from shiftloom.sources.tables import HistorySource

SITE_KEY = ["site_id"]
MACHINE_KEY = ["site_id", "machine_id"]
ORDER_KEY = ["site_id", "order_id"]

IS_OPEN = "status IN ('queued', 'in_progress')"

# Most orders never get a due date. They default to this long after the site's planning time.
FALLBACK_DUE_HOURS = 24

# Ties on event_time are broken in favor of messages over history rows, then by latest arrival.
_EVENT_ORDER_COLUMNS = "event_time, is_message, seq"


class PlantHistory(NamedTuple):
    """The three history tables used for planning."""

    machines: DataFrame
    workorders: DataFrame
    materials: DataFrame

    @classmethod
    def of(cls, source: HistorySource) -> PlantHistory:
        """Read the current history tables from ``source``."""
        return cls(*(source.history(feed) for feed in PLANT_FEEDS))


@dataclass(frozen=True)
class EntityState:
    """Defines how the events of one entity type are aggregated into its state."""

    name: str
    keys: list[str]
    facts: Mapping[Feed, Mapping[str, str]]
    """SQL expression for each fact, per feed; null if the event does not report the fact."""
    view: tuple[str, ...]
    """Select expressions that flatten the facts into top-level columns."""
    recurring: tuple[str, ...] = ()
    """All event columns the facts read, if low-cardinality per entity; used to deduplicate."""

    @property
    def fact_names(self) -> list[str]:
        """The non-key columns of the state."""
        return list(
            dict.fromkeys(name for facts in self.facts.values() for name in facts)
        )

    def from_history(self, *histories: DataFrame) -> DataFrame:
        """Build the state from the history tables of the entity's feeds."""
        if self.recurring:
            histories = [
                get_latest_per_key(df, [*self.keys, *self.recurring])
                for df in histories
            ]
        return self.from_events(*histories)

    def from_events(self, *histories: DataFrame) -> DataFrame:
        """Like :meth:`from_history`, but for rows that are already deduplicated."""
        fact_dfs = (
            self._reported(feed, events.selectExpr("*", "false AS is_message"))
            for feed, events in zip(self.facts, histories, strict=True)
        )
        return self.combine(union_by_name(fact_dfs))

    def from_messages(self, messages: DataFrame) -> DataFrame:
        """Extract facts and ``received_at`` from the valid decoded messages for this entity."""
        valid_messages = messages.filter("error_kind IS NULL").selectExpr(
            "*", "true AS is_message", "msg_id AS seq"
        )
        return union_by_name(
            self._reported(
                feed, valid_messages.filter(f"feed = '{feed.name}'"), "received_at"
            )
            for feed in self.facts
        )

    def combine(self, facts: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate to the latest value of each fact per entity."""
        agg_exprs = [F.expr(f"max({name}) AS {name}") for name in self.fact_names]
        return facts.groupBy(*self.keys, *extra_keys).agg(*agg_exprs)

    def current(self, state: DataFrame, *extra_columns: str) -> DataFrame:
        """Flatten the state into top-level columns, dropping entities with a null ``report``."""
        return state.filter("report IS NOT NULL").selectExpr(
            *self.keys, *self.view, *extra_columns
        )

    def _reported(
        self, feed: Feed, events: DataFrame, *extra_columns: str
    ) -> DataFrame:
        fact_exprs = [f"{expr} AS {name}" for name, expr in self.facts[feed].items()]
        return events.selectExpr(*self.keys, *fact_exprs, *extra_columns)


MACHINES = EntityState(
    name="machines",
    keys=MACHINE_KEY,
    facts={
        MACHINE: {
            "report": f"struct({_EVENT_ORDER_COLUMNS}, status)",
            # Only some events carry the type, so it usually comes from an earlier event.
            "typing": f"IF(type IS NULL, NULL, struct({_EVENT_ORDER_COLUMNS}, type))",
        }
    },
    view=("report.status", "typing.type", "report.event_time"),
    recurring=("status", "type"),
)

ORDERS = EntityState(
    name="orders",
    keys=ORDER_KEY,
    facts={
        WORKORDER: {
            "report": f"struct({_EVENT_ORDER_COLUMNS}, status, priority)",
            "seen_at": "event_time",
        },
        MATERIAL: {
            "deadline": f"IF(due_date IS NULL, NULL, struct({_EVENT_ORDER_COLUMNS}, due_date))",
            "seen_at": "event_time",
        },
    },
    view=("report.status", "report.priority", "deadline.due_date", "report.event_time"),
)

OPERATORS = EntityState(
    name="operators",
    keys=["site_id", "operator_id"],
    facts={OPERATOR: {"report": f"struct({_EVENT_ORDER_COLUMNS}, shift, available)"}},
    view=("report.shift", "report.available", "report.event_time"),
)


def get_current_machines(machine_history: DataFrame) -> DataFrame:
    """Return each machine's latest ``status`` and ``event_time``, and its last known ``type``."""
    return MACHINES.current(MACHINES.from_history(machine_history))


def get_current_operators(operator_history: DataFrame) -> DataFrame:
    """Return each operator's latest ``shift``, ``available`` flag and ``event_time``."""
    return OPERATORS.current(OPERATORS.from_history(operator_history))


def open_orders(workorder_history: DataFrame, material_history: DataFrame) -> DataFrame:
    """Return queued and in-progress orders with their priority and last known ``due_date``."""
    orders = ORDERS.current(ORDERS.from_history(workorder_history, material_history))
    return orders.filter(IS_OPEN).drop("event_time")


def get_site_planning_time(plant: PlantHistory) -> DataFrame:
    """Return each site's latest event time as ``now``, so replays plan the same as live runs."""
    event_times = union_by_name(
        history.select("site_id", "event_time") for history in plant
    )
    return event_times.groupBy("site_id").agg(F.expr("max(event_time) AS now"))


def with_due_time(orders: DataFrame) -> DataFrame:
    """Replace ``due_date`` with ``due_at`` and ``has_real_due_date``. Requires a ``now`` column."""
    fallback = f"now + INTERVAL {FALLBACK_DUE_HOURS} HOURS"
    return orders.selectExpr(
        "* EXCEPT (due_date)",
        f"coalesce(CAST(due_date AS TIMESTAMP_NTZ), {fallback}) AS due_at",
        "due_date IS NOT NULL AS has_real_due_date",
    )


def get_current_orders(plant: PlantHistory) -> DataFrame:
    """Return the rows of :func:`open_orders` with their due time and their site's ``now``."""
    orders = open_orders(plant.workorders, plant.materials)
    return with_due_time(join_lookup(orders, get_site_planning_time(plant), SITE_KEY))
