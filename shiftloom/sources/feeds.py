"""Column types and wire schemas for the five factory feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from shiftloom.functions.avro import RecordSchema, AvroType

MESSAGE_SCHEMA = "msg_id BIGINT, site_id BIGINT, received_at TIMESTAMP_NTZ, msg_key STRING, payload BINARY"

SchemaIds = Mapping[str, Mapping[int, int]]
"""Per feed name, a mapping from additional schema registry IDs to built-in schema IDs."""


@dataclass(frozen=True, eq=False)
class Feed:
    """An event feed definition. Entities are keyed by ``site_id`` and the ``key`` column."""

    name: str
    key: str
    time: str
    columns: Mapping[str, str]
    """The SQL type of every stored event field."""
    avro_versions: Mapping[int, RecordSchema] = field(default_factory=dict)
    """Avro record schemas by schema registry ID; empty for a JSON feed."""
    required: tuple[str, ...] = ()
    """Required message fields in addition to the key and timestamp."""

    def with_schema_ids(self, schema_ids: SchemaIds) -> Feed:
        """Return a copy of the feed that also accepts deployment-specific schema registry IDs."""
        id_aliases = schema_ids.get(self.name, {})
        if unknown_ids := set(id_aliases.values()).difference(self.avro_versions):
            raise ValueError(
                f"the {self.name} feed has no schema with id {min(unknown_ids)}"
            )
        versions = {
            alias_id: self.avro_versions[builtin_id]
            for alias_id, builtin_id in id_aliases.items()
        }
        return replace(self, avro_versions={**self.avro_versions, **versions})

    @property
    def history_columns(self) -> list[str]:
        """The columns of the feed's history table, in order."""
        return ["seq", "site_id", *self.columns, "ingested_at"]

    @property
    def history_schema(self) -> str:
        """The DDL schema of the feed's history table; ``seq`` is the arrival sequence number."""
        fields = ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )
        return f"seq BIGINT, site_id BIGINT, {fields}, ingested_at TIMESTAMP_NTZ"


def _string_fields(*names: str) -> dict[str, AvroType]:
    return dict.fromkeys(names, AvroType.STRING)


MACHINE = Feed(
    name="machine",
    key="machine_id",
    time="event_time",
    columns={
        "machine_id": "STRING",
        "status": "STRING",
        "type": "STRING",
        "reason": "STRING",
        "expected_repair_min": "DOUBLE",
        "event_time": "TIMESTAMP_NTZ",
    },
    required=("status",),
)

_WORKORDER_RECORD = _string_fields("order_id", "status", "priority", "event_time")

WORKORDER = Feed(
    name="workorder",
    key="order_id",
    time="event_time",
    columns={
        "order_id": "STRING",
        "status": "STRING",
        "priority": "STRING",
        "event_time": "TIMESTAMP_NTZ",
    },
    avro_versions={
        21: _WORKORDER_RECORD,
        307: {**_WORKORDER_RECORD, "due_date": AvroType.OPTIONAL_STRING},
    },
)

MATERIAL = Feed(
    name="material",
    key="order_id",
    time="event_time",
    columns={
        "order_id": "STRING",
        "event": "STRING",
        "due_date": "DATE",
        "event_time": "TIMESTAMP_NTZ",
    },
    avro_versions={22: _string_fields("order_id", "event", "due_date", "event_time")},
)

OPERATOR = Feed(
    name="operator",
    key="operator_id",
    time="event_time",
    columns={
        "operator_id": "STRING",
        "shift": "STRING",
        "available": "BOOLEAN",
        "event_time": "TIMESTAMP_NTZ",
    },
    avro_versions={
        23: {
            "operator_id": AvroType.STRING,
            "shift": AvroType.STRING,
            "available": AvroType.BOOLEAN,
            "event_time": AvroType.STRING,
        }
    },
)

SCHEDULE_SCHEMA_ID = 24

SCHEDULE = Feed(
    name="schedule",
    key="order_id",
    time="solved_at",
    columns={
        "order_id": "STRING",
        "machine_id": "STRING",
        "end_minutes": "INT",
        "tardy_minutes": "INT",
        "triggered_by": "STRING",
        "trigger_detail": "STRING",
        "solved_at": "TIMESTAMP_NTZ",
    },
    avro_versions={
        SCHEDULE_SCHEMA_ID: {
            "order_id": AvroType.STRING,
            "machine_id": AvroType.STRING,
            "end_minutes": AvroType.INT,
            "tardy_minutes": AvroType.INT,
            "triggered_by": AvroType.STRING,
            "trigger_detail": AvroType.OPTIONAL_STRING,
            "solved_at": AvroType.STRING,
        }
    },
)

FEEDS = (MACHINE, WORKORDER, MATERIAL, OPERATOR, SCHEDULE)
AVRO_FEEDS = tuple(feed for feed in FEEDS if feed.avro_versions)

# Feeds that supply plant state to the planner; their latest event time is the planning time.
PLANT_FEEDS = (MACHINE, WORKORDER, MATERIAL)
