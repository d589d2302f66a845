"""Pure-Python, per-message encoders and decoders for the feeds' wire formats."""

import io
import json
import re
from datetime import date, datetime, timezone

from shiftloom.functions.avro import AvroType
from shiftloom.sources.feeds import MACHINE

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)


def encode_varint(value):
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    groups = [
        zigzag >> shift & 127 for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([group + 128 for group in groups[:-1]] + groups[-1:])


def encode(feed, fields, schema_id=None):
    """Serialize event fields to a payload. Dates and timestamps may be objects or strings."""
    fields = {k: v.isoformat() if isinstance(v, date) else v for k, v in fields.items()}
    if feed is MACHINE:
        return json.dumps(fields).encode()
    schema_id = schema_id or min(feed.avro_versions)
    payload = b"\0" + schema_id.to_bytes(4, "big")
    for name, avro_type in feed.avro_versions[schema_id].items():
        value = fields.get(name)
        if avro_type is AvroType.OPTIONAL_STRING:
            payload += encode_varint(int(value is not None))
        if avro_type is AvroType.INT:
            payload += encode_varint(value)
        elif avro_type is AvroType.BOOLEAN:
            payload += bytes([value])
        elif avro_type is AvroType.STRING or value is not None:
            encoded = (value or "").encode()
            payload += encode_varint(len(encoded)) + encoded
    return payload


def raw_message(msg_id, received_at, payload, site_id=1):
    return {
        "msg_id": msg_id,
        "site_id": site_id,
        "received_at": received_at,
        "payload": payload,
    }


def message(feed, msg_id, received_at, site_id=1, **fields):
    """Build a valid message. The event time defaults to ``received_at``."""
    payload = encode(feed, {feed.time: received_at, **fields})
    return raw_message(msg_id, received_at, payload, site_id)


def decode(feed, messages):
    """Return each message with its successfully decoded fields and its ``error_kind``."""
    return [
        {**row, "feed": feed.name, **_decode(feed, row["payload"])} for row in messages
    ]


def decode_accepted(feed, messages):
    return [row for row in decode(feed, messages) if row["error_kind"] is None]


def _decode(feed, payload):
    if not payload:
        return {"error_kind": "empty"}
    if feed is not MACHINE:
        if len(payload) < 5 or payload[0] != 0:
            return {"error_kind": "bad_frame"}
        if int.from_bytes(payload[1:5], "big") not in feed.avro_versions:
            return {"error_kind": "unknown_schema"}
    try:
        fields = _read_json(payload) if feed is MACHINE else _read_avro(feed, payload)
    except ValueError:
        return {"error_kind": "bad_body"}
    fields[feed.time] = _parse_time(fields[feed.time])
    fields["due_date"] = _parse_date(fields.get("due_date"))
    if type(fields.get("expected_repair_min")) not in (type(None), float):
        return {**fields, "expected_repair_min": None, "error_kind": "bad_body"}
    if not fields[feed.key] or fields.get("status", "") is None:
        return {**fields, "error_kind": "missing_field"}
    return {**fields, "error_kind": None if fields[feed.time] else "bad_time"}


def _read_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    parsed = json.loads(payload.decode(), parse_constant=reject_constant)
    if not isinstance(parsed, dict):
        raise ValueError("not an object")
    fields = {}
    for name, sql_type in MACHINE.columns.items():
        value = parsed.get(name)
        if sql_type == "DOUBLE":
            fields[name] = float(value) if type(value) is int else value
        elif value is None or isinstance(value, str):
            fields[name] = value
        else:
            fields[name] = json.dumps(value, separators=(",", ":"))
    return fields


def _read_avro(feed, payload):
    body = io.BytesIO(payload[5:])

    def read_bytes(size):
        data = body.read(size)
        if len(data) != size:
            raise ValueError("cut short")
        return data

    def read_varint():
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = read_bytes(1)[0]
            zigzag += (byte & 127) << shift
            if byte < 128 and zigzag < 2**32:
                return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
            if byte < 128:
                break
        raise ValueError("too large")

    def parse_bool(value):
        if value not in (0, 1):
            raise ValueError("neither 0 nor 1")
        return bool(value)

    readers = {
        AvroType.STRING: lambda: read_bytes(read_varint()).decode(),
        AvroType.OPTIONAL_STRING: lambda: (
            read_bytes(read_varint()).decode() if parse_bool(read_varint()) else None
        ),
        AvroType.INT: read_varint,
        AvroType.BOOLEAN: lambda: parse_bool(read_bytes(1)[0]),
    }
    schema_id = int.from_bytes(payload[1:5], "big")
    fields = {
        name: readers[avro_type]()
        for name, avro_type in feed.avro_versions[schema_id].items()
    }
    return {**fields, "schema_id": schema_id}


def _parse_time(text):
    if not _TIMESTAMP_PATTERN.fullmatch(text or ""):
        return None
    try:
        parsed = datetime.fromisoformat(
            re.sub(r"\.\d+", "", text).replace("Z", "+00:00")
        )
        return (
            parsed.astimezone(timezone.utc).replace(tzinfo=None)
            if parsed.tzinfo
            else parsed
        )
    except (ValueError, OverflowError):
        return None


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None
