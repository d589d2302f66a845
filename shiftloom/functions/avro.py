"""Encode and decode flat Avro records in the schema registry wire format.

A payload is a zero magic byte, a four-byte big-endian schema id and one Avro binary record.
Spark's Avro functions require an extra package, so this module implements a vectorized codec that
processes each Arrow batch field by field. Malformed records are flagged and never raise.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

HEADER_BYTES = 5


class AvroType(Enum):
    """The Avro types that the feeds use."""

    STRING = "string"
    OPTIONAL_STRING = "union of null and string"
    INT = "int"
    BOOLEAN = "boolean"


RecordSchema = Mapping[str, AvroType]

# The UDF returns strings as payload spans, so their bytes cross the JVM/Python boundary only once.
_TEXT_SPAN = "STRUCT<start BIGINT, size BIGINT>"
_SCANNED_TYPES = {
    AvroType.STRING: _TEXT_SPAN,
    AvroType.OPTIONAL_STRING: _TEXT_SPAN,
    AvroType.INT: "INT",
    AvroType.BOOLEAN: "BOOLEAN",
}


def extract_schema_id(payload: str) -> Column:
    """Extract the unsigned schema id from a payload, or null if it has no valid header."""
    return F.expr(
        f"""IF(length({payload}) >= {HEADER_BYTES} AND substr({payload}, 1, 1) = X'00',
               bigint(conv(hex(substr({payload}, 2, 4)), 16, 10)), NULL)"""
    )


def decode_records(
    messages: DataFrame, schemas: Mapping[int, RecordSchema]
) -> DataFrame:
    """Decode ``payload``, adding ``schema_id``, the record's fields and an ``is_readable`` flag.

    ``schemas`` maps schema ids to record schemas; longer schemas must extend the shorter ones.
    Fields missing from a message's schema version are null. Field values are undefined unless
    ``is_readable`` is true. Trailing bytes after the record are ignored.
    """
    fields = max(schemas.values(), key=len)
    scanned_schema = ", ".join(
        f"{name} {_SCANNED_TYPES[avro_type]}" for name, avro_type in fields.items()
    )

    @F.arrow_udf(f"{scanned_schema}, is_whole BOOLEAN")
    def scan_batch(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        cursor = _BatchCursor(payloads, np.isin(ids, list(schemas)))
        columns = []
        for name, avro_type in fields.items():
            ids_with_field = [
                schema_id for schema_id, schema in schemas.items() if name in schema
            ]
            columns.append(cursor.read(avro_type, np.isin(ids, ids_with_field)))
        return pa.StructArray.from_arrays(
            [*columns, cursor.intact], [*fields, "is_whole"]
        )

    field_exprs, checks = [], ["_scan.is_whole"]
    for name, avro_type in fields.items():
        expr = f"_scan.{name}"
        if _SCANNED_TYPES[avro_type] == _TEXT_SPAN:
            expr = f"string(substr(payload, int({expr}.start) + 1, int({expr}.size)))"
            checks.append(f"is_valid_utf8({expr}) IS NOT FALSE")
        field_exprs.append(f"{expr} AS {name}")
    return (
        messages.withColumn("schema_id", extract_schema_id("payload"))
        .withColumn("_scan", scan_batch("payload", "schema_id"))
        .selectExpr(
            *messages.columns,
            "schema_id",
            *field_exprs,
            f"{' AND '.join(checks)} AS is_readable",
        )
    )


def encode_record(schema_id: int, schema: RecordSchema) -> Column:
    """Encode the columns named in ``schema`` as an Avro record with a schema registry header."""
    header = b"\0" + schema_id.to_bytes(HEADER_BYTES - 1, "big")

    @F.arrow_udf("BINARY")
    def encode_batch(rows: pa.Array) -> pa.Array:
        return _concat(
            header,
            *(
                _encode(rows.field(name), avro_type)
                for name, avro_type in schema.items()
            ),
        )

    return encode_batch(F.struct(*schema))


class _BatchCursor:
    """Tracks a read offset per payload in a batch; ``intact`` marks those with no errors so far."""

    def __init__(self, payloads: pa.Array, has_known_schema: np.ndarray) -> None:
        payloads = payloads.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = payloads.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        self._data = np.frombuffer(data_buffer or b"", np.uint8)
        self._start, self._end = offsets[:-1], offsets[1:]
        self._at = self._start + HEADER_BYTES
        self.intact = has_known_schema

    def read(self, avro_type: AvroType, row_mask: np.ndarray) -> pa.Array:
        """Read the next value where ``row_mask`` is set; other rows are null and do not advance."""
        if avro_type is AvroType.BOOLEAN:
            byte_values = self._octets(row_mask)
            self.intact &= byte_values <= 1
            return pa.array(byte_values == 1, mask=~row_mask)
        if avro_type is AvroType.INT:
            return pa.array(self._ints(row_mask), pa.int32(), mask=~row_mask)
        if avro_type is AvroType.OPTIONAL_STRING:
            union_indices = self._ints(row_mask)
            self.intact &= (union_indices == 0) | (union_indices == 1)
            row_mask = union_indices == 1
        sizes = self._ints(row_mask)
        self.intact &= (sizes >= 0) & (sizes <= self._end - self._at)
        starts = self._at - self._start
        self._at += sizes
        null_mask = pa.array(~(row_mask & self.intact))
        return pa.StructArray.from_arrays(
            [starts, sizes], ["start", "size"], mask=null_mask
        )

    def _octets(self, row_mask: np.ndarray) -> np.ndarray:
        self.intact &= ~row_mask | (self._at < self._end)
        should_read = row_mask & self.intact
        byte_values = np.zeros(len(should_read), np.uint64)
        byte_values[should_read] = self._data[self._at[should_read]]
        self._at += should_read
        return byte_values

    def _ints(self, row_mask: np.ndarray) -> np.ndarray:
        """Read zigzag varints, flagging a payload as malformed if its value overflows 32 bits."""
        bits = np.zeros(len(row_mask), np.uint64)
        for shift in range(0, 64, 7):
            byte_values = self._octets(row_mask)
            bits |= (byte_values & 0x7F) << min(shift, 35)
            row_mask = byte_values >= 0x80
            if not row_mask.any():
                break
        self.intact &= ~row_mask & (bits < 1 << 32)
        bits = np.where(self.intact, bits, 0).astype(np.int64)
        return (bits >> 1) ^ -(bits & 1)


def _encode(values: pa.Array, avro_type: AvroType) -> pa.Array:
    if avro_type is AvroType.OPTIONAL_STRING:
        return _concat(b"\2", _encode(values, AvroType.STRING)).fill_null(b"\0")
    if avro_type is AvroType.STRING:
        return _concat(
            _encode(pc.binary_length(values), AvroType.INT), values.cast(pa.binary())
        )
    if avro_type is AvroType.BOOLEAN:
        return pc.if_else(values, b"\1", b"\0")
    # Lengths and minutes have low cardinality, so encode only the distinct values in each batch.
    dict_array = values.dictionary_encode()
    varints = pa.array(
        map(_encode_varint, dict_array.dictionary.to_pylist()), pa.binary()
    )
    return varints.take(dict_array.indices)


def _encode_varint(number: int) -> bytes:
    bits = (number << 1) ^ (number >> 63)
    buffer = bytearray()
    while bits >= 0x80:
        buffer.append(bits & 0x7F | 0x80)
        bits >>= 7
    return bytes([*buffer, bits])


def _concat(*parts: bytes | pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
