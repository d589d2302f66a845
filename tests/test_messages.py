"""Feed message decoding and encoding tests. All payloads, including corrupt ones, are synthetic."""

import json
import random
from datetime import date, datetime

import pytest

from shiftloom.functions import avro
from shiftloom.functions.times import parse_date, parse_time
from shiftloom.sources import kafka
from shiftloom.sources.feeds import (
    AVRO_FEEDS,
    FEEDS,
    MACHINE,
    OPERATOR,
    SCHEDULE,
    WORKORDER,
)
from shiftloom.sources.messages import decode
from tests.support import wire
from tests.support.datasets import assert_same_rows, at, select_columns, collect_rows

VALID_JSON = (
    '{"machine_id": "M-1", "status": "idle", "event_time": "2025-03-08T10:00:00Z"}'
)


def decode_payloads(inputs, feed, payloads):
    inputs.add_messages(
        feed, (wire.raw_message(n, at(), p) for n, p in enumerate(payloads))
    )
    return collect_rows(decode(inputs.tables.messages(feed), feed).orderBy("msg_id"))


def make_machine_json(**overrides):
    return json.dumps({**json.loads(VALID_JSON), **overrides})


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_decode_matches_reference_decoder(feed, dataset):
    actual = collect_rows(decode(dataset.tables.messages(feed), feed))
    columns = ["msg_id", "error_kind", *feed.columns]
    expected = [
        dict.fromkeys(columns) | row
        for row in wire.decode(feed, dataset.messages(feed))
    ]
    assert_same_rows(
        select_columns(actual, *columns), select_columns(expected, *columns)
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_fuzzed_payload_errors_match_reference_decoder(feed, odd_plant, inputs):
    rng = random.Random(2)
    valid_payloads = [
        row["payload"] for row in wire.decode_accepted(feed, odd_plant.messages(feed))
    ]
    fuzz_tokens = [
        b"",
        b"\\u",
        b"null",
        *(bytes([octet]) for octet in b'"\\{}[],: 1-.e\t\0\x80\xc3'),
    ]
    payloads = []
    for payload in rng.choices(valid_payloads, k=4000):
        start = rng.randrange(len(payload))
        payloads.append(
            payload[:start]
            + rng.choice(fuzz_tokens)
            + payload[start + rng.randrange(3) :]
        )
    actual = [row["error_kind"] for row in decode_payloads(inputs, feed, payloads)]
    assert actual == [
        row["error_kind"] for row in wire.decode(feed, inputs.messages(feed))
    ]


def test_parse_time_is_strict_and_normalizes_to_utc_seconds(spark):
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.999999999999Z": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T01:00:00+05:30": datetime(2024, 12, 31, 19, 30),
        "2024-02-29T23:00:00.5-23:59": datetime(2024, 3, 1, 22, 59),
        "1969-12-31T23:59:59.9": datetime(1969, 12, 31, 23, 59, 59),
        "2025-02-29T00:00:00": None,
        "2025-03-09T24:00:00": None,
        "2025-03-09T23:59:60": None,
        "2025-03-09T10:00": None,
        "2025-03-09T10:00:00.": None,
        "2025-03-09T10:00:00+0100": None,
        "2025-03-09T10:00:00\n": None,
        " 2025-03-09T10:00:00": None,
        "0000-01-01T00:00:00": None,
        "0001-01-01T00:00:00+01:00": None,
        "9999-12-31T23:59:59-01:00": None,
        "now": None,
        "": None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert dict(df.select("text", parse_time("text")).collect()) == cases


def test_parse_date_is_strict(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-2-28",
        "2025-02",
        "2025-02-28T00:00:00",
        "2025-02-28 ",
        "today",
        "",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert dict(df.select("text", parse_date("text")).collect()) == cases


def test_machine_payload_must_be_exactly_one_json_object(inputs):
    cases = {
        f" \n{VALID_JSON}\t": None,
        make_machine_json(status="", previous={"status": None}): None,
        make_machine_json(expected_repair_min=12): None,
        make_machine_json(expected_repair_min=None): None,
        f"{VALID_JSON} x": "bad_body",
        f"{VALID_JSON}]": "bad_body",
        f"{VALID_JSON}{VALID_JSON}": "bad_body",
        f"{VALID_JSON},{VALID_JSON}]": "bad_body",
        f"[{VALID_JSON}]": "bad_body",
        VALID_JSON[:-1]: "bad_body",
        VALID_JSON.replace('"', "'"): "bad_body",
        VALID_JSON.replace("M-1", "M-\\u03"): "bad_body",
        VALID_JSON.replace('idle"', "idle\\q"): "bad_body",
        "null": "bad_body",
        '"text"': "bad_body",
        " ": "bad_body",
        make_machine_json(expected_repair_min="12"): "bad_body",
        make_machine_json(expected_repair_min="NaN"): "bad_body",
        make_machine_json(expected_repair_min=""): "bad_body",
        make_machine_json(expected_repair_min=True): "bad_body",
        make_machine_json(expected_repair_min=[1]): "bad_body",
        make_machine_json(other=float("nan")): "bad_body",
        "{}": "missing_field",
        make_machine_json(machine_id=""): "missing_field",
        make_machine_json(status=None, event_time=""): "missing_field",
        VALID_JSON.replace("machine_id", "Machine_ID"): "missing_field",
        make_machine_json(event_time=1741428000): "bad_time",
        "": "empty",
    }
    rows = decode_payloads(inputs, MACHINE, [text.encode() for text in cases])
    assert dict(zip(cases, (row["error_kind"] for row in rows))) == cases


def test_json_values_in_string_fields_are_coerced_to_strings(inputs):
    payload = make_machine_json(machine_id=7, status=True, type=["a", 1], reason="ä\n")
    (row,) = decode_payloads(inputs, MACHINE, [payload.encode()])
    assert (row["machine_id"], row["status"], row["type"]) == ("7", "true", '["a",1]')
    assert row["reason"] == "ä\n"


def test_numbers_in_string_fields_are_preserved_verbatim(inputs):
    values = ["1.10", "1e2", "-0", "12345678901234567890.5", "1E+999"]
    values += ['[1.10,"2.50 \\"3"]', '{"a":1e2}']
    payloads = [
        VALID_JSON.replace('"M-1"', f'{value}, "type": "1.50"') for value in values
    ]
    rows = decode_payloads(inputs, MACHINE, [payload.encode() for payload in payloads])
    assert [(row["machine_id"], row["type"]) for row in rows] == [
        (v, "1.50") for v in values
    ]


def test_malformed_avro_is_classified_by_error_kind(inputs):
    fields = {"order_id": "O-1", "status": "queued", "priority": "", "event_time": at()}
    v1_payload = wire.encode(WORKORDER, fields, 21)
    v2_payload = wire.encode(WORKORDER, fields, 307)
    cases = {
        v1_payload + b"\xff trailing": None,
        v2_payload: None,
        None: "empty",
        b"\0\0\0\0": "bad_frame",
        b"\1" + v1_payload[1:]: "bad_frame",
        b"\0\xff\xff\xff\xfe" + v1_payload[5:]: "unknown_schema",
        v1_payload[:5]: "bad_body",
        v1_payload[:-1]: "bad_body",
        v2_payload[:-1]: "bad_body",
        v2_payload[:-1] + wire.encode_varint(2): "bad_body",
        v1_payload[:5] + wire.encode_varint(-3) + v1_payload[6:]: "bad_body",
        v1_payload[:5] + wire.encode_varint(2**62) + v1_payload[6:]: "bad_body",
        v1_payload[:5] + b"\x80" * 40: "bad_body",
        v1_payload.replace(b"O-1", b"O-\xff"): "bad_body",
        wire.encode(WORKORDER, {**fields, "order_id": ""}): "missing_field",
        wire.encode(WORKORDER, {**fields, "event_time": "soon"}): "bad_time",
    }
    rows = decode_payloads(inputs, WORKORDER, cases)
    assert dict(zip(cases, (row["error_kind"] for row in rows))) == cases


def test_decode_handles_batch_of_all_null_payloads(inputs):
    assert [
        row["error_kind"] for row in decode_payloads(inputs, OPERATOR, [None, None])
    ] == ["empty"] * 2


@pytest.mark.parametrize("feed", AVRO_FEEDS, ids=lambda feed: feed.name)
def test_avro_encoding_is_canonical_and_round_trips(spark, feed, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    schema_id = max(feed.avro_versions)
    strings = ["", "a", "ü" * 32, "\U0001f527", "x" * 9000]
    choices = {
        avro.AvroType.STRING: ("STRING", strings),
        avro.AvroType.OPTIONAL_STRING: ("STRING", [None, *strings]),
        avro.AvroType.INT: ("INT", [0, -1, 63, 64, -65, 8192, 2**31 - 1, -(2**31)]),
        avro.AvroType.BOOLEAN: ("BOOLEAN", [True, False]),
    }
    avro_schema = feed.avro_versions[schema_id]
    rows = [
        {n: rng.choice(choices[avro_type][1]) for n, avro_type in avro_schema.items()}
        for _ in range(80)
    ]
    spark_schema = ", ".join(
        f"{name} {choices[avro_type][0]}" for name, avro_type in avro_schema.items()
    )
    encoded_df = spark.createDataFrame(rows, spark_schema).select(
        avro.encode_record(schema_id, avro_schema).alias("payload")
    )
    decoded_rows = collect_rows(avro.decode_records(encoded_df, feed.avro_versions))
    assert [row["payload"] for row in decoded_rows] == [
        wire.encode(feed, r, schema_id) for r in rows
    ]
    assert select_columns(decoded_rows, *avro_schema) == rows


def test_messages_round_trip_through_kafka_records(odd_plant):
    messages = odd_plant.tables.messages(SCHEDULE)
    records = kafka.to_records(messages).selectExpr(
        "*",
        "monotonically_increasing_id() AS offset",
        "3 AS partition",
        "TIMESTAMP '2025-03-09 02:30:00.25Z' AS timestamp",
    )
    round_tripped = kafka.to_messages(records, default_site_id=9)
    assert round_tripped.dtypes == messages.dtypes
    columns = ["site_id", "msg_key", "payload"]
    assert_same_rows(
        select_columns(collect_rows(round_tripped), *columns),
        select_columns(odd_plant.messages(SCHEDULE), *columns),
    )
    assert round_tripped.first().received_at == datetime(2025, 3, 9, 2, 30, 0, 250_000)

    headerless_records = records.selectExpr(
        "* EXCEPT (headers)", "slice(headers, 1, 0) AS headers"
    )
    assert {
        row.site_id for row in kafka.to_messages(headerless_records, 9).collect()
    } == {9}
