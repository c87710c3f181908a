"""The cleaning rules. Every payload here is made up, and many are corrupted on purpose."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from tests.support import create_df, make_message, collect_records
from tillstream.schemas import RAW_EVENTS, TOPIC_MESSAGES
from tillstream.sources.payloads import get_valid_events, decode, refused

MINIMAL_PAYLOAD = {
    "event_type": "search",
    "user_id": "u1",
    "timestamp": "2026-01-02T03:04:05Z",
}
EVENT_TIME = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
MINIMAL_JSON = json.dumps(MINIMAL_PAYLOAD)

# Each case pairs overrides to the minimal payload with the expected column values.
NORMALIZATION_CASES = {
    "defaults": (
        {},
        {
            "referrer": "direct",
            "device": "unknown",
            "price": 0.0,
            "event_id": "",
            "url": None,
        },
    ),
    "explicit nulls": (
        dict.fromkeys(["referrer", "device", "price", "user_id", "session_id"]),
        {
            "referrer": None,
            "device": "",
            "price": None,
            "user_id": "",
            "session_id": "",
        },
    ),
    "null as a word": ({"url": "/null"}, {"referrer": "direct", "price": 0.0}),
    "nested keys": (
        {"extra": {"price": None, "url": "/x"}},
        {"price": 0.0, "url": None},
    ),
    "keys that the parser uses": ({"end": 1, "damaged": "x"}, {"user_id": "u1"}),
    "keys in another case": ({"Device": "tv"}, {"device": "unknown"}),
    "type is lower-cased only": (
        {"event_type": " CheckOut "},
        {"event_type": " checkout "},
    ),
    "type of digits": ({"event_type": "5"}, {"event_type": "5"}),
    "empty type": ({"event_type": ""}, {"event_type": ""}),
    "time is cut": (
        {"timestamp": "2026-01-02T03:04:05.123999999+00:00"},
        {"timestamp": EVENT_TIME + timedelta(milliseconds=123)},
    ),
    "time before 1970": (
        {"timestamp": "1969-12-31T23:59:59.9999Z"},
        {"timestamp": datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)},
    ),
    "zone offset": (
        {"timestamp": "2026-01-01T21:34:05-05:30"},
        {"timestamp": EVENT_TIME},
    ),
    "price as text": ({"price": "-12.5"}, {"price": -12.5}),
    "price with exponent": ({"price": 1e21}, {"price": 1e21}),
    "non-strings become JSON text": (
        {"user_id": 5, "brand": True, "url": {"z": 1, "a": [2.5]}},
        {"user_id": "5", "brand": "true", "url": '{"z":1,"a":[2.5]}'},
    ),
}
REJECTION_CASES = {
    "bad_json": [
        None,
        "",
        " ",
        "nope",
        MINIMAL_JSON[:-1],
        MINIMAL_JSON + " x",
        MINIMAL_JSON + MINIMAL_JSON,
        f"{MINIMAL_JSON},{MINIMAL_JSON}",
    ]
    + [
        MINIMAL_JSON + "]",
        MINIMAL_JSON + "}",
        "[" + MINIMAL_JSON,
        MINIMAL_JSON[:-1] + ",}",
        MINIMAL_JSON + "\f",
    ]
    + [MINIMAL_JSON.replace('"', "'"), MINIMAL_JSON.encode().replace(b"u1", b"\xff")],
    "not_object": ["null", "[]", f"[{MINIMAL_JSON}]", "5", '""', "true"],
    "missing_required": [
        "{}",
        " { }\n",
        MINIMAL_JSON.replace("user_id", "User_Id"),
        {"event": MINIMAL_PAYLOAD},
    ],
    "bad_event_type": [
        MINIMAL_PAYLOAD | {"event_type": value} for value in (None, 5, True, ["a"], {})
    ],
    "bad_timestamp": [
        MINIMAL_PAYLOAD | {"timestamp": value}
        for value in (None, 2024, "2024", "2026-01-02T03:04:05", "2026-02-30T00:00:00Z")
        + ("2026-01-02 03:04:05Z", "2026-01-02T24:00:00Z", "2026-01-02T03:04:05Z\n")
    ],
    "bad_price": [
        MINIMAL_PAYLOAD | {"price": value}
        for value in ("", "NaN", "1,5", "1e3", " 7", "7d", True, [1])
    ],
}


def decode_all(spark, payloads):
    rows = [make_message(payload, offset) for offset, payload in enumerate(payloads)]
    return decode(create_df(spark, TOPIC_MESSAGES, rows))


@pytest.fixture(scope="module")
def cleaned(spark):
    decoded_df = decode_all(
        spark,
        [MINIMAL_PAYLOAD | overrides for overrides, _ in NORMALIZATION_CASES.values()],
    )
    case_names = list(NORMALIZATION_CASES)
    return {
        case_names[row["msg_offset"]]: row
        for row in collect_records(get_valid_events(decoded_df, "msg_offset"))
    }


@pytest.mark.parametrize("case", NORMALIZATION_CASES)
def test_valid_payload_is_normalized(cleaned, case):
    _, expected = NORMALIZATION_CASES[case]
    assert {column: cleaned[case][column] for column in expected} == expected


@pytest.mark.parametrize("reason", REJECTION_CASES)
def test_rejected_payload_is_preserved_with_its_reason(spark, reason):
    rows = collect_records(
        refused(decode_all(spark, REJECTION_CASES[reason])).orderBy("msg_offset")
    )

    expected = [
        (reason, make_message(payload)["payload"])
        for payload in REJECTION_CASES[reason]
    ]
    assert [(row["reason"], row["payload"]) for row in rows] == expected


def test_pathological_payloads_do_not_fail_the_job(spark):
    expected_reasons = {
        "[" * 50_000: "bad_json",
        "[" * 900 + "]" * 900: "not_object",
        MINIMAL_JSON.replace('"search"', "[" * 900 + "]" * 900): "bad_event_type",
        MINIMAL_JSON[:-1] + ', "price": 1e999999999}': "bad_price",
        json.dumps(MINIMAL_PAYLOAD | {"price": "9" * 5000}): "bad_price",
        json.dumps(MINIMAL_PAYLOAD | {"price": 10**60}): None,
        MINIMAL_JSON.replace("05Z", f"05.{'1' * 5000}Z"): None,
        MINIMAL_JSON.replace("05Z", "05+99:99"): "bad_timestamp",
        MINIMAL_JSON.replace("u1", "null" * 1_000_000): None,
    }

    rows = collect_records(
        decode_all(spark, expected_reasons).orderBy("msg_offset").select("reason")
    )

    assert [row["reason"] for row in rows] == list(expected_reasons.values())


def test_numbers_in_string_columns_are_stored_verbatim(spark):
    json_literals = [
        "1.50",
        "1e3",
        "12345678.5",
        "1e400",
        "-0",
        "0.1234567890123456789",
        '[1.0,{"a":2E1}]',
    ]
    lookalike_fields = {"extra": {"user_id": 1.5}, "url": 'say "1.50" \\'}
    payloads = [
        json.dumps(lookalike_fields | MINIMAL_PAYLOAD).replace('"u1"', literal)
        for literal in json_literals
    ]

    rows = collect_records(decode_all(spark, payloads).orderBy("msg_offset"))

    assert [row["user_id"] for row in rows] == json_literals
    assert {row["url"] for row in rows} == {lookalike_fields["url"]}


def test_whitespace_around_a_payload_is_allowed(spark):
    assert (
        get_valid_events(decode_all(spark, [f" \n{MINIMAL_JSON}\t \r\n"])).count() == 1
    )


def test_processed_at_is_current_time_and_envelope_fields_are_dropped(spark):
    start_time = datetime.now(UTC) - timedelta(milliseconds=1)
    payload = MINIMAL_PAYLOAD | {"processed_at": "2001-01-01T00:00:00Z", "offset": 3}

    (row,) = collect_records(get_valid_events(decode_all(spark, [payload])))

    assert list(row) == list(RAW_EVENTS)
    assert start_time <= row["processed_at"] <= datetime.now(UTC)
    assert row["processed_at"].microsecond % 1000 == 0


def test_fuzzed_payload_reject_reasons_match_strict_parser(spark):
    rng = Random(3)
    valid_json = json.dumps(
        MINIMAL_PAYLOAD | {"price": 12.5, "url": 'я\n"', "extra": {"a": [None, "b"]}}
    )
    payloads = []
    for _ in range(5000):
        mutated = bytearray(valid_json.encode())
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(mutated) + 1)
            replacement = rng.choices(
                b'{}[]",:\\ 0.e-x\t\xc3', k=rng.choice([0, 1, 1, 2])
            )
            mutated[start : start + rng.choice([0, 1, 1, 4])] = replacement
        payloads.append(bytes(mutated))

    rows = collect_records(decode_all(spark, payloads).select("msg_offset", "reason"))

    actual = {payloads[row["msg_offset"]]: row["reason"] for row in rows}
    assert actual == {payload: reference_reject_reason(payload) for payload in payloads}


def reference_reject_reason(payload):
    try:
        parsed = json.loads(payload.decode())
    except ValueError:
        return "bad_json"
    if not isinstance(parsed, dict):
        return "not_object"
    if not MINIMAL_PAYLOAD.keys() <= parsed.keys():
        return "missing_required"
    if not isinstance(parsed["event_type"], str):
        return "bad_event_type"
    try:
        timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
        datetime.fromisoformat(re.fullmatch(timestamp_pattern, parsed["timestamp"])[0])
    except (TypeError, ValueError):
        return "bad_timestamp"
    price = parsed.get("price")
    is_number = type(price) in (int, float) and math.isfinite(price)
    is_numeric_string = isinstance(price, str) and re.fullmatch(r"-?\d+(\.\d+)?", price)
    return None if price is None or is_number or is_numeric_string else "bad_price"
