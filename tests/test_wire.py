"""Test the wire format against a pure-Python reference decoder. Malformed payloads are intentional."""

import json
import math
import random
import re
from datetime import UTC, datetime

import pytest

from ringmeter.plans import intake
from ringmeter.schemas import (
    EVENT_DEFAULTS,
    EVENT_FIELDS,
    BOOLEAN,
    INT,
    DOUBLE,
    STRING,
    TIMESTAMP,
)
from tests.compare import records
from tests.rows import at, make_df

RFC_3339 = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"

DECODABLE_PAYLOADS = {
    "null": {},
    " {}\n": {},
    '{"call_id":"a","CALL_ID":"b"}': {"call_id": "b"},
    '{"Call_Id":"a","call_id":"b"}': {"call_id": "b"},
    '{"call_id":"a","call_id":null}': {},
    '{"wait_seconds":"x","wait_seconds":3}': {"wait_seconds": 3},
    '{"\\u0071ueue":"\\"\\\\\\n\\ud834\\udd1e~"}': {"queue": '"\\\n𝄞~'},
    '{"tal\N{KELVIN SIGN}_seconds":"x"}': {},
    '{"extra":{"status":1,"status":[{}]},"malformed":1,"end":true}': {},
    '{"a":[[[[{"b":"]}"}]]]],"queue":"q"}': {"queue": "q"},
    '{"":-1.5e+3,"events":{"queue":7},"queue":"q","queue_2":false}': {"queue": "q"},
    '{"sentiment_score":-2.5e-05}': {"sentiment_score": -2.5e-05},
    '{"wait_seconds":-2147483648,"talk_seconds":-0}': {"wait_seconds": -(2**31)},
    '{"sentiment_score":25e-2}': {"sentiment_score": 0.25},
    '{"sentiment_score":7,"status":"unheard of"}': {
        "sentiment_score": 7.0,
        "status": "unheard of",
    },
    '{"ended_at":"2025-03-08T17:30:00+05:30"}': {"ended_at": at()},
    '{"ended_at":"2025-03-07T12:30:00-23:30"}': {"ended_at": at()},
    '{"ENDED_AT":"2025-03-08T11:30:00-00:30"}': {"ended_at": at()},
    '{"ended_at":"2025-03-08T12:00:00.000001999Z"}': {"ended_at": at(micros=1)},
    '{"ended_at":"0001-01-01T00:00:00Z"}': {"ended_at": datetime(1, 1, 1, tzinfo=UTC)},
}
UNDECODABLE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "17",
        '"text"',
        "[]",
        "[{}]",
        "{},{}",
        "{} {}",
        "{} ok",
        "nullx",
        "\ufeff{}",
    ),
    *(
        "{}]",
        "{}]}",
        '{}],[{"end":true}]]}',
        '{}],"x":[{}',
        "{'call_id':'a'}",
        '{"call_id":"a",}',
    ),
    *(
        '{"call_id":"a" "queue":"b"}',
        '{"call_id":"a\nb"}',
        '{"call_id":"\\x"}',
        '{"x":"\\,"y":1}',
    ),
    *(
        '{"call_id":417}',
        '{"call_id":true}',
        '{"queue":["a"]}',
        '{"queue":{}}',
        '{"x":NaN}',
        '{"x":[1,]}',
    ),
    *(
        '{"x":{"y":1]}',
        '{"x":{"y":"\\q"}}',
        '{"x":{"y"}}',
        '{"x":tru}',
        '{"x":01}',
        '{"x":[]]}',
        '{"x":{}}}',
    ),
    *(
        f'{{"wait_seconds":{invalid}}}'
        for invalid in ("3.5", "3.0", "1e2", '"12"', '""', "true", "007", "2147483648")
    ),
    *(
        f'{{"sentiment_score":{invalid}}}'
        for invalid in ('"0.4"', '"NaN"', "NaN", "1e999", ".5", "true")
    ),
    *(f'{{"sla_met":{invalid}}}' for invalid in ("1", '"true"', "True")),
    *(
        f'{{"ended_at":{invalid}}}'
        for invalid in ("1741252500", '""', '"2025-03-08"', '"2025-02-30T12:00:00Z"')
    ),
    *(
        f'{{"ended_at":"2025-03-08{invalid}"}}'
        for invalid in (
            "T12:00:00",
            " 12:00:00Z",
            "T12:00Z",
            "T24:00:00Z",
            "T12:00:00+0300",
            "T12:00:00Z\\n",
        )
    ),
]


class JsonObjectPairs(list):
    """The key-value pairs of a JSON object, preserving order and duplicate keys."""


def parse(text):
    return json.loads(text or "", object_pairs_hook=JsonObjectPairs, parse_constant=int)


def coerce_value(value, data_type):
    if (
        data_type == TIMESTAMP
        and isinstance(value, str)
        and re.fullmatch(RFC_3339, value, re.ASCII)
    ):
        return datetime.fromisoformat(value)
    if data_type == DOUBLE and type(value) in (int, float) and math.isfinite(value):
        return float(value)
    if data_type == INT and type(value) is int and -(2**31) <= value < 2**31:
        return value
    if (data_type, type(value)) in ((STRING, str), (BOOLEAN, bool)):
        return value
    raise ValueError(value)


def as_event(parsed):
    if parsed is not None and not isinstance(parsed, JsonObjectPairs):
        raise ValueError(parsed)
    fields = {name.lower(): value for name, value in parsed or [] if name.isascii()}
    return {
        name: (
            EVENT_DEFAULTS.get(name)
            if fields.get(name) is None
            else coerce_value(fields[name], data_type)
        )
        for name, data_type in EVENT_FIELDS.items()
    }


def expected_event(text):
    try:
        return as_event(parse(text))
    except ValueError:
        return None


def expected_batch(text):
    try:
        parsed = parse(text)
        return (
            [as_event(item) for item in parsed or []]
            if parsed is None or type(parsed) is list
            else None
        )
    except ValueError:
        return None


def decode(spark, payloads):
    messages = [
        {"message_id": i, "payload": payload} for i, payload in enumerate(payloads)
    ]
    rows = records(
        intake.decode_messages(make_df(spark, "topic_messages", messages)).orderBy(
            "message_id"
        )
    )
    assert all(
        row["decoded"] or row[name] is None for row in rows for name in EVENT_FIELDS
    )
    return [
        {name: row[name] for name in EVENT_FIELDS} if row["decoded"] else None
        for row in rows
    ]


def validate_batches(spark, bodies):
    base_request = {
        "received_at": at(),
        "http_method": "POST",
        "endpoint": intake.BATCH_ENDPOINT,
    }
    requests = [
        base_request | {"request_id": i, "body": body} for i, body in enumerate(bodies)
    ]
    return intake.validate_requests(make_df(spark, "intake_requests", requests))


def corrupt_text(rng, text):
    position = rng.randrange(len(text))
    replacement = rng.choice(["", *'"\\,:{}[] \t\f019.-eTZA', "null"])
    return text[:position] + replacement + text[position + rng.choice([0, 1, 1, 3]) :]


@pytest.fixture(scope="module")
def sound_payloads(awkward_tables):
    payloads = [message["payload"] for message in awkward_tables["topic_messages"]]
    # Corrupting an escaped surrogate pair would leave a lone surrogate, which has no UTF-8 encoding to compare.
    return [text for text in payloads if expected_event(text) and "\\ud" not in text]


def test_decodes_valid_edge_case_payloads(spark):
    for (text, fields), event in zip(
        DECODABLE_PAYLOADS.items(), decode(spark, DECODABLE_PAYLOADS), strict=True
    ):
        assert event == as_event(None) | fields == expected_event(text), text


def test_rejects_invalid_payloads(spark):
    for text, event in zip(
        UNDECODABLE_PAYLOADS, decode(spark, UNDECODABLE_PAYLOADS), strict=True
    ):
        assert event is None and expected_event(text) is None, text


def test_fuzzed_payloads_match_reference_decoder(spark, sound_payloads):
    rng = random.Random(1)
    fuzzed_payloads = [
        corrupt_text(rng, rng.choice(sound_payloads)) for _ in range(6000)
    ]
    events = decode(spark, fuzzed_payloads)
    assert 1000 < events.count(None) < 5000
    for text, event in zip(fuzzed_payloads, events, strict=True):
        assert event == expected_event(text), text


def test_batch_is_accepted_or_rejected_atomically(spark, sound_payloads):
    rng = random.Random(2)
    bodies = [
        corrupt_text(rng, f"[{' , '.join(rng.sample(sound_payloads, 3))}]")
        for _ in range(1000)
    ]
    bodies += [
        "[]",
        " null\n",
        "[null,{}]",
        "[[]]",
        "[{}],[]",
        "[]]",
        "[{}]}",
        "[{},]",
        *UNDECODABLE_PAYLOADS,
    ]
    bodies += ["null", "\fnull", "null null", "NULL"]
    responses = records(
        intake.build_responses(validate_batches(spark, bodies)).orderBy("request_id")
    )
    for body, response in zip(bodies, responses, strict=True):
        events = expected_batch(body)
        expected = (400, 0) if events is None else (202, len(events))
        assert (response["http_status"], response["events_received"]) == expected, body


def test_publishing_preserves_values_and_order(spark, sound_payloads):
    input_payloads = [*DECODABLE_PAYLOADS, *sound_payloads]
    validated_df = validate_batches(spark, [f"[{','.join(input_payloads)}]"])
    output_payloads = [
        row["payload"]
        for row in records(
            intake.requests_to_messages(validated_df).orderBy("position")
        )
    ]
    assert list(map(expected_event, output_payloads)) == list(
        map(expected_event, input_payloads)
    )
    assert json.loads(output_payloads[0]).keys() == EVENT_DEFAULTS.keys() - {
        "agent_id",
        "skill_used",
        "ivr_path",
    }
