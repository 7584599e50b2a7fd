"""Generate small synthetic input tables with a high density of edge cases.

Values have low cardinality, and timestamps come from a coarse grid with microsecond jitter. This produces
duplicate keys, ordering ties, and rows on, just before and just after window, day and deadline boundaries.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from ringmeter.functions.measures import OVERALL_KPIS, QUEUE_KPIS
from ringmeter.schemas import (
    RESTORED_TABLES,
    CALL_TYPES,
    EVENT_FIELDS,
    EVENT_TEXT_LIMITS,
    STATUSES,
)
from tests.rows import make_agent, at, make_queue

QUEUE_IDS = ["sales", "sales", "sales", "billing", "Billing", "vip", "ремонт"]
AGENT_IDS = ["ann"] * 6 + [
    "Bob",
    "bob",
    "émile",
    "vip",
    *(f"a{number}" for number in range(10)),
]
PHONE_NUMBERS = ["+0 1"] * 4 + ["+0 2", "+02", "+0 3", "+0 4", "", None]
SKILLS = [
    [],
    ["vip"],
    ["vip", "vip"],
    [None],
    ["billing", None, ""],
    ["sales", "vip"],
    ["vip", "sales"],
]
MINUTES = [
    0,
    1,
    2,
    4,
    5,
    10,
    12,
    20,
    30,
    32,
    60,
    62,
    718,
    720,
    722,
    730,
    1050,
    1440,
    1442,
    1450,
    2880,
]
MAX_INT = 2**31 - 1

# Deliberately malformed payloads, plus unusual ones that still parse.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "17",
    "[null]",
    "[{},3]",
    '{"call_id":"x"} ok',
    '{"wait_seconds":"12"}',
]

EVENT_FAULTS = [
    *({name: None} for name in EVENT_FIELDS),
    *(
        {name: "𝄞" * (limit + extra)}
        for name, limit in EVENT_TEXT_LIMITS.items()
        for extra in (0, 1)
    ),
    *(
        {"agent_id": name}
        for name in ("", "ann ", "new", "new", "new", "newer", "newer")
    ),
    *({"queue": name} for name in ("", "SALES", "fresh", "fresh", "fresh", "fresh")),
    *({"customer_rating": value} for value in (0, 6)),
    *({"sentiment_score": value} for value in (-1.01, 1.01, float("nan"))),
    {"status": "Completed"},
    {"call_type": "fax"},
    {"call_id": ""},
]


def _random_time(rng):
    seconds = rng.choice([0, 0, 0, 0, 1, 10, 30, -30])
    return at(
        rng.choice(MINUTES + [2880, 2876]),
        seconds,
        rng.choice([0, 0, 0, 1, -1, 500_000]),
    )


def _random_call(rng, call_id):
    ended_at = _random_time(rng)
    started_at = ended_at - timedelta(
        minutes=rng.choice([0, 1, 2, 2, 8, 10, 30, 200, -2, -10])
    )
    return {
        "call_id": call_id,
        "agent_id": rng.choice([*AGENT_IDS, None, None]),
        "customer_phone": rng.choice(
            [*PHONE_NUMBERS, *(f"+0 9{rng.randrange(40)}" for _ in range(5))]
        ),
        "queue_id": rng.choice(QUEUE_IDS),
        "call_type": rng.choice([*CALL_TYPES, "inbound", "inbound"]),
        "started_at": started_at,
        "answered_at": rng.choice(
            [started_at, started_at, started_at + timedelta(seconds=20), None]
        ),
        "ended_at": ended_at,
        "status": rng.choice([*STATUSES, "completed", "transferred"]),
        "disconnect_reason": rng.choice(
            ["customer_hangup", "transfer", "timeout", "voicemail", "", None]
        ),
        "wait_seconds": rng.choice(
            [0, 0, 5, 10, 20, 20, 21, 60, -45, -45] * 5 + [MAX_INT]
        ),
        "talk_seconds": rng.choice([0, 5, 100, 100, 300, 3001, -1]),
        "hold_seconds": rng.choice([0, 0, 15]),
        "wrap_up_seconds": rng.choice([0, 0, 20, 200, 600, -3]),
        "transfer_count": rng.choice([0, 0, 1]),
        "is_first_call_resolution": rng.choice([True, False, None]),
        "customer_rating": rng.choice([1, 3, 5, 5, None]),
        "sentiment_score": rng.choice([-1.0, 0.0, 0.25, 1.0, None]),
        "sla_met": rng.random() < 0.65,
        "ivr_path": rng.choice(
            ["1", "1>2", "1>>2", ">1", "1>", ">", "1> 2", "1>2>3>4>5>6", "", None]
        ),
        "skill_used": rng.choice(["vip", "sales", 'say "\\é"\n', "", None]),
        "created_at": rng.choice([_random_arrival_time(rng, ended_at)] * 15 + [None]),
    }


def _random_arrival_time(rng, ended_at):
    return min(
        ended_at + timedelta(minutes=rng.choice([0, 0, 0, 2, 10, 12, 30, 1440, -4])),
        at(2880, 30, 7),
    )


def _random_event(rng):
    fields = _random_call(rng, f"c{rng.randrange(300, 800)}")
    fields |= {
        "queue": fields["queue_id"],
        "arrived_at": _random_arrival_time(rng, fields["ended_at"]),
    }
    for fault in rng.sample(EVENT_FAULTS, rng.choice([0, 0, 0, 1, 1, 2])):
        fields |= fault
    return fields


def _random_payload(rng, fields):
    def serialize_value(value):
        tz = timezone(timedelta(minutes=rng.choice([0, 330, -300])))
        return (
            value.astimezone(tz).isoformat() if isinstance(value, datetime) else value
        )

    included_fields = [
        name for name in EVENT_FIELDS if fields[name] is not None or rng.random() < 0.5
    ]
    payload = {
        rng.choice([name] * 9 + [name.upper()]): serialize_value(fields[name])
        for name in included_fields
    }
    payload |= rng.choice([{}, {"trunk": {"status": 1, "hops": ['"},{"']}}])
    text = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice([text] * 30 + [text[:-9]])


def _random_request(rng, request_id):
    events = [
        _random_payload(rng, _random_event(rng))
        for _ in range(rng.choice([1, 1, 2, 6]))
    ]
    endpoint, body = rng.choice(
        [("/api/events", events[0]), ("/api/events/batch", f"[{','.join(events)}]")]
    )
    return {
        "request_id": request_id,
        "received_at": _random_time(rng),
        "http_method": rng.choice(["POST"] * 12 + ["post", "GET"]),
        "endpoint": rng.choice(
            [endpoint] * 12 + ["/api/events", "/api/events/batch", "/api/events/"]
        ),
        "body": body if rng.random() < 0.7 else rng.choice(EDGE_CASE_PAYLOADS),
    }


def _random_agent(rng, agent_id):
    return make_agent(
        agent_id,
        full_name=rng.choice(["Ann", "ann", "Émile", "Zoe", "Ярослав", "\uff21", "𝄞"]),
        primary_queue=rng.choice([*QUEUE_IDS, "nowhere"]),
        skills=rng.choice(SKILLS),
        hire_date=date(rng.choice([1999, 2024]), 2, 28),
        is_active=rng.random() < 0.8,
        created_at=rng.choice([at(-5000), None]),
    )


def _random_feed_row(rng, feed_id, record, faults):
    null_faults = [{name: None} for name in record]
    fault = rng.choice(null_faults + faults) if rng.random() < 0.5 else {}
    return (
        record | fault | {"feed_id": feed_id, "submitted_at": at(rng.choice(MINUTES))}
    )


def _random_metrics(rng):
    overall_metrics = [
        *OVERALL_KPIS,
        "status_completed",
        "status_status_completed",
        "status_odd",
        "statusXa",
    ]
    overall_metrics += [
        f"agent_calls_{name}"
        for name in sorted({*AGENT_IDS, "gone", "agent_calls_ann"})
    ]
    metric_keys = [(None, name) for name in overall_metrics]
    metric_keys += [
        (queue_id, name)
        for queue_id in sorted(set(QUEUE_IDS))
        for name in (*QUEUE_KPIS, "other")
    ]
    timestamps = [
        at(0, 0, -1),
        at(0),
        at(2),
        at(2, 20),
        at(5, 20),
        at(30),
        at(58, 0, 1),
        at(60),
    ]
    rows = [
        {
            "name": name,
            "queue_id": queue_id,
            "time_window": window,
            "calculated_at": timestamp,
        }
        for timestamp in timestamps
        for window in ("2m", "10m", "1h")
        for queue_id, name in metric_keys
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        if (timestamp, window, queue_id, name) != (at(60), "2m", None, "calls_count")
    ]
    rng.shuffle(rows)
    values = [
        0,
        0.5,
        2.5,
        3.5,
        5,
        5.04,
        10,
        12.25,
        59.96,
        60,
        79.99,
        80,
        1234567.5,
        -2.5,
        -0.125,
        -0.001,
    ]
    return [
        row | {"id": i, "value": float(rng.choice(values))}
        for i, row in enumerate(rows)
    ]


def _corrupt_rows(rng, rows):
    """Return a copy of a table with dropped and duplicated rows, and nulled or overwritten values."""
    corrupted = []
    for row_id, row in enumerate(rng.choices(rows, k=2 * len(rows))):
        column = rng.choice(sorted(row.keys() - {"id"}))
        bad_value = (
            rng.choice([None, "", "x" * 101]) if isinstance(row[column], str) else None
        )
        corrupted.append(
            row
            | {"row_id": row_id}
            | ({column: bad_value} if rng.random() < 0.2 else {})
        )
    return corrupted


def generate_tables(seed=0):
    """Generate all input tables as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    events = [_random_event(rng) | {"event_id": i} for i in range(600)]
    topic_events = [_random_event(rng) for _ in range(250)]
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *(
            _random_payload(rng, event)
            for event in topic_events[len(EDGE_CASE_PAYLOADS) :]
        ),
    ]
    agent_faults = [
        {"email": f"{name}@example.test"} for name in ("ann", "new", "spare", "spare")
    ]
    agent_faults += [
        {"full_name": "𝄞" * 100},
        {"full_name": "x" * 101},
        {"primary_queue": "x" * 51},
    ]
    queue_faults = [
        {"queue_id": "x" * 51},
        {"queue_name": "x" * 101},
        {"priority": 7},
        {"description": ""},
    ]
    tables = {
        "calls": [_random_call(rng, f"c{i}") for i in range(400)],
        "call_events": events + rng.choices(events, k=40),
        "topic_messages": [
            {"message_id": i, "arrived_at": event["arrived_at"], "payload": payload}
            for i, (event, payload) in enumerate(zip(topic_events, payloads))
        ],
        "intake_requests": [_random_request(rng, i) for i in range(150)],
        "global_metrics": _random_metrics(rng),
        "agents": [_random_agent(rng, name) for name in sorted({*AGENT_IDS, "idle"})],
        "agent_feed": [
            _random_feed_row(
                rng,
                i,
                _random_agent(rng, rng.choice([*AGENT_IDS[:9], "new", "newer", ""])),
                agent_faults,
            )
            for i in range(120)
        ],
        "queues": [
            make_queue(
                name,
                sla_threshold_seconds=rng.choice([-5, 10, 20]),
                is_active=name != "vip",
            )
            for name in sorted({*QUEUE_IDS, "quiet"})
        ],
        "queue_feed": [
            _random_feed_row(
                rng,
                i,
                make_queue(rng.choice(["sales", "fresh", "Fresh", ""])),
                queue_faults,
            )
            for i in range(40)
        ],
    }
    return tables | {
        restored_name: _corrupt_rows(rng, tables[name])
        for name, restored_name in RESTORED_TABLES.items()
    }
