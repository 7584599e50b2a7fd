"""Explicit schemas and value constraints for the core tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
STRING_ARRAY = ArrayType(STRING)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of a call event, using the senders' field names.
EVENT_FIELDS = {
    "call_id": STRING,
    "agent_id": STRING,
    "customer_phone": STRING,
    "queue": STRING,
    "call_type": STRING,
    "skill_used": STRING,
    "ivr_path": STRING,
    "started_at": TIMESTAMP,
    "answered_at": TIMESTAMP,
    "ended_at": TIMESTAMP,
    "status": STRING,
    "disconnect_reason": STRING,
    "wait_seconds": INT,
    "talk_seconds": INT,
    "hold_seconds": INT,
    "wrap_up_seconds": INT,
    "transfer_count": INT,
    "is_first_call_resolution": BOOLEAN,
    "sla_met": BOOLEAN,
    "customer_rating": INT,
    "sentiment_score": DOUBLE,
}

# Defaults for missing event fields. Timestamps, the rating and the sentiment stay null.
EVENT_DEFAULTS = {
    name: {STRING: "", INT: 0, BOOLEAN: False}[data_type]
    for name, data_type in EVENT_FIELDS.items()
    if data_type in (STRING, INT, BOOLEAN) and name != "customer_rating"
}

# String fields in which '' means no value: omitted from payloads and stored as null.
OPTIONAL_TEXT = ("agent_id", "skill_used", "ivr_path")

# Allowed values for a stored call.
CALL_TYPES = ("inbound", "outbound", "callback")
STATUSES = ("completed", "abandoned", "transferred", "voicemail")
RATING_RANGE = (1, 5)
SENTIMENT_RANGE = (-1, 1)

# Maximum lengths of each table's string columns, in code points.
EVENT_TEXT_LIMITS = {
    "call_id": 50,
    "agent_id": 50,
    "customer_phone": 20,
    "queue": 50,
    "call_type": 20,
    "skill_used": 50,
    "ivr_path": 200,
    "status": 20,
    "disconnect_reason": 30,
}
AGENT_TEXT_LIMITS = {
    "agent_id": 50,
    "full_name": 100,
    "email": 100,
    "primary_queue": 50,
}
QUEUE_TEXT_LIMITS = {"queue_id": 50, "queue_name": 100}
METRIC_TEXT_LIMITS = {"name": 50, "queue_id": 50, "time_window": 10}

# Defaults for values missing from a new queue's feed row.
QUEUE_DEFAULTS = {"sla_threshold_seconds": 20, "priority": 1, "is_active": True}

AGENT_FIELDS = {
    "agent_id": STRING,
    "full_name": STRING,
    "email": STRING,
    "primary_queue": STRING,
    "skills": STRING_ARRAY,
    "hire_date": DATE,
    "is_active": BOOLEAN,
}
QUEUE_FIELDS = {
    "queue_id": STRING,
    "queue_name": STRING,
    "description": STRING,
    "sla_threshold_seconds": INT,
    "priority": INT,
    "is_active": BOOLEAN,
}

INTAKE_REQUESTS = schema(
    request_id=LONG,
    received_at=TIMESTAMP,
    http_method=STRING,
    endpoint=STRING,
    body=STRING,
)

# ``position`` orders the messages that share a message_id, such as the events of one batch request.
# The column is optional for logs with unique ids.
TOPIC_MESSAGES = schema(
    message_id=LONG,
    position=INT,
    arrived_at=TIMESTAMP,
    message_key=STRING,
    payload=STRING,
)

CALL_EVENTS = schema(event_id=LONG, arrived_at=TIMESTAMP, **EVENT_FIELDS)

CALLS = schema(
    call_id=STRING,
    agent_id=STRING,
    customer_phone=STRING,
    queue_id=STRING,
    call_type=STRING,
    started_at=TIMESTAMP,
    answered_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    status=STRING,
    disconnect_reason=STRING,
    wait_seconds=INT,
    talk_seconds=INT,
    hold_seconds=INT,
    wrap_up_seconds=INT,
    transfer_count=INT,
    is_first_call_resolution=BOOLEAN,
    customer_rating=INT,
    sentiment_score=DOUBLE,
    sla_met=BOOLEAN,
    ivr_path=STRING,
    skill_used=STRING,
    created_at=TIMESTAMP,
)

GLOBAL_METRICS = schema(
    id=LONG,
    name=STRING,
    value=DOUBLE,
    time_window=STRING,
    queue_id=STRING,
    calculated_at=TIMESTAMP,
)
METRIC_RUNS = schema(
    calculated_at=TIMESTAMP,
    time_window=STRING,
    queue_id=STRING,
    name=STRING,
    value=DOUBLE,
)

AGENTS = schema(**AGENT_FIELDS, created_at=TIMESTAMP, updated_at=TIMESTAMP)
AGENT_FEED = schema(feed_id=LONG, submitted_at=TIMESTAMP, **AGENT_FIELDS)
QUEUES = schema(**QUEUE_FIELDS, created_at=TIMESTAMP)
QUEUE_FEED = schema(feed_id=LONG, submitted_at=TIMESTAMP, **QUEUE_FIELDS)

INPUT_TABLES = {
    "intake_requests": INTAKE_REQUESTS,
    "topic_messages": TOPIC_MESSAGES,
    "call_events": CALL_EVENTS,
    "calls": CALLS,
    "global_metrics": GLOBAL_METRICS,
    "agents": AGENTS,
    "agent_feed": AGENT_FEED,
    "queues": QUEUES,
    "queue_feed": QUEUE_FEED,
}

# Maps each stored table to the name of its copy, whose leading ``row_id`` column holds each row's position.
RESTORED_TABLES = {
    "calls": "restored_calls",
    "agents": "restored_agents",
    "queues": "restored_queues",
    "global_metrics": "restored_metrics",
}
INPUT_TABLES |= {
    copy: StructType([*schema(row_id=LONG), *INPUT_TABLES[name]])
    for name, copy in RESTORED_TABLES.items()
}


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to ``base``."""
    return StructType(base.fields + schema(**columns).fields)


def max_field_bytes(field: str) -> int:
    """Return the maximum size in UTF-8 bytes of a string field in a valid event."""
    return 4 * EVENT_TEXT_LIMITS[field]
