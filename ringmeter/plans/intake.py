"""Convert intake requests to topic messages, and decode topic messages into events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when, xxhash64

from ringmeter.functions import wire
from ringmeter.functions.clock import MINUTE, floor_to
from ringmeter.functions.rules import null_or_not_in
from ringmeter.operators.spread import ensure_parallelism
from ringmeter.schemas import EVENT_FIELDS, INTAKE_REQUESTS, TOPIC_MESSAGES

# Intake endpoints and the HTTP status codes they return.
SINGLE_ENDPOINT = "/api/events"
BATCH_ENDPOINT = "/api/events/batch"
ACCEPTED = 202
BAD_BODY = 400
UNKNOWN_ENDPOINT = 404
WRONG_METHOD = 405
REJECTION_REASONS = {
    BAD_BODY: "bad_body",
    UNKNOWN_ENDPOINT: "unknown_endpoint",
    WRONG_METHOD: "wrong_method",
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``http_status`` to each request. Accepted requests get parsed ``events`` and a null ``body``.

    Only the structure is validated, not the values. A batch is rejected if any element fails to decode.
    """
    status = (
        when(
            expr(null_or_not_in("endpoint", [SINGLE_ENDPOINT, BATCH_ENDPOINT])),
            UNKNOWN_ENDPOINT,
        )
        .when(expr(null_or_not_in("http_method", ["POST"])), WRONG_METHOD)
        .when(isnull("events"), BAD_BODY)
        .otherwise(ACCEPTED)
    )
    decoded = wire.decode_events(
        ensure_parallelism(requests), "body", f"endpoint = '{BATCH_ENDPOINT}'"
    )
    is_accepted = col("http_status") == ACCEPTED
    return decoded.withColumn("http_status", status).withColumns(
        {
            "events": when(is_accepted, col("events")),
            "body": when(~is_accepted, col("body")),
        }
    )


def build_responses(validated: DataFrame) -> DataFrame:
    """Build each request's response: status, accepted event count and, for an accepted single event, its call ID."""
    return validated.selectExpr(
        "request_id",
        "http_status",
        "coalesce(array_size(events), 0) AS events_received",
        f"""if(http_status = {ACCEPTED} AND endpoint = '{SINGLE_ENDPOINT}',
               coalesce(get(events, 0).call_id, ''), NULL) AS call_id""",
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return rejected requests with their original columns, HTTP status and rejection reason."""
    status = col("http_status")
    reason = coalesce(
        *[when(status == code, text) for code, text in REJECTION_REASONS.items()]
    )
    return validated.filter(status != ACCEPTED).select(
        *INTAKE_REQUESTS.names, status, reason.alias("reason")
    )


def requests_to_messages(validated: DataFrame) -> DataFrame:
    """Build one keyed message per accepted event, identified by request ID and position within the request."""
    events = validated.selectExpr(
        "request_id", "received_at", "posexplode(events) AS (position, event)"
    )
    return events.select("request_id", "position", "received_at", "event.*").select(
        col("request_id").alias("message_id"),
        "position",
        col("received_at").alias("arrived_at"),
        wire.message_key().alias("message_key"),
        wire.encode_event().alias("payload"),
    )


def calls_to_messages(calls: DataFrame) -> DataFrame:
    """Build one keyed message per stored call, timestamped with ``created_at`` (or ``ended_at`` if null)."""
    return (
        ensure_parallelism(calls)
        .withColumnRenamed("queue_id", "queue")
        .select(
            xxhash64("call_id").alias("message_id"),
            F.hash("call_id").alias("position"),
            coalesce("created_at", "ended_at").alias("arrived_at"),
            wire.message_key().alias("message_key"),
            wire.encode_event().alias("payload"),
        )
    )


def counters_per_minute(validated: DataFrame) -> DataFrame:
    """Count requests, rejections and accepted events by the minute they were received."""
    return validated.groupBy(floor_to("received_at", MINUTE).alias("minute_start")).agg(
        expr("count(1) AS requests"),
        expr(f"count_if(http_status != {ACCEPTED}) AS refused"),
        expr("coalesce(sum(array_size(events)), 0) AS events_received"),
    )


def decode_messages(messages: DataFrame, spread: bool = True) -> DataFrame:
    """Decode each payload, adding a ``decoded`` flag and the 21 event columns.

    Decoded messages get defaults for missing fields and a null ``payload``. Undecodable messages keep their
    payload and have null event fields. For small inputs, ``spread=False`` is faster as it skips repartitioning.
    """
    parsed = wire.decode_events(
        ensure_parallelism(messages) if spread else messages, "payload"
    )
    with_event = parsed.selectExpr(
        "*", "events IS NOT NULL AS decoded", "get(events, 0) AS event"
    )
    field_exprs = [
        f"if(decoded, {wire.field_or_default(name, 'event.')}, NULL) AS {name}"
        for name in EVENT_FIELDS
    ]
    flattened = with_event.selectExpr(*messages.columns, "decoded", *field_exprs)
    return flattened.withColumn("payload", expr("if(decoded, NULL, payload)"))


def decoded_events(decoded: DataFrame) -> DataFrame:
    """Return successfully decoded messages as call events."""
    events = decoded.filter("decoded").drop("decoded", "message_key", "payload")
    return events.withColumnRenamed("message_id", "event_id")


def undecodable_messages(decoded: DataFrame) -> DataFrame:
    """Return messages that failed to decode, with their raw payload and failure reason."""
    reason = "if(payload != '', 'not_wire_form', 'empty_payload') AS reason"
    return decoded.filter("NOT decoded").selectExpr(*TOPIC_MESSAGES.names, reason)
