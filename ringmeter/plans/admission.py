"""Event validation and deduplication by call id for the call history.

Validation runs before deduplication, so a rejected event never blocks a valid one with the same call id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ringmeter import schemas
from ringmeter.functions import rules
from ringmeter.functions.wire import field_or_default
from ringmeter.operators.keyed import (
    MAX_BROADCAST_BYTES,
    left_join_null_safe,
    first_per_key,
    with_key_exists_flag,
)

MAX_BROADCAST_IDS = MAX_BROADCAST_BYTES // schemas.max_field_bytes("call_id")

EVENT_RULES = {
    "bad_call_type": rules.null_or_not_in("call_type", schemas.CALL_TYPES),
    "bad_rating": rules.out_of_range("customer_rating", schemas.RATING_RANGE),
    "bad_sentiment": rules.out_of_range("sentiment_score", schemas.SENTIMENT_RANGE),
    "bad_status": rules.null_or_not_in("status", schemas.STATUSES),
    "missing_time": rules.any_null("started_at", "ended_at"),
    "too_long": rules.any_too_long(schemas.EVENT_TEXT_LIMITS),
    "unknown_agent": "agent_id != '' AND known_agent IS NULL",
    "unknown_queue": rules.any_null("known_queue"),
}


def arrival_order(events: DataFrame) -> list[str]:
    """Return the columns that sort events by arrival."""
    return [
        name
        for name in ("arrived_at", "event_id", "position")
        if name in events.columns
    ]


def fill_defaults(events: DataFrame) -> DataFrame:
    """Fill missing values with defaults: '' for text, 0 for counters and false for flags."""
    return events.selectExpr(
        *[f"{field_or_default(name)} AS {name}" for name in events.columns]
    )


def with_reference_flags(
    events: DataFrame, agents: DataFrame, queues: DataFrame
) -> DataFrame:
    """Add ``known_queue`` and ``known_agent``, null if not in the reference tables. Inactive entries count as known."""
    known_queues = queues.selectExpr("queue_id", "true AS known_queue")
    keyed_events = events.withColumn("queue_id", expr(field_or_default("queue")))
    with_queue_flag = left_join_null_safe(
        keyed_events, known_queues, ["queue_id"]
    ).drop("queue_id")
    return with_key_exists_flag(
        with_queue_flag, agents, "agent_id", "known_agent", is_given="agent_id != ''"
    )


def validate_events(
    events: DataFrame, agents: DataFrame, queues: DataFrame
) -> DataFrame:
    """Add ``is_valid`` and the rejection ``reasons`` to each event."""
    flagged_events = with_reference_flags(events, agents, queues)
    return rules.validate_rows(flagged_events, EVENT_RULES).drop(
        "known_queue", "known_agent"
    )


def filter_valid_events(validated_events: DataFrame) -> DataFrame:
    """Return the events that passed validation, with missing values filled with defaults."""
    return fill_defaults(rules.filter_valid(validated_events))


def deduplicate_by_call_id(events: DataFrame) -> DataFrame:
    """Keep the first event to arrive for each call id. The empty string is treated as a regular id."""
    return first_per_key(events, ["call_id"], arrival_order(events))


def filter_new_events(
    valid_events: DataFrame, calls: DataFrame, max_events: int | None = None
) -> DataFrame:
    """Return the first valid event for each call id that is not already in ``calls``.

    ``max_events`` is a known upper bound on the event count. If it is small enough, broadcast joins avoid
    shuffling the existing ids; otherwise Spark chooses the join strategy.
    """
    existing = calls.select("call_id")
    if max_events is not None and max_events <= MAX_BROADCAST_IDS:
        existing = broadcast(
            existing.join(
                broadcast(valid_events.select("call_id")), "call_id", "left_semi"
            )
        )
    return deduplicate_by_call_id(valid_events).join(existing, "call_id", "left_anti")


def to_call_records(valid_events: DataFrame) -> DataFrame:
    """Convert valid events to the call history schema, using the arrival time as ``created_at``."""
    renamed = valid_events.withColumnsRenamed(
        {"queue": "queue_id", "arrived_at": "created_at"}
    )
    cleaned = renamed.withColumns(
        {name: expr(f"nullif({name}, '')") for name in schemas.OPTIONAL_TEXT}
    )
    return cleaned.select(*schemas.CALLS.names)
