"""Load events into the call history, deduplicated by call id, and replay quarantined events."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringmeter.functions import rules
from ringmeter.plans import admission
from ringmeter.sources.scratch import materialize_checkpoint, scratch_tables
from ringmeter.sources.store import Store

log = logging.getLogger(__name__)

_EVENT_KEY_COLUMNS = ["event_id", "position", "arrived_at"]


class LoadCounts(NamedTuple):
    """Row counts by outcome for one load. Ignored rows are valid duplicates of a stored call."""

    inserted: int
    rejected: int
    ignored: int


def validate_against_store(store: Store, events: DataFrame) -> DataFrame:
    """Validate events against the store's current agents and queues, adding ``is_valid`` and ``reasons``."""
    position = expr("coalesce(position, 0)" if "position" in events.columns else "0")
    with_position = events.withColumn("position", position)
    return admission.validate_events(
        with_position, store.table("agents").read(), store.table("queues").read()
    )


def quarantine_rejected(store: Store, validated: DataFrame) -> None:
    """Append the full rejected events and their reasons to the quarantine table, skipping duplicates."""
    quarantine = store.table("quarantine")
    quarantine.append(
        rules.filter_invalid(validated)
        .distinct()
        .join(quarantine.read(), _EVENT_KEY_COLUMNS, "left_anti")
    )


def bulk_load(store: Store, events: DataFrame) -> LoadCounts:
    """Insert the first valid event for each new call id. The load is idempotent.

    The input is read and validated once, then materialized into valid and rejected partitions.
    """
    store.warn_about_missing_tables()
    calls = store.table("calls")
    with scratch_tables(store.spark) as materialize:
        validated = materialize(
            validate_against_store(store, events), partition_by="is_valid"
        )
        valid_count, rejected_count = validated.selectExpr(
            "count_if(is_valid)", "count_if(NOT is_valid)"
        ).first()
        if rejected_count:
            quarantine_rejected(store, validated)
        new_events = admission.filter_new_events(
            admission.filter_valid_events(validated), calls.read(), valid_count
        )
        inserted_count = calls.append(admission.to_call_records(new_events)).count()

    counts = LoadCounts(
        inserted_count, rejected_count, ignored=valid_count - inserted_count
    )
    log.info("bulk load: %d inserted, %d rejected, %d ignored", *counts)
    return counts


def replay_quarantine(store: Store) -> DataFrame:
    """Revalidate quarantined events, insert those that are now valid, and return the inserted events.

    Calls are written before their events are removed from quarantine, so a failure in between loses no data.
    """
    calls = store.table("calls")
    quarantine = store.table("quarantine")
    validated = validate_against_store(
        store, quarantine.read().withColumnRenamed("reasons", "former_reasons")
    )
    recovered = materialize_checkpoint(
        admission.filter_new_events(
            admission.filter_valid_events(validated), calls.read()
        )
    )
    calls.append(admission.to_call_records(recovered))
    quarantine.replace_all(rules.filter_invalid(validated))
    return recovered.selectExpr(
        "call_id",
        "event_id",
        "nullif(agent_id, '') AS agent_id",
        "queue AS queue_id",
        "arrived_at",
        "ended_at",
        "array_contains(former_reasons, 'unknown_agent') AS agent_was_unknown",
        "array_contains(former_reasons, 'unknown_queue') AS queue_was_unknown",
    )
