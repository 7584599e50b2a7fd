"""History consumer: ingest events from the topic into the call history, deduplicated by call id."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions import rules
from ringmeter.jobs.history import validate_against_store
from ringmeter.plans import admission, intake
from ringmeter.schemas import CALLS
from ringmeter.sources.call_ids import CallIdIndex
from ringmeter.sources.scratch import cached
from ringmeter.sources.store import Store
from ringmeter.sources.table import TransactionId
from ringmeter.sources.topic import FolderTopic, Topic
from ringmeter.streaming import runner

log = logging.getLogger(__name__)


class IngestCounts(NamedTuple):
    """Message counts for one batch. Messages that are not undecodable, rejected or stored are duplicates."""

    messages: int
    undecodable: int
    rejected: int
    stored: int


def ingest_messages(
    messages: DataFrame, store: Store, txn_id: TransactionId, feed: Topic | None = None
) -> IngestCounts:
    """Decode and validate messages, append new calls and quarantine bad records with the failure reason.

    Idempotent per ``txn_id``. Calls are deduplicated against the stored ids rather than streaming state, so a
    duplicate is dropped no matter how late it arrives or which writer stored the call. Stored calls are
    immutable, so an out-of-order duplicate that predates an earlier batch's messages, and might have taken
    precedence, is written to ``overtaken_events``. New calls are also published to ``feed``, if given.
    """
    calls_table = store.table("calls")
    high_water_mark_key = f"reached by {txn_id.writer}"
    is_out_of_order = f"unix_micros(arrived_at) < {calls_table.notes.get(high_water_mark_key) or 'NULL'}"
    with cached(
        validate_against_store(store, intake.decode_messages(messages))
    ) as validated_df:
        (
            message_count,
            undecodable_count,
            rejected_count,
            out_of_order_count,
            high_water_mark,
        ) = validated_df.selectExpr(
            "count(1)",
            "count_if(NOT decoded)",
            "count_if(decoded AND NOT is_valid)",
            f"count_if(is_valid AND {is_out_of_order})",
            f"greatest(unix_micros(max(arrived_at)), {calls_table.notes.get(high_water_mark_key) or 'NULL'})",
        ).first()
        events = intake.decoded_events(validated_df)
        if undecodable_count:
            store.table("undecodable_messages").append(
                intake.undecodable_messages(validated_df), txn_id
            )
        if rejected_count:
            store.table("quarantine").append(rules.filter_invalid(events), txn_id)

        valid_df = admission.filter_valid_events(events)
        stored_ids = CallIdIndex(calls_table).around(valid_df, message_count)
        if out_of_order_count and not calls_table.has_applied(txn_id):
            log.warning(
                "history: %d events arrived before those of an earlier micro-batch",
                out_of_order_count,
            )
            store.table("overtaken_events").append(
                valid_df.filter(is_out_of_order).join(stored_ids, "call_id", "semi"),
                txn_id,
            )
        new_calls = admission.to_call_records(
            admission.filter_new_events(valid_df, stored_ids, message_count)
        )
        if feed:
            feed.publish(new_calls, str(txn_id))
        stored_count = calls_table.append(
            new_calls, txn_id, **{high_water_mark_key: high_water_mark}
        ).count()

    counts = IngestCounts(
        message_count, undecodable_count, rejected_count, stored_count
    )
    log.info(
        "history: %d messages, %d undecodable, %d rejected, %d calls stored", *counts
    )
    return counts


def start_ingest(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    every: timedelta | None = None,
    feed_location: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of topic messages, validating each micro-batch against the latest agents and queues.

    If ``feed_location`` is set, new calls are also published to that folder for downstream consumers.
    """
    store.warn_about_missing_tables()
    feed = FolderTopic(store.spark, feed_location, CALLS) if feed_location else None

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        ingest_messages(batch_df, store, txn_id, feed)

    return runner.start(messages, process_batch, checkpoint, every)
