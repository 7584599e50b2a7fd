"""Intake service: publish events from the request log and track ingestion counts."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions.clock import DAY, interval_index
from ringmeter.functions.measures import sum_aggregates
from ringmeter.operators.scan import RunningAggregate, with_running_aggregates
from ringmeter.plans import intake
from ringmeter.schemas import LONG, TIMESTAMP, schema
from ringmeter.sources.files import FileSystem
from ringmeter.sources.scratch import cached
from ringmeter.sources.store import Store
from ringmeter.sources.table import TimePartitioning, TransactionId, Table
from ringmeter.sources.topic import Topic
from ringmeter.streaming import runner

log = logging.getLogger(__name__)

COUNTERS = schema(
    minute_start=TIMESTAMP, requests=LONG, refused=LONG, events_received=LONG
)


class IntakeCounts(NamedTuple):
    """Request and event counts for one batch."""

    requests: int
    refused: int
    events_received: int
    events_published: int


def publish(
    requests: DataFrame, topic: Topic, rejected_table: Table, txn_id: TransactionId
) -> IntakeCounts:
    """Publish events from accepted requests and store the rejected requests. Idempotent per ``txn_id``."""
    with cached(intake.validate_requests(requests)) as validated_df:
        request_count, rejected_count, event_count = validated_df.selectExpr(
            "count(1)",
            "count_if(events IS NULL)",
            "coalesce(sum(array_size(events)), 0)",
        ).first()
        if rejected_count:
            rejected_table.append(intake.rejected_requests(validated_df), txn_id)
        published_count = topic.publish(
            intake.requests_to_messages(validated_df), str(txn_id)
        ).count()

    counts = IntakeCounts(
        request_count,
        rejected_count,
        events_received=event_count,
        events_published=published_count,
    )
    log.info(
        "intake: %d requests, %d refused, %d events received, %d published", *counts
    )
    return counts


def get_totals_path(store: Store) -> str:
    """Return the path of the JSON file that holds the running ``IntakeCounts`` totals."""
    return f"{store.root}/intake_totals.json"


def _add_to_totals(store: Store, counts: IntakeCounts, txn_id: TransactionId) -> None:
    fs = FileSystem(store.spark, store.root)
    totals = fs.read_json(get_totals_path(store)) or {}
    if totals.get("last_step") != str(txn_id):
        updated_totals = {
            name: totals.get(name, 0) + count
            for name, count in counts._asdict().items()
        }
        fs.replace_json(
            get_totals_path(store), updated_totals | {"last_step": str(txn_id)}
        )


def start_publishing(
    requests: DataFrame,
    topic: Topic,
    store: Store,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish a stream of requests to the topic and maintain running totals of the intake counts."""

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        _add_to_totals(
            store,
            publish(batch_df, topic, store.table("refused_requests"), txn_id),
            txn_id,
        )

    return runner.start(requests, process_batch, checkpoint, every)


def _open_counters_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, COUNTERS, TimePartitioning("minute_start", DAY))


def start_counters(
    requests: DataFrame, location: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain per-minute request, rejection and event counts. Late requests update their original minute."""
    counters_table = _open_counters_table(requests.sparkSession, location)

    def sum_counters(df: DataFrame) -> DataFrame:
        return df.groupBy("minute_start").agg(
            *sum_aggregates("requests", "refused", "events_received")
        )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        counters_table.merge(
            intake.counters_per_minute(intake.validate_requests(batch_df)),
            sum_counters,
            txn_id,
        )

    return runner.start(requests, process_batch, checkpoint, every)


def read_counters(spark: SparkSession, location: str) -> DataFrame:
    """Read the counters and add a running event total. If stored, a late request would change every later row."""
    running_aggregates = {
        "total_events_received": RunningAggregate("sum", "events_received", "through")
    }
    counters_df = _open_counters_table(spark, location).read()
    return with_running_aggregates(
        counters_df,
        [],
        ["minute_start"],
        running_aggregates,
        interval_index("minute_start", DAY),
    )
