"""Streaming alerts computed from events in arrival order. Each alert is appended to its table exactly once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions.clock import DAY, HALF_HOUR, floor_to
from ringmeter.functions.display import sla_band
from ringmeter.functions.measures import kpi_column, sum_aggregates, build_aggregates
from ringmeter.operators.keyed import last_per_key
from ringmeter.plans import journeys
from ringmeter.schemas import (
    BOOLEAN,
    LONG,
    DOUBLE,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from ringmeter.sources.scratch import cached
from ringmeter.sources.table import TimePartitioning, TransactionId, Table
from ringmeter.streaming import runner

BAND_ALERTS = schema(
    queue=STRING,
    slot_start=TIMESTAMP,
    previous_band=STRING,
    band=STRING,
    calls_count=LONG,
    service_level=DOUBLE,
)
OVERDUE_CALLBACKS = schema(
    event_id=LONG, call_id=STRING, customer_phone=STRING, queue=STRING, due_at=TIMESTAMP
)

_SLOTS = schema(
    queue=STRING,
    slot_start=TIMESTAMP,
    calls_count=LONG,
    within_sla=LONG,
    is_judged=BOOLEAN,
)
_CALLBACK_TIMERS = extend_schema(OVERDUE_CALLBACKS, arrived_at=TIMESTAMP)


def band_alerts_table(spark: SparkSession, location: str) -> Table:
    """Open the band alerts table, with one row per window in which a queue's SLA band changed."""
    return Table(spark, location, BAND_ALERTS, TimePartitioning("slot_start", DAY))


def start_band_alerts(
    events: DataFrame,
    location: str,
    checkpoint: str,
    slot: timedelta = timedelta(minutes=5),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that alerts when a queue's SLA band changes between closed windows. The initial band is 'good'.

    Tumbling windows of length ``slot`` close once an event arrives at or after their end. Each queue's open window
    and latest closed window are kept as state between micro-batches. Out-of-order rows, which a watermark would
    drop, fail the query instead.
    """
    alerts_table = band_alerts_table(events.sparkSession, location)
    state_table = Table(events.sparkSession, f"{checkpoint}/slots", _SLOTS)
    count_cols = ("calls_count", "within_sla")
    previous_band = lag("band", default="good").over(
        Window.partitionBy("queue").orderBy("slot_start")
    )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        if state_table.has_applied(txn_id) or not (
            time_range := runner.validate_batch_time_range(
                batch_df, "arrived_at", checkpoint, txn_id
            )
        ):
            return
        counts_df = batch_df.groupBy(
            "queue", floor_to("arrived_at", slot).alias("slot_start")
        ).agg(*build_aggregates(*count_cols))
        grouped = (
            state_table.read()
            .unionByName(counts_df, allowMissingColumns=True)
            .groupBy("queue", "slot_start")
        )
        is_closed = col("slot_start") <= time_range[1] - slot
        with cached(
            grouped.agg(
                *sum_aggregates(*count_cols), F.max("is_judged").alias("is_judged")
            )
        ) as windows_df:
            closed_df = windows_df.filter(is_closed)
            sla_df = closed_df.withColumn("service_level", kpi_column("sla_percent"))
            bands_df = sla_df.withColumn("band", sla_band("service_level")).withColumn(
                "previous_band", previous_band
            )
            alerts_table.append(
                bands_df.filter("is_judged IS NULL AND band != previous_band"), txn_id
            )
            latest_closed_df = last_per_key(
                closed_df, ["queue"], ["slot_start"]
            ).withColumn("is_judged", lit(True))
            state_table.replace_all(
                latest_closed_df.unionByName(windows_df.filter(~is_closed)), txn_id
            )

    input_df = events.fillna({"queue": ""}).select("arrived_at", "queue", "sla_met")
    return runner.start(input_df, process_batch, checkpoint, every)


def overdue_callbacks_table(spark: SparkSession, location: str) -> Table:
    """Open the overdue callbacks table, with one row per abandoned event whose caller was not reached in time."""
    return Table(spark, location, OVERDUE_CALLBACKS, TimePartitioning("due_at", DAY))


def start_overdue_callbacks(
    events: DataFrame,
    location: str,
    checkpoint: str,
    within: timedelta = HALF_HOUR,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that alerts on abandoned calls with no follow-up conversation in the ``within`` time limit.

    Only callback timers that are neither fulfilled nor overdue are kept as state between micro-batches.
    """
    alerts_table = overdue_callbacks_table(events.sparkSession, location)
    state_table = Table(events.sparkSession, f"{checkpoint}/watches", _CALLBACK_TIMERS)

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        if not (
            time_range := runner.validate_batch_time_range(
                batch_df, "arrived_at", checkpoint, txn_id
            )
        ):
            return
        _, latest_arrival = time_range
        timers_df = (
            state_table.read()
            .unionByName(journeys.callback_deadlines(batch_df, within))
            .distinct()
        )
        with cached(
            journeys.unfulfilled_callbacks(timers_df, batch_df, within)
        ) as unfulfilled_df:
            alerts_table.append(
                unfulfilled_df.filter(col("due_at") < latest_arrival), txn_id
            )
            state_table.replace_all(
                unfulfilled_df.filter(col("due_at") >= latest_arrival), txn_id
            )

    input_df = events.select(
        "event_id", "arrived_at", "call_id", "customer_phone", "queue", "status"
    )
    return runner.start(input_df, process_batch, checkpoint, every)
