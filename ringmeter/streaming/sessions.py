"""Incremental sessionization of each customer's calls, which may arrive out of order.

Spark's session window would have to drop late calls or keep unbounded state. Instead, sessions are stored in
a table partitioned by start day and phone number hash. However late a call is, only the partitions around its
day in its hash bucket are read, and only those with a changed session are rewritten.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions.clock import DAY, HALF_HOUR, shift_timestamp, interval_index
from ringmeter.functions.measures import HAS_PHONE_NUMBER
from ringmeter.operators.spread import filled_tasks
from ringmeter.plans import journeys
from ringmeter.schemas import LONG, STRING, TIMESTAMP, extend_schema, schema
from ringmeter.sources.scratch import cached
from ringmeter.sources.table import HashPartitioning, TransactionId, Table
from ringmeter.streaming import runner

SESSIONS = schema(
    customer_phone=STRING,
    first_ended_at=TIMESTAMP,
    last_ended_at=TIMESTAMP,
    calls_count=LONG,
    abandoned=LONG,
    wait_seconds=LONG,
    last_status=STRING,
)

# Sentinel partition day for the rare sessions that last longer than a day, such as a switchboard's.
_LONG_SESSION_DAY = 10**9

# Rows expand to several times their on-disk size during a sort, so each input split is merged by several tasks.
_TASKS_PER_SPLIT = 3


@dataclass(frozen=True)
class _DayPhonePartitioning(HashPartitioning):
    def on_day(self, day: Column) -> Column:
        """Return the partition id for the row's phone number on ``day``."""
        return day * self.count + super().period()

    def period(self) -> Column:
        is_short = col("last_ended_at") <= shift_timestamp("first_ended_at", DAY)
        return self.on_day(
            when(is_short, interval_index("first_ended_at", DAY)).otherwise(
                _LONG_SESSION_DAY
            )
        )


_PARTITIONING = _DayPhonePartitioning("customer_phone", count=8)


def _open_sessions_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark, location, extend_schema(SESSIONS, last_call_id=STRING), _PARTITIONING
    )


def read_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per session, reflecting all calls processed so far."""
    return _open_sessions_table(spark, location).read().select(*SESSIONS.names)


def _get_candidate_partitions(calls: DataFrame, gap: timedelta) -> set[int]:
    """Return the partitions that may hold sessions extended by ``calls``: a few per day, regardless of volume."""
    days = sequence(
        *(
            interval_index(shift_timestamp("ended_at", offset), DAY)
            for offset in (-gap - DAY, gap)
        )
    )
    exploded_df = calls.withColumn(
        "day", explode(array_append(days, lit(_LONG_SESSION_DAY).cast("long")))
    )
    return {
        row[0]
        for row in exploded_df.select(_PARTITIONING.on_day(col("day")))
        .distinct()
        .collect()
    }


def _repartition_by_phone(df: DataFrame, *source_dfs: DataFrame) -> DataFrame:
    """Repartition ``df`` by phone number, scaling the partition count to the size of ``source_dfs``."""
    return df.repartition(
        _TASKS_PER_SPLIT * sum(map(filled_tasks, source_dfs)), "customer_phone"
    )


def start_caller_sessions(
    calls: DataFrame,
    location: str,
    checkpoint: str,
    gap: timedelta = HALF_HOUR,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain sessions of calls that end less than ``gap`` apart. A late call may merge two sessions."""
    table = _open_sessions_table(calls.sparkSession, location)

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        partial_sessions = journeys.build_partial_sessions(batch_df, gap)
        if not table.exists() or table.has_applied(txn_id):
            table.append(
                journeys.merge_sessions(
                    _repartition_by_phone(partial_sessions, batch_df), gap
                ),
                txn_id,
            )
            return
        existing_df = table.read(_get_candidate_partitions(batch_df, gap)).withColumn(
            "part", _PARTITIONING.period()
        )
        change_tracking_aggs = [
            collect_set("part").alias("parts"),
            bool_or(isnull("part")).alias("has_grown"),
        ]
        combined_df = _repartition_by_phone(
            existing_df.unionByName(partial_sessions, allowMissingColumns=True),
            existing_df,
            batch_df,
        )
        with cached(
            journeys.merge_sessions(combined_df, gap, *change_tracking_aggs)
        ) as sessions:
            old_and_new_partitions = explode(
                array_append("parts", _PARTITIONING.period())
            )
            affected_partitions = {
                row[0]
                for row in sessions.filter("has_grown")
                .select(old_and_new_partitions)
                .distinct()
                .collect()
            }
            table.replace_periods(
                affected_partitions,
                sessions.filter(_PARTITIONING.period().isin(*affected_partitions)),
                txn_id,
            )

    input_df = calls.filter(HAS_PHONE_NUMBER).select(
        "call_id", "customer_phone", "ended_at", "status", "wait_seconds"
    )
    return runner.start(input_df, process_batch, checkpoint, every)
