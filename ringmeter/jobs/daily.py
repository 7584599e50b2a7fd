"""Daily maintenance jobs: incremental totals, archiving and file compaction."""

import logging
from collections import Counter
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from ringmeter.functions.clock import DAY, EPOCH, midnight, utc_day
from ringmeter.plans import totals
from ringmeter.schemas import (
    CALLS,
    DATE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from ringmeter.sources.call_ids import CallIdIndex
from ringmeter.sources.scratch import materialize_checkpoint
from ringmeter.sources.store import TABLES, Store
from ringmeter.sources.table import TimePartitioning, Table

log = logging.getLogger(__name__)

DAILY_TOTALS_SCHEMA = schema(
    day=DATE,
    queue_id=STRING,
    **dict.fromkeys(totals.DAILY_SUMS, LONG),
    increments=INT,
    last_created_at=TIMESTAMP,
)

_INCREMENT_SCHEMA = schema(
    stored_on=DATE, **dict.fromkeys(totals.DAILY_SUMS, LONG), last_created_at=TIMESTAMP
)


def _to_epoch_day(day: date) -> int:
    return (day - EPOCH.date()).days


def totals_table(spark: SparkSession, location: str) -> Table:
    """Return the table of totals per day and queue, with each increment's contribution in ``parts``."""
    return Table(
        spark,
        location,
        extend_schema(DAILY_TOTALS_SCHEMA, parts=ArrayType(_INCREMENT_SCHEMA)),
    )


def merge_daily_totals(
    calls: DataFrame, location: str, through: date | None = None
) -> Table:
    """Incrementally merge calls into the totals table, one ingestion day at a time, up to ``through``.

    Calls with a null ingestion time are merged first. Each increment's checksum is committed with its totals,
    so an interrupted job resumes at the next increment, and a day is merged again if a replay or bulk load
    has added calls to it. For all other days, only the ids and ingestion times are read.
    """
    table = totals_table(calls.sparkSession, location)
    created_at = col("created_at")
    if through:
        calls = calls.filter(
            created_at.isNull() | (created_at < midnight(through) + DAY)
        )
    checksums = dict(totals.increment_checksums(calls).collect())
    applied = table.notes.get("increments", {})
    pending_days = sorted(
        (day for day in checksums if applied.get(str(day)) != checksums[day]),
        key=lambda day: day or date.min,
    )
    if not pending_days:
        return table

    non_null_days = [day for day in pending_days if day]
    is_pending = (
        (created_at >= midnight(non_null_days[0]))
        & utc_day(created_at).isin(non_null_days)
        if non_null_days
        else lit(False)
    )
    increments = materialize_checkpoint(
        totals.daily_increments(
            calls.filter(is_pending | (created_at.isNull() & (None in pending_days)))
        )
    )
    for day in pending_days:
        applied = applied | {str(day): checksums[day]}
        table.replace_all(
            totals.merged_totals(table.read(), increments, day), increments=applied
        )
        log.info("daily totals: merged the calls stored on %s", day or "an unknown day")
    return table


def archive_table(spark: SparkSession, location: str) -> Table:
    """Return the call archive table, partitioned by the UTC day of ``ended_at``."""
    return Table(spark, location, CALLS, TimePartitioning("ended_at", DAY))


def archive_calls(
    calls: DataFrame, location: str, days: Collection[date] | None = None
) -> DataFrame:
    """Overwrite the archive partitions for ``days`` (by default, every day in ``calls``).

    Other partitions are left unchanged. Returns a manifest of the written partitions, computed from their files.
    """
    archive = archive_table(calls.sparkSession, location)
    if days:
        partitions = {_to_epoch_day(day) for day in days}
        in_range = col("ended_at").between(
            midnight(min(days)), midnight(max(days)) + DAY
        )
        calls = calls.filter(in_range & archive.layout.period().isin(*partitions))
    else:
        partitions = archive.layout.periods_of(calls)
    archive.replace_periods(partitions, calls)
    return totals.archive_manifest(archive.read(partitions))


def read_archived_day(spark: SparkSession, location: str, day: date) -> DataFrame:
    """Read the archived calls that ended on ``day``, scanning only that partition."""
    return archive_table(spark, location).read({_to_epoch_day(day)})


def compact(store: Store, before: datetime) -> None:
    """Compact daily partitions that ended by ``before`` and span multiple directories, then rebuild the call id index."""
    for table in map(store.table, TABLES):
        dir_counts = Counter(table.periods())
        if days := {
            day
            for day, count in dir_counts.items()
            if count > 1 and day < table.layout.period_at(before)
        }:
            table.replace_periods(days, table.read(days))
    CallIdIndex(store.table("calls")).rebuild()
