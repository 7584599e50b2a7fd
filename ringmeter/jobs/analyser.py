"""Write metric runs, either as a single run with retention cleanup or as a historical backfill."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from ringmeter.functions import clock
from ringmeter.plans import metrics
from ringmeter.schemas import METRIC_RUNS
from ringmeter.settings import DEFAULT_RUNS, RunSettings
from ringmeter.sources.store import Store
from ringmeter.sources.table import TimePartitioning, TransactionId, Table

log = logging.getLogger(__name__)


def _row_id() -> Column:
    return shiftrightunsigned(
        xxhash64("calculated_at", "time_window", "queue_id", "name"), 1
    )


def write_runs(
    table: Table,
    runs: DataFrame,
    start_time: datetime,
    end_time: datetime,
    txn_id: TransactionId | None = None,
) -> None:
    """Atomically write the runs from ``start_time`` through ``end_time``, replacing any previous attempt.

    The row id is a hash of the run time, window, queue and name, so it needs no counter and is deterministic
    across task retries and reruns. Rows with other ids were not written by this job and are preserved.
    """
    row_id = _row_id()
    new_rows = runs.withColumn("id", row_id)
    is_previous_attempt = col("calculated_at").between(start_time, end_time) & (
        col("id") == row_id
    )
    if table.read_since(start_time).filter(is_previous_attempt).isEmpty():
        table.append(new_rows, txn_id)
    else:
        partitions = range(
            table.layout.period_at(start_time), table.layout.period_at(end_time) + 1
        )
        table.replace_periods(
            partitions,
            table.read(partitions).filter(~is_previous_attempt).unionByName(new_rows),
            txn_id,
        )


def run_once(
    store: Store, as_of: datetime | None = None, settings: RunSettings = DEFAULT_RUNS
) -> DataFrame:
    """Compute and write the run at ``as_of``, delete expired metrics, and return the stored run.

    ``as_of`` defaults to the ingestion time of the latest call, or the current time if that is unknown.
    All metrics use one snapshot of the calls table, and only the days in the lookback window are read.
    """
    store.warn_about_missing_tables()
    calls = store.table("calls")
    metrics_table = store.table("global_metrics")
    as_of = as_of or calls.latest() or clock.now()
    run = metrics.run_at(calls.read_since(as_of - settings.reach), as_of, settings)
    write_runs(metrics_table, run, as_of, as_of)
    metrics_table.delete_before(as_of - settings.retention)
    log.info("metric run at %s stored", as_of.isoformat())
    is_current_run = (col("calculated_at") == as_of) & (col("id") == _row_id())
    return (
        metrics_table.read_since(as_of)
        .filter(is_current_run)
        .select(*METRIC_RUNS.names)
    )


def delete_expired_metrics(
    store: Store, as_of: datetime | None = None, settings: RunSettings = DEFAULT_RUNS
) -> None:
    """Delete metric rows past their retention at ``as_of``, which defaults to the latest run time."""
    table = store.table("global_metrics")
    as_of = as_of or clock.get_max_timestamp(table.read(), "calculated_at")
    if as_of:
        table.delete_before(as_of - settings.retention)


def history_table(spark: SparkSession, location: str, rebalances: bool = True) -> Table:
    """Return the table of backfilled runs, partitioned by UTC day."""
    return Table(
        spark,
        location,
        METRIC_RUNS,
        TimePartitioning("calculated_at", clock.DAY),
        rebalances=rebalances,
    )


def backfill(
    calls: DataFrame,
    location: str,
    settings: RunSettings = DEFAULT_RUNS,
    days: Collection[date] | None = None,
) -> Table:
    """Recompute and overwrite the runs for the given UTC ``days`` (all days by default)."""
    # Runs are already partitioned by day, with tasks sized for the full dataset. Only partial backfills need a rebalance.
    history = history_table(calls.sparkSession, location, rebalances=bool(days))
    if days:
        day_starts = sorted(map(clock.midnight, days))
        partitions = {history.layout.period_at(day_start) for day_start in day_starts}
        in_range = col("ended_at").between(
            day_starts[0] - settings.reach, day_starts[-1] + clock.DAY
        )
        runs = metrics.compute_backfill_runs(calls.filter(in_range), settings)
        history.replace_periods(
            partitions, runs.filter(history.layout.period().isin(*partitions))
        )
    else:
        history.replace_all(metrics.compute_backfill_runs(calls, settings))
    return history
