"""Schedule metric runs by the calls' ingestion time rather than the wall clock."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions.clock import get_max_timestamp, ceil_datetime
from ringmeter.jobs.analyser import write_runs
from ringmeter.plans import metrics
from ringmeter.settings import DEFAULT_RUNS, RunSettings
from ringmeter.sources.store import Store
from ringmeter.sources.table import TransactionId, Table
from ringmeter.streaming import runner


def start_schedule(
    calls: DataFrame,
    store: Store,
    checkpoint: str,
    settings: RunSettings = DEFAULT_RUNS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update the store's metrics table from a stream of calls ordered by ``created_at``.

    A run is computed at every interval boundary, up to the first one at or after the latest call. The latest
    run is recomputed while calls stored before it keep arriving; earlier runs are final and are deleted after
    the retention period. State holds only the calls that upcoming runs can include.
    """
    calls = calls.filter("created_at IS NOT NULL").select(*metrics.CALL_COLUMNS)
    state_table = Table(store.spark, f"{checkpoint}/recent_calls", calls.schema)

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        if state_table.has_applied(txn_id) or not (
            time_range := runner.validate_batch_time_range(
                batch_df, "created_at", checkpoint, txn_id
            )
        ):
            return
        earliest, latest = time_range
        high_water_mark = (
            get_max_timestamp(state_table.read(), "created_at")
            if state_table.exists()
            else earliest
        )
        first_run_at = ceil_datetime(high_water_mark, settings.beat)
        last_run_at = ceil_datetime(latest, settings.beat)

        metrics_table = store.table("global_metrics")
        recent_calls = state_table.read().unionByName(batch_df)
        write_runs(
            metrics_table,
            metrics.compute_scheduled_runs(
                recent_calls, first_run_at, last_run_at, settings
            ),
            first_run_at,
            last_run_at,
            txn_id,
        )
        metrics_table.delete_before(last_run_at - settings.retention)
        # Always retain the latest call, because it provides the stream's high-water mark.
        should_retain = (col("ended_at") >= last_run_at - settings.reach) | (
            col("created_at") == latest
        )
        state_table.replace_all(recent_calls.filter(should_retain), txn_id)

    return runner.start(calls, process_batch, checkpoint, every)
