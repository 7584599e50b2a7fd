"""Helpers for running ``foreachBatch`` streaming queries that write to tables."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions.clock import get_time_range
from ringmeter.sources.files import FileSystem
from ringmeter.sources.table import TransactionId


class OutOfOrderBatchError(RuntimeError):
    """Raised for an out-of-order micro-batch when earlier results are final. None of the batch is written."""


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one zero-column row per trigger, to drive processing-time jobs."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).select()


def validate_batch_time_range(
    batch_df: DataFrame, column: str, checkpoint: str, txn_id: TransactionId
) -> tuple[datetime, datetime] | None:
    """Return the batch's min and max timestamps, or None if empty. Raise if it starts before the high-water mark."""
    fs = FileSystem(batch_df.sparkSession, checkpoint)
    path = f"{checkpoint}/reached.json"
    high_water_mark = fs.read_json(path)
    time_range = get_time_range(batch_df, column)
    if time_range and not (
        high_water_mark and high_water_mark["step"] == txn_id.number
    ):
        if high_water_mark and time_range[0] < datetime.fromisoformat(
            high_water_mark["time"]
        ):
            raise OutOfOrderBatchError(
                f"{column} goes back from {high_water_mark['time']} to {time_range[0].isoformat()}; start again with a new "
                "checkpoint and output, and let a micro-batch take all files that are out of order"
            )
        fs.replace_json(
            path, {"step": txn_id.number, "time": time_range[1].isoformat()}
        )
    return time_range


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, TransactionId], object],
    checkpoint: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` at the trigger interval ``every`` or, if unset, until all available input is read.

    After a failure, Spark replays the last micro-batch with the same rows and the same transaction id.
    Table writes are idempotent per transaction, so a job with several tables must write its state table
    last: any missing output is then recomputed from the same state.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint: it is stable across restarts and changes with a new checkpoint.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            process_batch(batch_df, TransactionId(query_id, batch_id))
        except Exception:
            if spark.streams.get(query_id).isActive:
                raise
            # stop() interrupted the micro-batch. Spark treats an error with this name as a clean shutdown.
            raise InterruptedError("java.lang.InterruptedException") from None

    trigger = (
        {"processingTime": f"{every.total_seconds():f} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(on_batch).trigger(**trigger).start()
