"""Partitioning helpers that spread expensive work across the cluster when the input has few partitions."""

from pyspark.sql import DataFrame


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Rebalance ``rows`` across all cores, unless it already has more partitions than there are cores.

    A few topic partitions, or a file with few row groups, would leave most cores idle. Such an input has
    at most one split per core, so the shuffle is small. Large and streaming inputs are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() > num_cores:
        return rows
    return rows.hint("rebalance", num_cores)


def filled_tasks(rows: DataFrame) -> int:
    """Return a shuffle partition count for ``rows``: one per input split, capped at the session setting."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min(rows.rdd.getNumPartitions(), shuffle_partitions), 1)
