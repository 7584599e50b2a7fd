"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ringmeter.sources.files import FileSystem


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="ringmeter-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory and return the checkpointed DataFrame."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet, by default in the scratch directory, and read them back.

    Unlike a checkpoint, the result is compressed, supports pruning and pushdown, and has size statistics.
    """
    path = path or new_folder(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``materialize_parquet`` whose tables are deleted when the block exits."""
    temp_dir = new_folder(spark, "scratch")
    try:
        yield lambda rows, **kwargs: materialize_parquet(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", **kwargs
        )
    finally:
        FileSystem(spark, temp_dir).discard_own(temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
