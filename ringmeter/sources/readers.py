"""Batch and streaming file readers that always use an explicit schema."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringmeter.sources.files import FileSystem

# By default, Spark silently skips any new file that is a week older than the latest file it has read.
_UNLIMITED_FILE_AGE = "100000d"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimiser knows to be empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory. Files are listed eagerly, so every action sees the same rows."""
    return spark.read.schema(schema).format(file_format).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a file or a growing directory as a stream, starting with the oldest file.

    Without ``files_per_batch``, each micro-batch includes all new files, regardless of age.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so pass a single file as a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    return reader.load(path)
