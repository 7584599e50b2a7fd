"""Read input tables by name."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ringmeter.schemas import INPUT_TABLES
from ringmeter.sources.files import FileSystem
from ringmeter.sources.readers import read_files, stream_files
from ringmeter.sources.store import REQUIRED_TABLES, Store


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables stored as ``<name>.parquet``. Batch reads also accept a store's root directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return posixpath.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        if name in REQUIRED_TABLES and not FileSystem(self.spark, self.folder).exists(
            self.path(name)
        ):
            store_table = Store(self.spark, self.folder).table(name)
            if store_table.exists():
                return store_table.read()
        return read_files(self.spark, self.path(name), INPUT_TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a full table as a streaming DataFrame."""
        return stream_files(self.spark, self.path(name), INPUT_TABLES[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from ``folder``, in the order given."""
    return [Inputs(spark, folder).read(name) for name in names]
