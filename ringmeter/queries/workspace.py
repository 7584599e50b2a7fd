"""A scratch workspace in the shared folder, for queries that run jobs that write data."""

from pyspark.sql import SparkSession

from ringmeter.jobs.bootstrap import create_missing_tables
from ringmeter.sources.inputs import Inputs
from ringmeter.sources.scratch import new_folder
from ringmeter.sources.store import Store
from ringmeter.sources.topic import FolderTopic


class Workspace:
    """The input tables, plus isolated locations for a job's output, checkpoint, topic and store."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._folder = new_folder(spark, "workspace")
        self.inputs = Inputs(spark, data_dir)
        self.output = f"{self._folder}/output"
        self.checkpoint = f"{self._folder}/checkpoint"
        self.topic = FolderTopic(spark, f"{self._folder}/topic")

    def store(self, *seed_tables: str) -> Store:
        """Create a store, seeding ``seed_tables`` from the inputs without copying. Other tables start empty."""
        store = Store(self.inputs.spark, f"{self._folder}/store")
        for name in seed_tables:
            store.table(name).adopt(self.inputs.path(name))
        create_missing_tables(store)
        return store
