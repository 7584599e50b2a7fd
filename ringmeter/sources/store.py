"""The table store: the four tables that the services require, plus their dead-letter tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from ringmeter import schemas
from ringmeter.functions.clock import DAY
from ringmeter.schemas import INT, STRING, STRING_ARRAY, extend_schema
from ringmeter.sources.table import ConcurrentWriteError, TimePartitioning, Table

log = logging.getLogger(__name__)

Result = TypeVar("Result")

REQUIRED_TABLES = ("calls", "agents", "queues", "global_metrics")

TABLES = {
    "calls": (schemas.CALLS, TimePartitioning("ended_at", DAY), "created_at"),
    "agents": (schemas.AGENTS, None),
    "queues": (schemas.QUEUES, None),
    "global_metrics": (schemas.GLOBAL_METRICS, TimePartitioning("calculated_at", DAY)),
    "refused_requests": (
        extend_schema(schemas.INTAKE_REQUESTS, http_status=INT, reason=STRING),
        TimePartitioning("received_at", DAY),
    ),
    "undecodable_messages": (
        extend_schema(schemas.TOPIC_MESSAGES, reason=STRING),
        TimePartitioning("arrived_at", DAY),
    ),
    "quarantine": (
        extend_schema(schemas.CALL_EVENTS, position=INT, reasons=STRING_ARRAY),
        TimePartitioning("arrived_at", DAY),
    ),
    "overtaken_events": (
        extend_schema(schemas.CALL_EVENTS, position=INT),
        TimePartitioning("arrived_at", DAY),
    ),
    "refused_agents": (extend_schema(schemas.AGENT_FEED, reasons=STRING_ARRAY), None),
    "refused_queues": (extend_schema(schemas.QUEUE_FEED, reasons=STRING_ARRAY), None),
}


class Store:
    """A set of tables stored under ``root``; ``locations`` overrides the paths of individual tables."""

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ) -> None:
        unknown_tables = set(locations or ()) - set(TABLES)
        if unknown_tables:
            raise ValueError(
                f"the store has no table named {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self._locations = {name: f"{self.root}/{name}" for name in TABLES} | dict(
            locations or {}
        )

    def table(self, name: str) -> Table:
        """Open a table at its latest version. A table that does not exist yet reads as empty."""
        return Table(self.spark, self._locations[name], *TABLES[name])

    def reading(
        self,
        table_names: Sequence[str],
        job: Callable[..., Result],
        max_attempts: int = 5,
    ) -> Result:
        """Call ``job`` with a DataFrame per table, retrying if it fails after a concurrent write to any of them."""
        tables = [self.table(name) for name in table_names]
        try:
            return job(*[table.read() for table in tables])
        except (ConcurrentWriteError, PySparkException, Py4JJavaError):
            if max_attempts == 1 or all(
                table.version == table.refresh().version for table in tables
            ):
                raise
        return self.reading(table_names, job, max_attempts - 1)

    def warn_about_missing_tables(self) -> list[str]:
        """Log a warning for each missing required table and return their names. A non-fatal startup check."""
        missing_tables = [
            name for name in REQUIRED_TABLES if not self.table(name).exists()
        ]
        for name in missing_tables:
            log.warning(
                "required table %s is missing at %s", name, self._locations[name]
            )
        return missing_tables
