"""Atomic, idempotent commits to a directory of plain Parquet files.

Spark's append and overwrite modes can fail partway, and a restarted stream replays its last micro-batch.
Each write therefore goes to a hidden staging directory, and one rename commits it as the next ``change=N``.
Superseded files are then removed, so any Parquet reader sees only the current rows. A metadata file in each
commit tells the next writer which transactions have been applied and what is left to clean up after a crash.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ringmeter.functions.clock import EPOCH, get_max_timestamp, interval_index
from ringmeter.sources.files import FileSystem
from ringmeter.sources.readers import create_empty_df
from ringmeter.sources.scratch import cached

REPLACED_FOLDER = "_replaced"
_METADATA_FILE = "_note.json"

# Commits made by this run. Only these are deleted when superseded; others are archived in REPLACED_FOLDER.
_published_here: set[str] = set()


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a table into numbered intervals of ``length`` on a timestamp column, which is also the sort key."""

    column: str
    length: timedelta

    def period(self) -> Column:
        """Return each row's partition id, or 0 if its timestamp is null."""
        return coalesce(interval_index(self.column, self.length), lit(0))

    def period_at(self, timestamp: datetime) -> int:
        """Return the id of the partition containing ``timestamp``."""
        return (timestamp - EPOCH) // self.length

    def periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition ids in ``df``. The result is bounded by time range, not row count."""
        return {row[0] for row in df.select(self.period()).distinct().collect()}


@dataclass(frozen=True)
class HashPartitioning(TimePartitioning):
    """Partitions a table into ``count`` buckets by the hash of a column instead of by time."""

    length: None = None
    count: int = 1

    def period(self) -> Column:
        """Return each row's bucket id."""
        return pmod(xxhash64(self.column), lit(self.count))


class TransactionId(NamedTuple):
    """The idempotency key of a write, such as a micro-batch. Numbers must increase for each writer."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:012d}"


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table after it was opened. Nothing was committed; retry the job."""


@dataclass
class Table:
    """A snapshot of a table as of its last open or refresh, plus the commits made through this instance.

    Each commit records the maximum of the timestamp column ``tracked``. ``options`` are Parquet write options.
    Rows are shuffled by table partition before writing. Set ``rebalances`` to False to skip the shuffle when the
    input's Spark partitions are already balanced and each spans few table partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: TimePartitioning | None = None
    tracked: str | None = None
    options: Mapping[str, str] | None = None
    rebalances: bool = True

    def __post_init__(self) -> None:
        self.path = self.path.rstrip("/")
        self._files = FileSystem(self.spark, self.path)
        self.refresh()

    def refresh(self) -> "Table":
        """Load the latest commit, setting ``version`` to its number and ``notes`` to its metadata."""
        self._changes, self.notes = self._newest()
        self.version = _parse_partition_id(self._changes[-1]) if self._changes else 0
        self._period_folders: list[str] | None = None
        return self

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.version > 0

    def has_applied(self, step: TransactionId | None) -> bool:
        """Return whether this transaction, or a later one from the same writer, has been committed."""
        return step is not None and step.number <= self.notes.get("steps", {}).get(
            step.writer, -1
        )

    def latest(self) -> datetime | None:
        """Return the tracked column's high-water mark from metadata, without scanning any rows."""
        return (
            datetime.fromisoformat(self.notes["latest"])
            if "latest" in self.notes
            else None
        )

    def periods(self) -> list[int]:
        """Return the partition id of each written directory. A frequently repeated id indicates many small files."""
        return [
            partition_id
            for partition_id in self._folders().values()
            if partition_id is not None
        ]

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions using partition pruning."""
        if partition_ids is None:
            return self._scan(self._folders())
        df = self._scan(self._holding(partition_ids.__contains__))
        return (
            df.filter(self.layout.period().isin(*partition_ids))
            if self.notes.get("adopted")
            else df
        )

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read the rows at or after ``start_time``, pruning earlier partitions."""
        data_dirs = self._holding(
            lambda partition_id: partition_id >= self.layout.period_at(start_time)
        )
        return self._scan(data_dirs).filter(col(self.layout.column) >= start_time)

    def read_after(self, version: int) -> DataFrame:
        """Read the rows written by commits after ``version``."""
        data_dirs = self._after(version)
        if any(
            _parse_commit_id(name) in data_dirs
            for name in self.notes.get("replaces", ())
        ):
            data_dirs = [
                name
                for name in self._folders()
                if name in data_dirs or _parse_commit_id(name) in data_dirs
            ]
        return self._scan(data_dirs)

    def size(self, after_version: int = 0) -> int:
        """Return the size in bytes of the table, or of the commits after ``after_version``."""
        return sum(
            self._files.size(self._locate(name)) for name in self._after(after_version)
        )

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populating it from ``df``."""
        if not self.exists():
            self._publish(df)

    def adopt(self, parquet_path: str) -> None:
        """Create the table over external Parquet files, which are never moved or modified."""
        if not self.exists():
            external_uri = FileSystem(self.spark, parquet_path).qualified(parquet_path)
            self._publish(
                None, notes={"adopted": external_uri, **self._latest_note(external_uri)}
            )

    def append(
        self, df: DataFrame, step: TransactionId | None = None, **notes: Any
    ) -> DataFrame:
        """Append ``df`` with metadata ``notes`` and return the written rows; empty if ``step`` was already applied."""
        previous_version = self.version
        self._publish(df, step=step, notes=notes)
        return self.read_after(previous_version)

    def replace_all(
        self, df: DataFrame, step: TransactionId | None = None, **notes: Any
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current rows."""
        self._publish(df, self._after(0), step, notes)

    def replace_periods(
        self,
        partition_ids: Collection[int],
        df: DataFrame,
        step: TransactionId | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the given partitions with ``df``."""
        if external_uri := self.notes.get("adopted"):
            retained_df = self._scan([external_uri]).filter(
                ~self.layout.period().isin(*partition_ids)
            )
            df = retained_df.unionByName(df.select(*self.schema.names))
        self._publish(
            df,
            self._with_emptied(self._holding(partition_ids.__contains__)),
            step,
            notes,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        step: TransactionId | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``updates_df``."""
        if not self.has_applied(step):
            with cached(updates_df):
                partition_ids = self.layout.periods_of(updates_df)
                existing_df = self.read(partition_ids).select(*updates_df.columns)
                self.replace_periods(
                    partition_ids, merge_fn(existing_df.unionByName(updates_df)), step
                )

    def delete_before(self, cutoff: datetime) -> None:
        """Delete the rows before ``cutoff``. At most the partition containing the cutoff is rewritten."""
        cutoff_partition = self.layout.period_at(cutoff)
        is_expired = col(self.layout.column) < cutoff
        boundary_dirs = self._holding(
            lambda partition_id: partition_id == cutoff_partition
        )
        expired_dirs = (
            self._holding(lambda partition_id: partition_id < cutoff_partition)
            - boundary_dirs
        )
        if not self._scan(boundary_dirs).filter(is_expired).isEmpty():
            self._publish(
                self._scan(boundary_dirs).filter(~is_expired),
                self._with_emptied(expired_dirs | boundary_dirs),
            )
        elif expired_dirs:
            self._publish(None, self._with_emptied(expired_dirs))

    def _newest(self) -> tuple[list[str], dict[str, Any]]:
        commit_dirs = self._files.names(self.path, "change=*")
        metadata = (
            self._files.read_json(f"{self.path}/{commit_dirs[-1]}/{_METADATA_FILE}")
            if commit_dirs
            else {}
        )
        if metadata is None:
            raise ConcurrentWriteError(f"{self.path} was replaced while it was opened")
        return commit_dirs, metadata

    def _after(self, version: int) -> list[str]:
        external_uris = (
            [self.notes["adopted"]] if self.notes.get("adopted") and not version else []
        )
        later_commits = [
            name for name in self._changes if _parse_partition_id(name) > version
        ]
        return external_uris + sorted(
            set(later_commits) - set(self.notes.get("replaces", ()))
        )

    def _folders(self) -> dict[str, int | None]:
        """Map each data directory to its partition id, or to None if it is unpartitioned."""
        active_dirs = dict.fromkeys(self._after(0))
        if self.layout is None:
            return active_dirs
        if self._period_folders is None:
            listed_dirs = self._files.names(self.path, "change=*/period=*")
            if self._newest()[1].get("last_replacement", 0) > self.version:
                raise ConcurrentWriteError(
                    f"rows of {self.path} have been replaced since it was opened"
                )
            self._period_folders = listed_dirs
        partition_dirs = sorted(
            set(self._period_folders) - set(self.notes.get("replaces", ()))
        )
        partition_by_dir = {
            name: _parse_partition_id(name)
            for name in partition_dirs
            if _parse_commit_id(name) in active_dirs
        }
        return partition_by_dir | {
            name: None for name in active_dirs if name == self.notes.get("adopted")
        }

    def _holding(self, predicate: Callable[[int], bool]) -> set[str]:
        return {
            name
            for name, partition_id in self._folders().items()
            if partition_id is None or predicate(partition_id)
        }

    def _with_emptied(self, data_dirs: set[str]) -> set[str]:
        """Return the paths to remove for ``data_dirs``, using the whole commit directory if it would be left empty."""
        retained_commits = set(
            map(_parse_commit_id, self._folders().keys() - data_dirs)
        )
        empty_commits = (
            set(self._after(0)) - retained_commits - {self.notes.get("adopted")}
        )
        return empty_commits | {
            name for name in data_dirs if _parse_commit_id(name) not in empty_commits
        }

    def _locate(self, name: str) -> str:
        """Resolve ``name`` to a full path. External files use URIs; all other names are relative to the table."""
        return name if ":" in name else f"{self.path}/{name}"

    def _scan(self, data_dirs: Collection[str]) -> DataFrame:
        if not data_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(
            *map(self._locate, sorted(data_dirs)), recursiveFileLookup=True
        )

    def _latest_note(self, folder: str) -> dict[str, str]:
        max_timestamp = self.tracked and get_max_timestamp(
            self._scan([folder]), self.tracked
        )
        return (
            {"latest": max(max_timestamp, self.latest() or max_timestamp).isoformat()}
            if max_timestamp
            else {}
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        df, partition_col = df.to(self.schema), None
        if self.layout:
            df = df.withColumn("period", self.layout.period())
            if self.rebalances:
                # Rebalancing coalesces small partitions and splits large ones, so skewed data is written in parallel.
                df = df.hint("rebalance", "period")
            df = df.sortWithinPartitions("period", self.layout.column)
            partition_col = "period"
        df.write.options(**(self.options or {})).parquet(
            self._locate(folder), partitionBy=partition_col
        )

    def _publish(
        self,
        df: DataFrame | None,
        replaced_dirs: Collection[str] = (),
        step: TransactionId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        if self.has_applied(step):
            return
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        commit_dir = f"change={self.version + 1:012d}"
        notes = {
            **self.notes,
            **(notes or {}),
            "replaces": sorted(set(replaced_dirs) - {self.notes.get("adopted")}),
        }
        if df is not None:
            self._write(df, staging_dir)
            notes |= self._latest_note(staging_dir)
        if step:
            notes["steps"] = notes.get("steps", {}) | {step.writer: step.number}
        if replaced_dirs:
            notes["last_replacement"] = self.version + 1
        if notes.get("adopted") in replaced_dirs:
            del notes["adopted"]
        self._files.write_json(f"{self.path}/{staging_dir}/{_METADATA_FILE}", notes)

        self._take_out(self.notes.get("replaces", ()))
        has_conflict = (
            self._files.names(self.path, "change=*")[-1:] != self._changes[-1:]
        )
        if has_conflict or not self._files.publish(
            self._locate(staging_dir), self._locate(commit_dir)
        ):
            self._files.discard_own(self._locate(staging_dir))
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.version}"
            )
        _published_here.add(self._locate(commit_dir))
        self._changes = [
            *sorted(set(self._after(0)) - {*replaced_dirs, notes.get("adopted")}),
            commit_dir,
        ]
        self.version, self.notes, self._period_folders = self.version + 1, notes, None
        self._take_out(notes["replaces"])

    def _take_out(self, data_dirs: Collection[str]) -> None:
        for name in data_dirs:
            if self._locate(_parse_commit_id(name)) in _published_here:
                self._files.discard_own(self._locate(name))
                _published_here.discard(self._locate(name))
            else:
                self._files.move(
                    self._locate(name),
                    f"{self.path}/{REPLACED_FOLDER}/{name.replace('/', ',')}",
                )


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _parse_commit_id(folder: str) -> str:
    return folder.partition("/")[0]
