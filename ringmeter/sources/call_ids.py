"""Point lookups of call ids in a call history of any size.

Deduplication has no time limit, so lookups cannot be pruned by date. Instead, a secondary index stores the
ids sorted by hash in small Parquet pages, and each lookup pushes its hashes down to the scan. Only the
latest calls, which are not yet indexed, are read from the history table itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright, shiftrightunsigned, xxhash64

from ringmeter.schemas import LONG, STRING, schema
from ringmeter.sources.table import HashPartitioning, Table

# Larger lookups would touch most pages anyway, so they join against the history's id column instead.
MAX_LOOKUPS = 10_000
# Unindexed calls are scanned directly until they exceed this many bytes or commits. Indexing them rewrites the
# recent index, so when that is large the byte threshold rises to this fraction of its size.
UNSORTED_BYTES = 2 * 2**20
UNSORTED_CHANGES = 30
_UNSORTED_FRACTION = 1 / 16
# Bytes of call history per bucket of the base index.
BUCKET_BYTES = 2**30
_MAX_BUCKETS = 2**14
# Parquet skips pages using each value of a short IN list, but only the min and max of a longer one.
_MAX_IN_LIST_SIZE = 10
_LOOKUPS_PER_SCAN = 200

_INDEX_SCHEMA = schema(id_hash=LONG, call_id=STRING)
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}


class _HashRangeBuckets(HashPartitioning):
    """Buckets with non-overlapping hash ranges, so a hash matches a page in only one bucket."""

    def period(self) -> Column:
        return shiftright(shiftrightunsigned(self.column, 32) * self.count, 32)


def _select_hashed_ids(calls: DataFrame) -> DataFrame:
    return calls.select(xxhash64("call_id").alias("id_hash"), "call_id")


def _chunked(values: Sequence, size: int) -> list[Sequence]:
    return [values[start : start + size] for start in range(0, len(values), size)]


class CallIdIndex:
    """An id index on ``calls``: a bucketed base index, plus one sorted run of ids added since the last ``rebuild``."""

    def __init__(self, calls: Table) -> None:
        self._calls = calls
        self._recent = Table(
            calls.spark,
            f"{calls.path}/_ids/recent",
            _INDEX_SCHEMA,
            options=_SMALL_PAGE_OPTIONS,
        )
        self._settled = Table(
            calls.spark,
            f"{calls.path}/_ids/settled",
            _INDEX_SCHEMA,
            options=_SMALL_PAGE_OPTIONS,
        )
        self._settled.layout = _HashRangeBuckets(
            "id_hash", count=self._settled.notes.get("buckets", 1)
        )

    def rebuild(self) -> None:
        """Rebuild the base index from all calls, scaling the bucket count to the size of the history."""
        num_buckets = min(1 + self._calls.size() // BUCKET_BYTES, _MAX_BUCKETS)
        self._settled.layout = _HashRangeBuckets("id_hash", count=num_buckets)
        self._settled.replace_all(
            _select_hashed_ids(self._calls.read()),
            buckets=num_buckets,
            through=self._calls.version,
        )

    def around(self, events: DataFrame, max_events: int) -> DataFrame:
        """Return stored ``call_id`` values, including every match for ``events`` (at most ``max_events`` rows)."""
        if max_events <= MAX_LOOKUPS:
            self._catch_up()
        if max_events > MAX_LOOKUPS or not self._settled.exists():
            return self._calls.read().select("call_id")
        lookup_keys = sorted(
            set(
                _select_hashed_ids(events)
                .select(self._settled.layout.period(), "id_hash")
                .collect()
            )
        )
        candidates_df = _select_hashed_ids(
            self._calls.read_after(self._sorted_through())
        )
        recent_df = self._recent_ids()
        for key_batch in _chunked(lookup_keys, _LOOKUPS_PER_SCAN):
            buckets, hashes = zip(*key_batch)
            predicates = [
                f"id_hash IN ({', '.join(map(str, chunk))})"
                for chunk in _chunked(hashes, _MAX_IN_LIST_SIZE)
            ]
            candidates_df = candidates_df.union(
                self._settled.read(set(buckets))
                .union(recent_df)
                .filter(" OR ".join(predicates))
            )
        return candidates_df.select("call_id")

    def _sorted_through(self) -> int:
        return max(
            table.notes.get("through", 0) for table in (self._settled, self._recent)
        )

    def _recent_ids(self) -> DataFrame:
        is_stale = self._sorted_through() == self._settled.notes.get("through")
        return self._recent.read().limit(0) if is_stale else self._recent.read()

    def _catch_up(self) -> None:
        indexed_version = self._sorted_through()
        max_bytes = max(UNSORTED_BYTES, _UNSORTED_FRACTION * self._recent.size())
        if (
            self._calls.version - indexed_version <= UNSORTED_CHANGES
            and self._calls.size(indexed_version) <= max_bytes
        ):
            return
        if self._settled.exists():
            ids_df = self._recent_ids().union(
                _select_hashed_ids(self._calls.read_after(indexed_version))
            )
            self._recent.replace_all(
                ids_df.orderBy("id_hash"), through=self._calls.version
            )
        else:
            self.rebuild()
