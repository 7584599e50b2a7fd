"""Restore a consistent store from a corrupted copy of its four tables."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ringmeter.plans import integrity
from ringmeter.schemas import RESTORED_TABLES, INPUT_TABLES, STRING, extend_schema
from ringmeter.sources.scratch import materialize_parquet
from ringmeter.sources.store import Store
from ringmeter.sources.table import TransactionId, Table

log = logging.getLogger(__name__)

_RESTORE_STEP = TransactionId("restore", 0)


def rejected_rows_table(store: Store, name: str) -> Table:
    """Return the table of rows that were not restored to ``name``, with all their columns and their outcome."""
    schema = extend_schema(INPUT_TABLES[RESTORED_TABLES[name]], outcome=STRING)
    return Table(store.spark, f"{store.root}/not_restored/{name}", schema)


def restore(store: Store, backups: Mapping[str, DataFrame]) -> DataFrame:
    """Load the valid rows of ``backups`` into an empty store, and return each row's outcome.

    Each table is written atomically and only once, so the job is safe to rerun after a failure.
    """
    tables = {name: store.table(name) for name in integrity.CONSTRAINTS}
    for table in tables.values():
        if (
            not table.has_applied(_RESTORE_STEP)
            and table.exists()
            and not table.read().isEmpty()
        ):
            raise ValueError(
                f"{table.path} holds rows already; restore into an empty store"
            )

    loaded, outcomes = {}, []
    for name, table in tables.items():
        validated = materialize_parquet(
            integrity.with_load_outcomes(name, backups[name], loaded),
            partition_by="outcome",
        )
        loaded[name] = validated.filter("outcome = 'loaded'")
        rejected_rows_table(store, name).replace_all(
            validated.filter("outcome != 'loaded'"), _RESTORE_STEP
        )
        table.replace_all(loaded[name], _RESTORE_STEP)
        outcomes.append(
            validated.select(lit(name).alias("table_name"), "row_id", "outcome")
        )
        log.info("restore: %s is loaded", name)
    return reduce(DataFrame.union, outcomes)
