"""Initialize a store."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from ringmeter.sources.store import REQUIRED_TABLES, Store


def create_missing_tables(
    store: Store, initial_rows: Mapping[str, DataFrame] | None = None
) -> None:
    """Create and seed any missing required tables. Existing tables are left unchanged."""
    for name in REQUIRED_TABLES:
        store.table(name).create((initial_rows or {}).get(name))


def inspect_tables(store: Store) -> DataFrame:
    """Run the startup check and return ``present`` and ``row_count`` for each required table."""
    missing = store.warn_about_missing_tables()

    def get_table_status(name: str) -> DataFrame:
        present = lit(name not in missing)
        row_count = when(present, count("*")).alias("row_count")
        return (
            store.table(name)
            .read()
            .agg(lit(name).alias("table_name"), present.alias("present"), row_count)
        )

    return reduce(DataFrame.union, map(get_table_status, REQUIRED_TABLES))
