"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from ringmeter.queries.catalogue import get_reference_sql
from ringmeter.schemas import INPUT_TABLES


def records(result):
    """Collect a DataFrame or Arrow table as a list of dicts, with timestamps in UTC."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame as a list of tuples in deterministic order."""
    return _sort_rows(records(df.select(*columns) if columns else df))


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def _sort_rows(rows):
    def sort_key(row):
        exact_keys = [
            (value is not None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]
        return [
            (True, float(f"{value:.7g}")) if isinstance(value, float) else key
            for key, value in zip(exact_keys, row)
        ]

    return sorted((tuple(row.values()) for row in rows), key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that both results have the same columns and rows, within floating-point tolerance."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        _sort_rows(records(actual)), _sort_rows(records(expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def assert_matches_sql(actual, query, data_dir):
    """Assert that the result matches the output of the query's reference SQL."""
    assert_same_rows(actual, run_sql(get_reference_sql(query), data_dir))
