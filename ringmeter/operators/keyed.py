"""Deduplication, ranking and joins by key that avoid sending all rows of a key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ringmeter.sources.scratch import materialize_checkpoint

MAX_BROADCAST_BYTES = 100_000_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. With partial aggregation, each task shuffles only one row per key."""
    payload = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key; see ``first_per_key``. Also supports streaming DataFrames."""
    payload = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(max_by(payload, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows overall, with a 1-based ``position``. Only these are ranked in a single task."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based ``position``, using a range-partitioned sort and per-partition offsets."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so checkpoint to ensure counting and numbering see the same partitions.
    indexed = materialize_checkpoint(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_sizes = indexed.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets = partition_sizes.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - last AS _offset"
    )
    return left_join_null_safe(indexed, offsets, ["_range"]).selectExpr(
        "_serial + _offset AS position", *df.columns
    )


def left_join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that has one row per key, using null-safe equality.

    Spark broadcasts ``lookup`` if it turns out to be small, and otherwise splits skewed partitions.
    Skew join handling requires both sides to come directly from a shuffle. The null-safe comparison
    ensures this, even when ``lookup`` is an aggregate that is already partitioned by the join keys.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, "left").drop(
        *key_aliases.values()
    )


def with_key_exists_flag(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    flag_col: str,
    is_given: str | None = None,
) -> DataFrame:
    """Add ``flag_col``: true if the row's ``key`` exists in ``lookup``, else null. Lookup keys must be unique.

    Only rows matching the SQL predicate ``is_given`` (default: a non-null key) are looked up. To avoid skew,
    the other rows are salted with a hash of their first two columns, which should have high cardinality.
    """
    has_key = expr(is_given or f"{key} IS NOT NULL")
    salt = when(has_key, lit(0)).otherwise(F.hash(*df.columns[:2]).bitwiseOR(1))
    flagged_keys = lookup.select(col(key).alias("_known"), lit(True).alias(flag_col))
    join_condition = struct(col(key).alias("key"), salt.alias("scatter")) == struct(
        col("_known").alias("key"), lit(0).alias("scatter")
    )
    return df.join(flagged_keys, join_condition, "left").drop("_known")


def broadcast_if_small(df: DataFrame, max_rows: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if the upper bounds on row count and row size fit within ``MAX_BROADCAST_BYTES``.

    Spark does not know the size of a derived table at planning time, and shuffles the large side of the join
    while measuring it. Inputs above the limit fall back to that behaviour.
    """
    return broadcast(df) if max_rows * row_bytes <= MAX_BROADCAST_BYTES else df
