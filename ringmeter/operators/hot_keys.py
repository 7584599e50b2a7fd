"""Skew-aware running aggregates: keys too large for one task are detected by sampling and split into blocks."""

import json
import random
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ringmeter.functions.clock import RFC_3339_OPTIONS
from ringmeter.operators.scan import RunningAggregate, with_running_aggregates
from ringmeter.sources.scratch import materialize_parquet

# Session config for the row count below which a key is not worth splitting, regardless of its share of the data.
HOT_KEY_THRESHOLD_CONF = "spark.ringmeter.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 200_000

# The sample size scales with the shuffle partition count up to a cap, independent of data volume.
_SAMPLES_PER_PARTITION = 100
_MAX_SAMPLE_SIZE = 200_000
# A key sampled this many times would fill a large part of a shuffle partition on its own.
_HOT_KEY_SAMPLES = 32
# A key sampled this many times would add a few percent to a shuffle partition.
_FREQUENT_KEY_SAMPLES = 4


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD))
    )


def _sample_size(df: DataFrame) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(_SAMPLES_PER_PARTITION * shuffle_partitions, _MAX_SAMPLE_SIZE)


def has_frequent_key(df: DataFrame, key: str) -> Column:
    """Return a non-null predicate for rows whose key is sampled often enough to skew a shuffle partition.

    Always false if ``df`` has fewer rows than the hot key threshold. Triggers up to two Spark jobs.
    """
    row_count = df.count()
    if row_count < max(_get_hot_key_threshold(df), 1):
        return lit(False)
    sampled = df.select(key).sample(min(_sample_size(df) / row_count, 1.0), seed=0)
    key_counts = Counter(row[0] for row in sampled.select(xxhash64(key)).collect())
    return xxhash64(key).isin(
        [
            key_hash
            for key_hash, count in key_counts.items()
            if count >= _FREQUENT_KEY_SAMPLES
        ]
    )


def _sample_hot_keys(
    df: DataFrame, row_count: int, key: str, order_by: Sequence[str]
) -> tuple[set[int], list[dict]]:
    """Return the hashes of the hot keys, and the ``order_by`` columns of their sampled rows as JSON values."""
    sampled = df.sample(
        min(
            _sample_size(df) / row_count,
            _HOT_KEY_SAMPLES / _get_hot_key_threshold(df),
            1.0,
        ),
        seed=0,
    )
    rows = sampled.select(
        xxhash64(key), to_json(struct(*order_by), RFC_3339_OPTIONS)
    ).collect()
    hot_hashes = {
        key_hash
        for key_hash, n in Counter(key_hash for key_hash, _ in rows).items()
        if n >= _HOT_KEY_SAMPLES
    }
    return hot_hashes, [
        json.loads(sort_key) for key_hash, sort_key in rows if key_hash in hot_hashes
    ]


def with_range_bucket(
    df: DataFrame, sort_key: Column, boundaries: Sequence
) -> DataFrame:
    """Increment ``_passed`` from 0 to the number of ``boundaries`` at or below ``sort_key``; null stays null.

    The binary search is unrolled into one projection per step, since higher-order functions lack codegen.
    """
    df = df.withColumn("_place", sort_key)
    boundary_array = from_json(
        lit(json.dumps(boundaries)), ArrayType(df.schema["_place"].dataType)
    )
    df = df.withColumn("_cuts", sort_array(boundary_array))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = f"_passed + {2**bit}"
        df = df.withColumn(
            "_passed",
            expr(f"if(get(_cuts, {candidate} - 1) <= _place, {candidate}, _passed)"),
        )
    return df.drop("_place", "_cuts")


def with_skew_aware_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order_by``: a timestamp followed by tie-breakers.

    Remaining ties are ordered arbitrarily. Hot keys are split using their sampled rows as range boundaries, so
    blocks are roughly balanced for any distribution. The sample affects only partitioning, never correctness.

    Inputs that reach the hot key threshold are materialized first to avoid recomputation. If given,
    ``sized_like`` is counted for that check instead; it should be cheaper to count and have at least as many rows.
    """
    if (df if sized_like is None else sized_like).count() < _get_hot_key_threshold(df):
        return with_running_aggregates(df, [key], order_by, aggregates)
    df = materialize_parquet(df)
    hot_hashes, samples = _sample_hot_keys(df, max(df.count(), 1), key, order_by)
    if not hot_hashes:
        return with_running_aggregates(df, [key], order_by, aggregates)

    sort_key = col(order_by[0])
    boundaries = [row.get(order_by[0]) for row in samples]
    if max(Counter(boundaries).values()) >= _HOT_KEY_SAMPLES:
        # A single timestamp is also hot, so split its rows by the tie-breakers and then by a salt.
        sort_key = struct(
            *order_by, pmod(F.hash(*df.columns), len(samples)).alias("_salt")
        )
        salts = random.Random(0).sample(range(len(samples)), len(samples))
        boundaries = [row | {"_salt": salt} for row, salt in zip(samples, salts)]

    is_hot = xxhash64(key).isin(*hot_hashes)
    bucketed = with_range_bucket(
        df.withColumn("_passed", when(is_hot, 0)), sort_key, boundaries
    )
    return with_running_aggregates(
        bucketed, [key], order_by, aggregates, col("_passed"), is_hot
    ).drop("_passed")
