"""Heavy-hitter detection for a column, without shuffling the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

# Per-task sketches are first merged into this many groups to limit the fan-in of the final merge.
_MERGE_GROUPS = 1024


def frequent_values(df: DataFrame, value: Column, one_in: int) -> DataFrame:
    """Return each ``value`` in at least 1/``one_in`` of the rows, with its count ``estimate`` and the row ``total``.

    Uses Spark's frequent-items sketch, whose error bounds are deterministic: there are no false negatives,
    and an estimate never undercounts, nor overcounts by more than a quarter of the threshold.
    Returns at most ``2 * one_in`` rows.
    """
    max_tracked = 12 * one_in
    sketches = (
        df.select(
            value.alias("value"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that an empty input, which has no sketch to read, yields no row.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_values = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "total"
    )
    return top_values.toDF("value", "estimate", "total").filter(
        f"estimate * {one_in} >= total"
    )
