"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, computing it once per row."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows by the hash of their ``id``."""
    # Filter first; otherwise every task would send its own top rows to the task that applies the global limit.
    max_hash = min(
        2**64 * (2 * sample_size + 100) // max(df.count(), 1) - 2**63, 2**63 - 1
    )
    return (
        df.filter(xxhash64("id") <= max_hash)
        .orderBy(xxhash64("id"), "id")
        .limit(sample_size)
    )


def sample_labels(texts: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` ``(id, label)`` rows for ids in ``texts``, keeping the maximum label per id."""
    deduplicated_labels = (
        labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    )
    return sample_by_hash(
        deduplicated_labels.join(texts.select("id"), "id", "semi"), sample_size
    )


def with_texts(sample: DataFrame, texts: DataFrame) -> DataFrame:
    """Join one ``text`` to each row of a sample small enough to broadcast. Only matching texts are shuffled."""
    return (
        texts.join(broadcast(sample), "id")
        .groupBy(*sample.columns)
        .agg(F.max("text").alias("text"))
    )
