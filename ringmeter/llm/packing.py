"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 5,000 tokens is split into sequences of 2048, 2048, 512, 256, 128 and 8 tokens. Sequences are
bucketed by length, and each training batch is drawn from a single bucket. This avoids padding, and no sequence
crosses a document boundary.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from ringmeter.llm.batches import cache_per_worker, slice_batches
from ringmeter.llm.encoding import TextEncoder
from ringmeter.llm.frames import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

# Salt values per bucket. Each is numbered independently, so a task handles only a small fraction of a bucket.
_LANES = 2**20
_BUCKET_SHIFT = 56


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, max_length: int, eos_id: int
) -> dict[str, pa.Array]:
    """Split a batch of tokenized documents into power-of-two pieces, longest first within each document."""
    doc_ends = tokens.offsets.to_numpy()[1:]
    flat_tokens = np.insert(
        tokens.values.to_numpy().astype(TOKEN_ID_DTYPE), doc_ends, eos_id
    )
    doc_lengths = np.diff(doc_ends, prepend=0).astype(np.int64) + 1

    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_lengths[:, None] // bucket_lengths
    piece_counts[:, 1:] %= 2
    piece_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), piece_counts.ravel()
    )
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))

    offsets = np.append(0, np.cumsum(piece_lengths))
    buffers = [
        None,
        pa.py_buffer((offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(flat_tokens),
    ]
    return {
        "id": doc_ids.take(doc_idx),
        "start": pa.array(
            offsets[:-1] - (np.cumsum(doc_lengths) - doc_lengths)[doc_idx]
        ),
        "length": pa.array(piece_lengths),
        "doc_tokens": pa.array(doc_lengths[doc_idx]),
        "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
    }


def decompose(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces whose lengths are powers of two.

    Returns one row per piece with the document id, ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed
    little-endian uint32), without a shuffle. A null or empty text yields one piece containing only ``eos_id``.
    Duplicate rows and rows with null ids are processed too. All other columns are dropped.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, got {max_length}")
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                _split_into_pieces(
                    batch["id"], get_encoder().encode(batch["text"]), max_length, eos_id
                )
            )

    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(
        tokenize_and_split,
        f"id {id_type}, start long, length long, doc_tokens long, ids binary",
    )
    return pieces.withColumnRenamed("id", id_column)


def assign_length_buckets(
    pieces: DataFrame, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Turn each piece into a sequence by adding ``sequence_id``, ``offset`` (0) and ``bucket`` (log2 of its length).

    Ids are unique but not consecutive. Sorting by them orders sequences by bucket, then pseudorandomly by
    ``seed``. Requires one shuffle, which is salted to stay balanced even when bucket sizes are skewed.
    """
    row_hash = xxhash64(id_column, "start", xxhash64(*pieces.columns), lit(seed))
    salted = pieces.withColumn("_draw", row_hash).withColumn(
        "_lane", pmod("_draw", lit(_LANES))
    )
    salt_window = Window.partitionBy("_lane", "length").orderBy(
        "_draw", id_column, "start"
    )
    id_in_bucket = (row_number().over(salt_window).cast("long") - 1) * _LANES + col(
        "_lane"
    )
    bucket = bit_count(col("length") - 1)
    return salted.select(
        *pieces.columns,
        (shiftleft(bucket.cast("long"), _BUCKET_SHIFT) + id_in_bucket).alias(
            "sequence_id"
        ),
        lit(0).cast("long").alias("offset"),
        bucket.alias("bucket"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet partitioned by ``bucket``, so a trainer can read a single sequence length."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.partitionBy(
        "bucket"
    ).parquet(path)
