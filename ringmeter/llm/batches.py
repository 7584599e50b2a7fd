"""Helpers for vectorized text processing in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate text size per slice. Vectorized code needs several times its input size in memory.
SLICE_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already configures a limit.

    The default is 64 MB, and an executor holds several copies of a batch per core in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def _compute_slices(texts: pa.Array) -> list[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in zip([0, *boundaries], [*boundaries, len(texts)])
    ]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        for row_slice in _compute_slices(batch["text"]):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in _compute_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Return a getter for use in tasks that lazily computes ``factory(source)`` once per Python worker and job.

    ``source`` is broadcast, so it must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
