"""Arrow UDF helpers that process whole texts in batches of a few megabytes."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 4 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    UDF results can be several times larger than their input and are held off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield evenly sized slices of up to roughly `chunk_bytes`, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    if len(end_offsets):
        target_offsets = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // chunk_bytes) + 1
        )
        boundaries = np.unique(
            np.searchsorted(end_offsets, target_offsets, side="right")
        )
        yield from (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def apply_text_udf(
    chunk_fn: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `chunk_fn` to chunks of a non-null text column as an Arrow UDF.

    `chunk_fn` must return one value per text. Duplicates within a batch are computed once.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        distinct = encoded.dictionary
        results = [
            chunk_fn(distinct[chunk])
            for chunk in iter_chunk_slices(distinct, chunk_bytes)
        ]
        _release_memory()
        return pa.concat_arrays(results).take(encoded.indices)

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batch, return_type)(text)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, row_indices: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _release_memory() -> None:
    """Release freed memory to the OS so reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
