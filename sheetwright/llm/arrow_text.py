"""Walking over Arrow text columns in pieces of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
BATCH_ROWS, BATCH_BYTES = 1000, 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` texts and about ``BATCH_BYTES`` to Python at a time in this
    session, so that a run of very long texts doesn't make a batch outgrow a worker's memory."""
    for what, most in (("Records", BATCH_ROWS), ("Bytes", BATCH_BYTES)):
        key = f"spark.sql.execution.arrow.max{what}PerBatch"
        set_to = int(spark.conf.get(key).removesuffix("b"))
        if not 0 < set_to <= most:
            spark.conf.set(key, str(most))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string or binary column of about ``most`` bytes; a longer text
    is a slice of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    part = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a slice in one array, without copying, and the rows' offsets into it
    (one more than there are rows). A null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def strings(values: pa.Array) -> list:
    """The values of a string or binary column; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
