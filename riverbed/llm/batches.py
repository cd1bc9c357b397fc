"""What tasks work on: batches of texts that are bounded in bytes, and values sent along with the job."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")

#: Bytes of text that are worked on at once.
BATCH_BYTES = 4_000_000


def by_bytes(batches: Iterator[pa.RecordBatch], text_col: str,
             most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text; a longer text has a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def shared(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a small value; tasks call the result once to get it. Its class travels with it."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
