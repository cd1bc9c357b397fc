"""Row layout for partitioned writes.

Lookups need no helper: a plain join broadcasts a lookup table that is small, by its files
before the job or by its measured size while the job runs. Otherwise both sides are shuffled, and
adaptive execution splits a hot key, in batches and in streams without state alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_partitioned_write(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Lay out rows for a write partitioned by ``partition_cols``.

    With the ``rebalance`` hint, adaptive execution sizes the write tasks by
    bytes and splits a hot partition value over several of them.
    """
    return df.hint("rebalance", *partition_cols)
