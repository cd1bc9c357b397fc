"""Merging a versioned table's many small files into few that are laid out by a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.tables import Commit, VersionedTable

TARGET_BYTES = 128 * 1024 * 1024


def size_in_large_files(table: VersionedTable, version: int) -> tuple[int, int]:
    """Rows of a version and the bytes they would take in large files, judged by its largest one."""
    # Only the footers are read: no column is selected.
    files = (table.spark.read.schema(table.schema(version)).option("recursiveFileLookup", "true")
             .parquet(*table.manifest(version)["parts"])
             .groupBy("_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("rows")))
    rows, density = files.agg(F.sum("rows"), F.max_by(F.col("file_size") / F.col("rows"), "file_size")).first()
    return rows or 0, round((rows or 0) * (density or 0))


def laid_out(rows: DataFrame, key: str, files: int, rows_per_file: int) -> DataFrame:
    """Rows in ``files`` partitions, each with its own range of ``key``; only keys too large for one may span several."""
    large = (rows.groupBy(F.col(key).alias("_rb_key")).agg(F.count("*").alias("_rb_rows")).where(F.col("_rb_rows") > rows_per_file)
             .withColumn("_rb_pieces", F.ceil(F.col("_rb_rows") / rows_per_file)).drop("_rb_rows"))
    # A hash of the whole row, unlike a random number, puts it in the same piece when a task is run again.
    piece = F.coalesce(F.pmod(F.xxhash64(*(f"`{c}`" for c in rows.columns)), F.col("_rb_pieces")), F.lit(0))
    return (rows.join(large, F.col(key).eqNullSafe(F.col("_rb_key")), "left").withColumn("_rb_piece", piece)
            .repartitionByRange(files, key, "_rb_piece").sortWithinPartitions(key).select(*(f"`{c}`" for c in rows.columns)))


def compact(table: VersionedTable, key: str, target_bytes: int = TARGET_BYTES) -> Commit | None:
    """Merge the table's files towards ``target_bytes`` each, so that a reader of one ``key`` skips nearly all of them.

    The new files are published in one step, and earlier versions stay readable. Rows appended in the meantime
    are kept as they are, for the next call. Returns None if nothing was added since the last call.
    """
    operation, version = f"COMPACT BY {key} TO {target_bytes} BYTES", table.current_version()
    manifest = table.manifest(version)
    if manifest["audit"]["operation"] == operation and len(manifest["parts"]) == 1:
        return None
    rows, size = size_in_large_files(table, version)
    files = max(1, round(size / target_bytes))
    return table.rewrite(laid_out(table.read(version), key, files, -(-rows // files) or 1), operation, version)
