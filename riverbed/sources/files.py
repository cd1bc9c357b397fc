"""File sources read in place: JSON, CSV, text lines, whole binary files, Parquet,
tables defined over existing files, and an idempotent "load new files" job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import sql_quote
from riverbed.streaming import writers


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """One JSON file or a folder of like files; the schema is inferred unless given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path)


def read_delimited(spark: SparkSession, path: str, schema: str | None = None, *,
                   header: bool = True, sep: str = ",", strict: bool = False) -> DataFrame:
    """Delimited text with a declared schema, header and delimiter.

    ``strict`` uses FAILFAST: the job aborts on the first malformed line.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if strict:
        reader = reader.option("mode", "FAILFAST")
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """One row per line, the line's text without its line end."""
    out = spark.read.text(path)
    return out if column == "value" else out.withColumnRenamed("value", column)


def read_whole_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file: path, modification_time, length and content (bytes)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def table_over_files(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Register existing files as an external table queried in place; no data is copied.

    Dropping the table leaves the files where they are.
    """
    opts = {"path": path, **(options or {})}
    rendered = ", ".join(f"'{k}' '{sql_quote(v)}'" for k, v in opts.items())
    spark.sql(f"CREATE TABLE {name} USING {fmt} OPTIONS ({rendered})")
    return spark.table(name)


def load_new_files(spark: SparkSession, source: str, schema: str, target: str,
                   checkpoint: str, fmt: str = "json",
                   options: dict[str, str] | None = None, timeout_s: float = 600) -> int:
    """Append every file of ``source`` not loaded before into the Parquet folder ``target``.

    A file stream source with ``availableNow`` processes the backlog and
    stops; the checkpoint remembers which files were loaded, so a rerun with
    no new file adds nothing. Returns the number of rows appended.
    """
    stream = (spark.readStream.format(fmt).schema(schema).options(**(options or {})).load(source))
    return writers.run(stream, writers.append_to_folder, target, checkpoint, timeout_s=timeout_s)


def load_delimited_into(spark: SparkSession, path: str, schema: str, table: str, *,
                        sep: str = ",", header: bool = True, strict: bool = False) -> DataFrame:
    """Load delimited files into ``table`` (created empty first if missing).

    The insert commits only when the whole job succeeds, so with ``strict``
    a malformed line aborts the load and the table keeps its previous rows.
    """
    from riverbed.operators.catalog import create_table, insert

    create_table(spark, table, schema, if_not_exists=True)
    insert(read_delimited(spark, path, schema, header=header, sep=sep, strict=strict), table)
    return spark.table(table)
