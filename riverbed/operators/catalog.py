"""Catalog objects: databases with their own folders, managed and external tables, views.

Every job gets its own database located under the shared job folder, so the
managed tables it creates live on shared storage (never in a machine-local
warehouse) and disappear with ``DROP DATABASE ... CASCADE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import new_work_dir, sql_quote, unique_name


class Workspace:
    """A database under a fresh job folder, for one run of a job."""

    def __init__(self, spark: SparkSession, label: str, location: str | None = None):
        self.spark = spark
        self.root = location or new_work_dir(spark, label)
        self.database = unique_name(label)
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{sql_quote(self.root + '/db')}'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, sub: str) -> str:
        return f"{self.root}/{sub}"

    def drop(self) -> None:
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")


def create_table(spark: SparkSession, name: str, columns_ddl: str, *,
                 if_not_exists: bool = False, location: str | None = None,
                 partitioned_by: list[str] | None = None, comment: str | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """``CREATE TABLE [IF NOT EXISTS] name (cols) USING fmt ...``; a repeat fails unless guarded."""
    parts = ["CREATE TABLE", "IF NOT EXISTS" if if_not_exists else "", name,
             f"({columns_ddl})" if columns_ddl else "", f"USING {fmt}"]
    if options:
        opts = ", ".join(f"'{k}' '{sql_quote(v)}'" for k, v in options.items())
        parts.append(f"OPTIONS ({opts})")
    if partitioned_by:
        parts.append(f"PARTITIONED BY ({', '.join(partitioned_by)})")
    if location:
        parts.append(f"LOCATION '{sql_quote(location)}'")
    if comment:
        parts.append(f"COMMENT '{sql_quote(comment)}'")
    spark.sql(" ".join(p for p in parts if p))
    return name


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise KeyError(f"no location for {name}")


def table_comment(spark: SparkSession, name: str) -> str | None:
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if r[0] == "Comment":
            return r[1]
    return None


def insert(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """``INSERT INTO|OVERWRITE name`` matching columns by name, not position."""
    target = df.sparkSession.table(name).columns
    df.select(*target).write.insertInto(name, overwrite=overwrite)
