"""Erasure of shoppers who asked for it, from every table that holds their user id.

What is erased is recorded per user and table. Then each table is written without the users' rows,
its branches too, and its earlier versions are retired, since they may hold rows of theirs.
A run that was stopped can be repeated: it records nothing twice and finishes what was left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.changes import delete
from riverbed.operators.tables import Retired, VersionedTable
from riverbed.session import new_work_dir
from riverbed.sources import bus


def with_owners(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows with the users they belong to, and the names of the columns that say so.

    A bus record belongs to the user its key names and to the one in its payload, which may differ.
    """
    if "user_id" in rows.columns:
        return rows.withColumn("_rb_owner", F.col("user_id")), ["_rb_owner"]
    rows = bus.with_payload(rows, "user_id STRING", "_rb_payload")
    return rows.withColumns({"_rb_key_owner": bus.payload_text("key"), "_rb_owner": F.col("_rb_payload.user_id")}), \
        ["_rb_key_owner", "_rb_owner"]


def rows_by_user(rows: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, rows_erased) for those of the users who own rows; counted before any join, so no user is too frequent."""
    owned, owners = with_owners(rows)
    return (owned.groupBy(*owners).agg(F.count("*").alias("n"))
            .select(F.explode(F.array_distinct(F.array(*owners))).alias("user_id"), "n")
            .groupBy("user_id").agg(F.sum("n").alias("rows_erased"))
            .join(users, "user_id", "left_semi"))


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The table's rows with those of the users tagged as deleted; repeats stay as they are."""
    owned, owners = with_owners(rows)
    for i, owner in enumerate(owners):
        asked = users.select(F.col("user_id").alias(f"_rb_asked{i}"))
        owned = owned.join(asked, F.col(owner) == F.col(f"_rb_asked{i}"), "left")
    hit = reduce(lambda a, b: a | b, (F.col(f"_rb_asked{i}").isNotNull() for i in range(len(owners))))
    return delete(owned, hit)


def clear(table: VersionedTable, users: DataFrame) -> list[Retired]:
    """Write a table and its branches without the users' rows, and close all versions before that."""
    done = [retired for branch in table.branches() for retired in clear(branch, users)]
    version = table.current_version()
    if not rows_by_user(table.read(version), users).isEmpty():
        kept = F.col("_rb_action") != "delete"
        table.publish(without_users(table.read(version), users), "ERASE", based_on=version,
                      counts={"num_deleted": F.count_if(~kept), "num_output_rows": F.count_if(kept)})
    return [*done, table.retire()]


def erase_users(tables: dict[str, VersionedTable], users: DataFrame, record: VersionedTable) -> list[Retired]:
    """Erase every row of the ``users`` (column user_id) from the tables, and add what is erased to ``record``.

    ``record`` has user_id, table_name, rows_erased and the version that held the rows. User ids are compared
    exactly, and NULL is nobody's. The result says which folders of earlier runs, or given by
    others, still hold such rows and are to be removed by the keeper of the storage.
    """
    spark, folder = users.sparkSession, new_work_dir(users.sparkSession, "erasure")
    # Kept apart, because the users may come from the very tables that they are erased from.
    users.select("user_id").where("user_id IS NOT NULL").distinct().write.parquet(folder)
    users, done = spark.read.parquet(folder), []
    for name, table in tables.items():
        version = table.current_version()
        found = rows_by_user(table.read(version), users).select(
            "user_id", F.lit(name).alias("table_name"), "rows_erased", F.lit(version).cast("bigint").alias("from_version"))
        if record.exists():
            found = found.join(record.read(), ["user_id", "table_name", "from_version"], "left_anti").select(found.columns)
        record.append(found, "ERASE")
        done += clear(table, users)
    return done
