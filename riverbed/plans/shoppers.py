"""Shopper accounts: partitioned raw load, profiling, distinct counts, dedupe and upserts.

The raw table repeats users with and without e-mail, holds exact repeats and
all-NULL rows. Deduplication keeps one row per (user_id, first touch) and
recovers the e-mail with ``max``, which Spark reduces map-side.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.scalars import (
    email_domain, readable_date, utc_clock_time, utc_date_from_micros,
)
from riverbed.operators.catalog import Workspace, create_table, table_comment, table_location
from riverbed.operators.joins import spread_for_partitioned_write
from riverbed.operators.changes import MergeSpec, WhenMatched, WhenNotMatched, merge_into
from riverbed.operators.quality import dedupe, key_checks, profile
from riverbed.operators.tables import VersionedTable
from riverbed.session import load_table, new_work_dir

log = logging.getLogger(__name__)

SHOPPER_KEYS = ["user_id", "user_first_touch_timestamp"]
SHOPPER_COLUMNS = ["user_id", "user_first_touch_timestamp", "email", "updated"]


def load_partitioned(spark: SparkSession, path: str, table: str, comment: str) -> DataFrame:
    """Store raw shoppers partitioned by first-touch date, stamping load time and source file.

    The source file comes from the reader's hidden ``_metadata`` column. The
    rows are laid out by partition value so that each date gets a few
    well-sized files and a hot date is split rather than sent to one task.
    """
    create_table(spark, table,
                 "user_id STRING, user_first_touch_timestamp BIGINT, email STRING, "
                 "updated TIMESTAMP, load_time TIMESTAMP, source_file STRING, first_touch_date DATE",
                 partitioned_by=["first_touch_date"], comment=comment)
    raw = spark.read.parquet(path)
    rows = raw.select(*SHOPPER_COLUMNS,
                      F.current_timestamp().alias("load_time"),
                      F.col("_metadata.file_path").alias("source_file"),
                      utc_date_from_micros("user_first_touch_timestamp").alias("first_touch_date"))
    # Files go straight to the table's folder and the partitions are then
    # registered in one catalog call, instead of one catalog call per new
    # partition during the insert.
    (spread_for_partitioned_write(rows, ["first_touch_date"]).select(*spark.table(table).columns)
     .write.mode("append").partitionBy("first_touch_date").parquet(table_location(spark, table)))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table).select(*SHOPPER_COLUMNS, "first_touch_date", "load_time", "source_file")


def distinct_counts(df: DataFrame) -> DataFrame:
    """The ways of counting distinct rows, ids and id pairs, in one aggregation."""
    cols = [F.col(c) for c in df.columns]
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(*cols).alias("distinct_rows_no_nulls"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        F.count_distinct("user_id").alias("distinct_user_ids"),
        F.count_distinct(F.struct("user_id", "user_first_touch_timestamp")).alias("distinct_id_touch_pairs"),
    )


def dedupe_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per (user_id, first touch) with the greatest e-mail and update time."""
    return dedupe(shoppers.select(*SHOPPER_COLUMNS), SHOPPER_KEYS, required=["user_id"])


def with_readable_touch(df: DataFrame) -> DataFrame:
    """Add first-touch timestamp, 'MMM d, yyyy' date, 'HH:mm:ss' time and e-mail domain."""
    uft = F.col("user_first_touch_timestamp")
    return df.select(
        "*",
        F.timestamp_micros(uft).alias("first_touch"),
        readable_date(utc_date_from_micros(uft)).alias("first_touch_date"),
        utc_clock_time(uft).alias("first_touch_time"),
        email_domain("email").alias("email_domain"))


def shopper_checks(deduped: DataFrame) -> DataFrame:
    """One row: user ids unique, and each e-mail on at most one row."""
    return key_checks(deduped, "user_id", "email").select(
        F.col("unique_key").alias("no_duplicate_ids"),
        F.col("at_most_one").alias("at_most_one_id"))


def latest_update_per_user(updates: DataFrame) -> DataFrame:
    """One row per user: the latest update, ties broken by the greatest e-mail (NULL lowest).

    ``max`` over a struct compares field by field with NULL lowest, and is
    reduced map-side, so a user with many updates never gathers in one task.
    """
    best = F.max(F.struct("updated", "email", "user_first_touch_timestamp")).alias("b")
    return (updates.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(best)
            .select("user_id", "b.user_first_touch_timestamp", "b.email", "b.updated"))


def email_upsert_spec() -> MergeSpec:
    """Fill a missing e-mail of a known user; add unknown users."""
    return MergeSpec(
        on=["user_id"],
        matched=[WhenMatched("update", "t.email IS NULL AND s.email IS NOT NULL",
                             {"email": "s.email", "updated": "s.updated"})],
        not_matched=[WhenNotMatched(values="*")])


# -- registered jobs -------------------------------------------------------------------

def shoppers_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw shoppers partitioned by first-touch date with load metadata and a comment."""
    ws = Workspace(spark, "shoppers_raw")
    name = ws.name("shoppers_raw")
    out = load_partitioned(spark, f"{data_dir}/shoppers.parquet", name,
                           "Raw shopper accounts, partitioned by first-touch date")
    log.info("table %s comment: %s", name, table_comment(spark, name))
    return out


def shoppers_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL, NULL and distinct counts per shopper column, plus whole rows."""
    return profile(load_table(spark, data_dir, "shoppers").select(*SHOPPER_COLUMNS))


def shoppers_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ways of counting distinct shopper rows, ids and id pairs, side by side."""
    return distinct_counts(load_table(spark, data_dir, "shoppers").select(*SHOPPER_COLUMNS))


def shoppers_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shopper and first touch, with readable first-touch date, time and domain."""
    deduped = dedupe_shoppers(load_table(spark, data_dir, "shoppers"))
    checks = shopper_checks(deduped).first()
    log.info("deduplicated shoppers: ids unique=%s, e-mails on one id=%s",
             checks["no_duplicate_ids"], checks["at_most_one_id"])
    return with_readable_touch(deduped)


def shopper_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether deduplicated shopper ids are unique and e-mails belong to one row each."""
    return shopper_checks(dedupe_shoppers(load_table(spark, data_dir, "shoppers")))


def shoppers_email_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing e-mails of known shoppers from an update batch and add new shoppers."""
    table = VersionedTable(spark, new_work_dir(spark, "shoppers"))
    table.publish(dedupe_shoppers(load_table(spark, data_dir, "shoppers")), "CREATE")
    source = latest_update_per_user(load_table(spark, data_dir, "shopper_updates"))
    commit = merge_into(table, source, email_upsert_spec())
    log.info("upsert: %s", commit.metrics)
    return table.read()


def shoppers_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper rows with exact duplicates removed."""
    return load_table(spark, data_dir, "shoppers").select(*SHOPPER_COLUMNS).distinct()


# -- result SQL (DuckDB dialect) ---------------------------------------------------------

SHOPPER_PROFILE_SQL = """
SELECT 'user_id' AS column_name, count(user_id)::BIGINT AS non_null,
       (count(*) - count(user_id))::BIGINT AS nulls, count(DISTINCT user_id)::BIGINT AS distinct_values
FROM shoppers
UNION ALL SELECT 'user_first_touch_timestamp', count(user_first_touch_timestamp),
       count(*) - count(user_first_touch_timestamp), count(DISTINCT user_first_touch_timestamp) FROM shoppers
UNION ALL SELECT 'email', count(email), count(*) - count(email), count(DISTINCT email) FROM shoppers
UNION ALL SELECT 'updated', count(updated), count(*) - count(updated), count(DISTINCT updated) FROM shoppers
UNION ALL SELECT '*', count(*),
       count(*) FILTER (WHERE user_id IS NULL AND user_first_touch_timestamp IS NULL
                        AND email IS NULL AND updated IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) FROM shoppers
"""

SHOPPER_DISTINCT_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers
                              WHERE user_id IS NOT NULL AND user_first_touch_timestamp IS NOT NULL
                                AND email IS NOT NULL AND updated IS NOT NULL))::BIGINT AS distinct_rows_no_nulls,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers))::BIGINT AS distinct_rows,
       count(DISTINCT user_id)::BIGINT AS distinct_user_ids,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, user_first_touch_timestamp FROM shoppers))::BIGINT
           AS distinct_id_touch_pairs
FROM shoppers
"""

DEDUPED_SHOPPERS_SQL = """
SELECT user_id, user_first_touch_timestamp, max(email) AS email, max(updated) AS updated
FROM shoppers WHERE user_id IS NOT NULL
GROUP BY user_id, user_first_touch_timestamp
"""

READABLE_SHOPPERS_SQL = f"""
SELECT *, make_timestamp(user_first_touch_timestamp) AS first_touch,
       strftime(make_timestamp(user_first_touch_timestamp), '%b %-d, %Y') AS first_touch_date,
       strftime(make_timestamp(user_first_touch_timestamp), '%H:%M:%S') AS first_touch_time,
       CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1)
            ELSE '' END AS email_domain
FROM ({DEDUPED_SHOPPERS_SQL})
"""

SHOPPER_KEY_CHECKS_SQL = f"""
WITH d AS ({DEDUPED_SHOPPERS_SQL})
SELECT CASE WHEN (SELECT count(*) FROM d) = 0 THEN NULL
            ELSE (SELECT max(n) FROM (SELECT count(*) AS n FROM d GROUP BY user_id)) <= 1 END
           AS no_duplicate_ids,
       CASE WHEN (SELECT count(*) FROM d) = 0 THEN NULL
            ELSE coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM d WHERE email IS NOT NULL
                                               GROUP BY email)) <= 1, true) END AS at_most_one_id
"""

SHOPPER_UPSERT_SQL = f"""
WITH t AS ({DEDUPED_SHOPPERS_SQL}),
s AS (SELECT user_id, user_first_touch_timestamp, email, updated FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY updated DESC, email DESC NULLS LAST) AS rn
        FROM shopper_updates WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT t.user_id, t.user_first_touch_timestamp,
       CASE WHEN s.user_id IS NOT NULL AND t.email IS NULL AND s.email IS NOT NULL THEN s.email ELSE t.email END AS email,
       CASE WHEN s.user_id IS NOT NULL AND t.email IS NULL AND s.email IS NOT NULL THEN s.updated ELSE t.updated END AS updated
FROM t LEFT JOIN s ON t.user_id = s.user_id
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = s.user_id)
"""

DISTINCT_SHOPPERS_SQL = "SELECT DISTINCT * FROM shoppers"
