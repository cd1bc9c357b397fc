"""Every version of a shopper account, with the time it was valid.

The history is kept as a log of changes in a versioned table: each batch is appended in
one atomic commit. Versions are derived from the log, so it makes no difference in which
order or how often a batch arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.tables import VersionedTable
from riverbed.session import load_table, new_work_dir

CHANGE_COLUMNS = ["user_id", "user_first_touch_timestamp", "email", "updated"]
VALUES = ["user_first_touch_timestamp", "email"]


def record_changes(log: VersionedTable, batch: DataFrame) -> None:
    """Append a batch of account changes; rows without a user are left out."""
    log.append(batch.where("user_id IS NOT NULL").select(*CHANGE_COLUMNS))


def account_versions(changes: DataFrame) -> DataFrame:
    """One row per version: a change opens one if a value in force then differs.

    Changes of one moment count as one, with the greatest value of each column. A NULL
    leaves the value as it was; a NULL time comes before all others.
    """
    moments = changes.groupBy("user_id", "updated").agg(*(F.max(c).alias(c) for c in VALUES))
    order = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("updated"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    held = moments.select("user_id", "updated", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in VALUES))
    values = F.struct(*VALUES)
    opened = (held.withColumn("before", F.lag(values).over(order))
              .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values)))
    return opened.select("user_id", *VALUES, F.col("updated").alias("valid_from"),
                         F.lead("updated").over(order).alias("valid_to"),
                         F.lead(F.lit(False), 1, True).over(order).alias("is_current"))


def shoppers_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the shoppers' accounts after the first load and every later batch."""
    log = VersionedTable(spark, new_work_dir(spark, "account_changes"))
    for name in ("shoppers", "shopper_updates"):
        record_changes(log, load_table(spark, data_dir, name))
    changes = load_table(spark, data_dir, "shopper_changes")
    for row in changes.select("batch").distinct().orderBy("batch").collect():        # a row a day
        record_changes(log, changes.where(F.col("batch") == row["batch"]))
    return account_versions(log.read())


# -- result SQL (DuckDB dialect) describing the result above ---------------------

ACCOUNT_VERSIONS_SQL = """
WITH c AS (SELECT user_id, updated, user_first_touch_timestamp AS first_touch, email FROM shoppers
           UNION ALL SELECT user_id, updated, user_first_touch_timestamp, email FROM shopper_updates
           UNION ALL SELECT user_id, updated, user_first_touch_timestamp, email FROM shopper_changes),
m AS (SELECT user_id, updated, max(first_touch) AS first_touch, max(email) AS email
      FROM c WHERE user_id IS NOT NULL GROUP BY user_id, updated),
h AS (SELECT user_id, updated, last_value(first_touch IGNORE NULLS) OVER w AS first_touch,
             last_value(email IGNORE NULLS) OVER w AS email, row_number() OVER w AS n
      FROM m WINDOW w AS (PARTITION BY user_id ORDER BY updated NULLS FIRST)),
o AS (SELECT a.* FROM h a LEFT JOIN h b ON b.user_id = a.user_id AND b.n = a.n - 1
      WHERE b.user_id IS NULL OR a.first_touch IS DISTINCT FROM b.first_touch OR a.email IS DISTINCT FROM b.email)
SELECT user_id, first_touch AS user_first_touch_timestamp, email, updated AS valid_from,
       lead(updated) OVER v AS valid_to, lead(n) OVER v IS NULL AS is_current
FROM o WINDOW v AS (PARTITION BY user_id ORDER BY n)
"""
