"""Network latency pings: per-user summaries and 3-minute tumbling windows.

``window`` buckets are aligned to the epoch in UTC, independent of the
session time zone. One user sends about a tenth of all samples; both reports
are combinable aggregates, reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import load_table


def ping_summary(pings: DataFrame) -> DataFrame:
    return pings.groupBy("user_id").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("total_records"), F.avg("ping").alias("total_avg_ping"))


def window_average(pings: DataFrame, duration: str = "3 minutes") -> DataFrame:
    """Mean ping per user and tumbling window, labelled by the window's end."""
    return (pings.groupBy("user_id", F.window("time", duration).alias("w"))
            .agg(F.avg("ping").alias("avg_ping"))
            .select("user_id", F.col("w.end").alias("end_time"), "avg_ping"))


def user_ping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last seen, sample count and mean ping per user."""
    return ping_summary(load_table(spark, data_dir, "user_pings"))


def user_ping_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ping per user in 3-minute tumbling windows labelled by their end."""
    return window_average(load_table(spark, data_dir, "user_pings"))


# -- result SQL (DuckDB dialect) ---------------------------------------------------------

PING_SUMMARY_SQL = """
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
       count(*)::BIGINT AS total_records, avg(ping) AS total_avg_ping
FROM user_pings GROUP BY user_id
"""

PING_WINDOW_SQL = """
SELECT user_id, to_timestamp(floor(epoch(time) / 180) * 180 + 180) AS end_time, avg(ping) AS avg_ping
FROM user_pings GROUP BY ALL
"""
