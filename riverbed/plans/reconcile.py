"""The event history checked against the message bus that it was filled from.

Both sides are reduced to the distinct versions of each event and counted in one grouping. The
versions are written once, by what became of their event, so the events that the history misses
and those that it holds differently can be looked at and put right.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.plans.clickstream import DECODED_EVENTS_SQL
from riverbed.session import load_table, new_work_dir
from riverbed.sources import bus

EVENT = ["user_id", "event_timestamp", "event_name"]
DETAILS = ["device", "traffic_source", "city", "state", "revenue"]
DAY_MICROS = 86_400_000_000


@dataclass
class Reconciliation:
    """Counts per day, the bus's versions of events that the history lacks, and all versions of those that differ."""

    days: DataFrame
    missing: DataFrame
    differing: DataFrame


def reconcile(history: DataFrame, decoded: DataFrame, folder: str) -> Reconciliation:
    """Compare typed history events with decoded bus events; the compared versions are stored in ``folder``.

    Events are the same if user, time and name are; NULL equals NULL, and repeats count once. An event
    differs if no version in the history has the details of one on the bus.
    """
    typed = history.select(*EVENT, "device", "traffic_source", "geo.city", "geo.state",
                           F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"), F.lit(True).alias("in_history"))
    landed = decoded.select(*EVENT, *DETAILS, F.lit(False).alias("in_history"))
    versions = typed.unionByName(landed).groupBy(*EVENT, *DETAILS).agg(
        F.max("in_history").alias("in_history"), F.max(~F.col("in_history")).alias("on_bus"))
    own = Window.partitionBy(*EVENT)
    found = {name: F.max(what).over(own) for name, what in
             {"history": F.col("in_history"), "bus": F.col("on_bus"), "agreed": F.col("in_history") & F.col("on_bus")}.items()}
    outcome = (F.when(~F.col("bus"), "only_history").when(~F.col("history"), "only_bus")
               .when(F.col("agreed"), "agreeing").otherwise("differing"))
    (versions.withColumns(found).withColumn("outcome", outcome)
     .withColumn("nth", F.row_number().over(own.orderBy(*DETAILS))).drop(*found)
     .write.partitionBy("outcome").parquet(folder))
    stored = versions.sparkSession.read.parquet(folder)
    date = F.date_from_unix_date(F.floor(F.col("event_timestamp") / DAY_MICROS).cast("int")).alias("event_date")
    days = stored.where("nth = 1").groupBy(date).agg(
        F.count_if(F.col("outcome").isin("agreeing", "differing")).alias("matched"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in ("differing", "only_history", "only_bus")))
    return Reconciliation(days, stored.where("outcome = 'only_bus'").select(*EVENT, *DETAILS),
                          stored.where("outcome = 'differing'").select(*EVENT, *DETAILS, "in_history", "on_bus"))


def event_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day that history and bus share, hold differently, or have alone."""
    decoded = bus.decode_events(load_table(spark, data_dir, "bus_records"))
    return reconcile(load_table(spark, data_dir, "web_events"), decoded, new_work_dir(spark, "reconciled")).days


# -- result SQL (DuckDB dialect) describing the result above ---------------------

RECONCILED_DAYS_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, event_timestamp AS ts, event_name,
                  {{'d': device, 't': traffic_source, 'c': city, 's': state, 'r': revenue}} AS v FROM ({DECODED_EVENTS_SQL})),
h AS (SELECT DISTINCT user_id, event_timestamp AS ts, event_name, {{'d': device, 't': traffic_source, 'c': geo.city,
             's': geo.state, 'r': ecommerce.purchase_revenue_in_usd}} AS v FROM web_events),
k AS (SELECT user_id, ts, event_name, max(s = 0) AS hist, max(s = 1) AS bus
      FROM (SELECT *, 0 AS s FROM h UNION ALL SELECT *, 1 FROM b) GROUP BY ALL),
a AS (SELECT DISTINCT user_id, ts, event_name FROM (SELECT * FROM h INTERSECT SELECT * FROM b)),
j AS (SELECT k.*, a.ts IS NOT NULL AS agreed FROM k LEFT JOIN a
      ON k.user_id = a.user_id AND k.ts = a.ts AND k.event_name IS NOT DISTINCT FROM a.event_name)
SELECT make_timestamp(ts)::DATE AS event_date, count(*) FILTER (hist AND bus) AS matched,
       count(*) FILTER (hist AND bus AND NOT agreed) AS differing, count(*) FILTER (NOT bus) AS only_history,
       count(*) FILTER (NOT hist) AS only_bus
FROM j GROUP BY ALL
"""
