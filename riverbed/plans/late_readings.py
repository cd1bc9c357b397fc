"""Daily heart-rate means that stay right when readings arrive in a later month's file.

Each refresh adds the new files' sums per patient and day to a ledger and publishes the means
anew. A file may change days from the start of the month that lies ``reach`` months before
its own; older readings are set aside in the same ledger. One commit takes in a file whole, and a
file that the ledger has is not taken in again, so a refresh can be repeated after a stop at any
point. What a late file changed is read off the sums, file by file, so it makes no difference
how files are spread over refreshes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.scalars import SECONDS_PER_DAY
from riverbed.operators.tables import Commit, VersionedTable
from riverbed.plans.health import joined_readings
from riverbed.session import load_table, new_work_dir

DAY = ["mrn", "name", "day"]


class DailyMeans:
    """``means`` is the published table; ``ledger`` holds the files' sums, and readings too late for them."""

    def __init__(self, spark: SparkSession, root: str, patients: DataFrame, reach: int = 1):
        self.patients, self.reach = patients, reach
        self.ledger, self.means = (VersionedTable(spark, f"{root}/{name}") for name in ("ledger", "means"))

    def sums(self) -> DataFrame:
        return self.ledger.read().where("NOT late").drop("late")

    def set_aside(self) -> DataFrame:
        """Readings that came too late to change a mean."""
        return self.ledger.read().where("late").select("landing_file", *DAY, F.col("total").alias("heartrate"))

    def refresh(self, readings: DataFrame) -> Commit:
        """Take in the readings of new files, which have to come whole; the ledger's commit counts ``num_late`` ones."""
        seen = self.ledger.current_version()
        if seen is not None:
            readings = readings.join(self.ledger.read(seen).select("landing_file").distinct(), "landing_file", "left_anti")
        month = F.regexp_extract("landing_file", r"([^/]*)$", 1)
        month = F.nullif(F.regexp_extract(month, r"^(\d{4}-(0[1-9]|1[0-2]))", 1), F.lit(""))
        first = F.to_date(F.concat(month, F.lit("-01")))
        rows = joined_readings(readings.where("heartrate > 0"), self.patients).select(
            "landing_file", "mrn", "name", F.floor(F.floor("time") / SECONDS_PER_DAY).alias("day"), "heartrate",
            F.unix_date(first).alias("month_day"), F.unix_date(F.add_months(first, -self.reach)).alias("oldest"))
        late = F.col("month_day").isNull() | F.coalesce(F.col("day") < F.col("oldest"), F.lit(False))
        columns = ["landing_file", "month_day", *DAY]
        taken = (rows.where(~late).groupBy(*columns).agg(F.count("*").alias("readings"), F.sum("heartrate").alias("total"))
                 .withColumn("late", F.lit(False))
                 .unionByName(rows.where(late).select(*columns, F.lit(1).cast("bigint").alias("readings"),
                                                      F.col("heartrate").alias("total"), F.lit(True).alias("late"))))
        commit = self.ledger.append(taken, counts={"num_late": F.count_if("late")}, based_on=seen)
        self.means.publish(self.sums().groupBy(*DAY).agg((F.sum("total") / F.sum("readings")).alias("avg_heartrate")),
                           "REFRESH")
        return commit

    def corrections(self) -> DataFrame:
        """One row per file and patient's day before the file's month: the mean without and with that file."""
        files = self.sums().groupBy("landing_file", "month_day", *DAY).agg(
            F.sum("readings").alias("readings"), F.sum("total").alias("total"))
        order = Window.partitionBy(*DAY).orderBy("landing_file")
        earlier, so_far = (order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
        mean = lambda rows: F.sum("total").over(rows) / F.sum("readings").over(rows)
        return (files.withColumns({"published_avg": mean(earlier), "revised_avg": mean(so_far)})
                .where("day < month_day")
                .select("landing_file", "mrn", "name", F.timestamp_seconds(F.col("day") * SECONDS_PER_DAY).alias("date"),
                        F.col("readings").alias("late_readings"), "published_avg", "revised_avg"))


def recordings_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections of the published daily means by readings that landed in a later month's file."""
    means = DailyMeans(spark, new_work_dir(spark, "daily_means"), load_table(spark, data_dir, "patients"))
    for name in ("heart_recordings", "late_recordings"):
        means.refresh(load_table(spark, data_dir, name))
    return means.corrections()


# -- result SQL (DuckDB dialect) describing the result above ---------------------

LATE_CORRECTIONS_SQL = """
WITH r AS (SELECT landing_file, mrn, time, heartrate FROM heart_recordings
           UNION ALL SELECT landing_file, mrn, time, heartrate FROM late_recordings),
s AS (SELECT r.landing_file, r.mrn, p.name, r.heartrate, to_timestamp(floor(floor(r.time) / 86400) * 86400) AS date,
             TRY_CAST(regexp_extract(r.landing_file, '([0-9]{4}-[0-9]{2})[^/]*$', 1) || '-01' AS TIMESTAMP) AS month
      FROM r JOIN patients p ON r.mrn = p.mrn WHERE r.heartrate > 0),
k AS (SELECT * FROM s WHERE month IS NOT NULL AND (date IS NULL OR date >= month - INTERVAL 1 MONTH)),
f AS (SELECT landing_file, mrn, name, date, month, count(*) AS n, sum(heartrate) AS total FROM k GROUP BY ALL),
c AS (SELECT *, sum(total) OVER e / sum(n) OVER e AS published_avg, sum(total) OVER a / sum(n) OVER a AS revised_avg
      FROM f WINDOW e AS (PARTITION BY mrn, name, date ORDER BY landing_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    a AS (PARTITION BY mrn, name, date ORDER BY landing_file ROWS UNBOUNDED PRECEDING))
SELECT landing_file, mrn, name, date, n AS late_readings, published_avg, revised_avg FROM c WHERE date < month
"""
