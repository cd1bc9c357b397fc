"""Heart readings whose files are issued again with corrections, carried through to the daily means.

A re-issue names the published file that it corrects. For each patient in it, its rows take the
place of all that the published file said about that patient, so readings that it leaves out are
withdrawn. Re-issued rows themselves are never replaced, which is why the order in which files
come makes no difference.

The raw, enriched and daily tables change one after the other. Readers go by the list of
releases, whose newest row names the versions that belong together: a refresh shows in all three
tables or in none. One that stopped half-way is simply repeated, from the last release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.tables import Commit, VersionedTable
from riverbed.plans.health import READING_COLUMNS, daily_patient_average, enrich_readings
from riverbed.session import load_table, new_work_dir

TABLES = ["raw", "enriched", "daily"]


def without_replaced(readings: DataFrame) -> DataFrame:
    """Readings less those that a re-issue for the same file and patient replaces."""
    replaced = readings.where("corrects IS NOT NULL").select(F.col("corrects").alias("landing_file"), "mrn").distinct()
    return (readings.where("corrects IS NULL").join(replaced, ["landing_file", "mrn"], "left_anti")
            .select(*readings.columns).unionAll(readings.where("corrects IS NOT NULL")))


class PublishedReadings:
    """The raw, enriched and daily tables under ``root``, released together."""

    def __init__(self, spark: SparkSession, root: str, patients: DataFrame):
        self.spark, self.patients = spark, patients
        self.tables = {name: VersionedTable(spark, f"{root}/{name}") for name in TABLES}
        self.releases = VersionedTable(spark, f"{root}/releases")

    def read(self, name: str, release: int | None = None) -> DataFrame:
        """A table as of a release, by default the newest."""
        return self.tables[name].read(self.releases.read(release).first()[name])

    def refresh(self, readings: DataFrame, corrects: Column | None = None) -> Commit:
        """Take in new files, which have to come whole; ``corrects`` gives the published file that a re-issued row is for.

        Files that were taken in before are skipped. Only patients with new rows are enriched and averaged anew.
        """
        seen = self.releases.current_version()
        new = readings.select(*READING_COLUMNS, (F.lit(None) if corrects is None else corrects).cast("string").alias("corrects"))
        if seen is None:
            raw = self.tables["raw"].publish(without_replaced(new), "LOAD")
            enriched = self.tables["enriched"].publish(enrich_readings(self._at(raw), self.patients), "LOAD")
            daily = self.tables["daily"].publish(daily_patient_average(self._at(enriched, "enriched")), "LOAD")
        else:
            old = self.read("raw", seen)
            files = old.select(F.col("landing_file").alias("file"), F.col("corrects").alias("of")).distinct()
            new = new.join(files, (F.col("landing_file") == F.col("file")) & F.col("corrects").eqNullSafe(F.col("of")), "left_anti")
            touched = new.select("mrn").distinct()
            raw = self.tables["raw"].publish(without_replaced(old.unionAll(new)), "REFRESH")
            enriched = self._renew("enriched", seen, touched, enrich_readings(
                self._at(raw).join(touched, "mrn", "left_semi"), self.patients))
            daily = self._renew("daily", seen, touched, daily_patient_average(
                self._at(enriched, "enriched").join(touched, "mrn", "left_semi")))
        versions = self.spark.createDataFrame([(raw.version, enriched.version, daily.version)],
                                              ", ".join(f"{name} BIGINT" for name in TABLES))
        return self.releases.publish(versions, "RELEASE", based_on=seen)

    def _at(self, commit: Commit, name: str = "raw") -> DataFrame:
        return self.tables[name].read(commit.version)

    def _renew(self, name: str, release: int, touched: DataFrame, rows: DataFrame) -> Commit:
        """Publish a table with new ``rows`` for the touched patients and the released ones for all others."""
        kept = self.read(name, release).join(touched, "mrn", "left_anti")
        return self.tables[name].publish(kept.unionByName(rows), "REFRESH")

    def changes(self, before: int, after: int) -> DataFrame:
        """The daily means of two releases side by side, NULL where a release has none."""
        day = ["mrn", "name", "date"]
        means = [self.read("daily", release).select(*day, *(F.when(F.lit(release == at), F.col("avg_heartrate")).alias(column)
                                                           for at, column in ((before, "published_avg"), (after, "revised_avg"))))
                 for release in (before, after)]
        return means[0].unionAll(means[1]).groupBy(*day).agg(F.max("published_avg").alias("published_avg"),
                                                            F.max("revised_avg").alias("revised_avg"))


def recordings_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means before and after late files are taken in as re-issues of the files they are named after."""
    published = PublishedReadings(spark, new_work_dir(spark, "reissues"), load_table(spark, data_dir, "patients"))
    first = published.refresh(load_table(spark, data_dir, "heart_recordings"))
    second = published.refresh(load_table(spark, data_dir, "late_recordings"),
                               F.replace("landing_file", F.lit("_late"), F.lit("")))
    return published.changes(first.version, second.version)


# -- result SQL (DuckDB dialect) describing the result above ---------------------

REVISED_MEANS_SQL = """
WITH l AS (SELECT mrn, time, heartrate, replace(landing_file, '_late', '') AS landing_file FROM late_recordings),
r AS (SELECT mrn, time, heartrate, true AS old, NOT EXISTS (
          SELECT 1 FROM l WHERE l.landing_file = h.landing_file AND l.mrn = h.mrn) AS new FROM heart_recordings h
      UNION ALL SELECT mrn, time, heartrate, false, true FROM l)
SELECT r.mrn, p.name, to_timestamp(floor(floor(r.time) / 86400) * 86400) AS date,
       avg(heartrate) FILTER (old) AS published_avg, avg(heartrate) FILTER (new) AS revised_avg
FROM r JOIN patients p ON r.mrn = p.mrn WHERE heartrate > 0 GROUP BY ALL
"""
