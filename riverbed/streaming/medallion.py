"""Heart-rate medallion pipeline: landing files -> bronze -> silver -> gold.

* **bronze** - new JSON files from the landing folder, read with a remembered
  schema (numbers hinted, bad values become NULL), stamped with receipt time
  and source file, appended to a Parquet folder;
* **silver** - bronze read as a stream, joined to the static patient table
  (loaded before the stream starts), positive readings only, epoch seconds
  turned into timestamps, appended;
* **gold** - silver read as a stream, mean heart rate per patient and UTC
  day, kept in complete mode and published whole as a new table version on
  every micro-batch.

Each stage has its own checkpoint, so a refresh processes only the files that
arrived since the last one, and a refresh with no new file runs no batch and
changes no table. Stages run in written order; each waits, with a time
limit, for the previous one to finish. The silver stage counts its quality
rules per micro-batch and keeps the counts by batch id. :meth:`start` runs the
same stages continuously instead.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.quality import enforce
from riverbed.operators.tables import VersionedTable
from riverbed.plans.health import (
    SILVER_RULES, daily_patient_average, joined_readings, silver_columns,
)
from riverbed.session import list_dir, path_exists, unique_name
from riverbed.sources.ingest import IngestSpec, ingest_stream
from riverbed.streaming import writers

# Column types of the landed readings; text that does not fit becomes NULL.
READING_HINTS = {"device_id": "INT", "mrn": "BIGINT", "time": "DOUBLE", "heartrate": "DOUBLE"}
READING_COLUMNS = ["device_id", "mrn", "time", "heartrate", "landing_file"]

SILVER_SCHEMA = T.StructType([
    T.StructField("device_id", T.IntegerType()), T.StructField("mrn", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("time", T.TimestampType()),
    T.StructField("heartrate", T.DoubleType())])


@dataclass
class RefreshReport:
    bronze_rows: int
    silver_rows: int
    gold_version: int | None
    rule_counts: dict


class HeartRatePipeline:
    """Bronze, silver and gold tables under ``root`` fed from ``landing``."""

    def __init__(self, spark: SparkSession, landing: str, patients: DataFrame, root: str,
                 landing_format: str = "json"):
        self.spark = spark
        self.landing = landing
        self.patients = patients
        self.root = root.rstrip("/")
        self.bronze_path = f"{self.root}/bronze"
        self.silver_path = f"{self.root}/silver"
        self.gold = VersionedTable(spark, f"{self.root}/gold")
        self.observed = unique_name("silver_rules")     # names this pipeline's counts in batch reports
        self.spec = IngestSpec(fmt=landing_format, schema_dir=f"{self.root}/_schemas/bronze",
                               hints=READING_HINTS, columns=READING_COLUMNS)

    def _ck(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"

    # -- stage definitions ----------------------------------------------------------
    def bronze_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        return ingest_stream(self.spark, self.landing, self.spec, max_files_per_trigger,
                             with_file_metadata=True)

    def bronze_schema(self) -> T.StructType:
        return self.spark.read.parquet(self.bronze_path).schema

    def silver_stream(self) -> DataFrame:
        """Joined readings, rule counts observed per micro-batch, invalid rows dropped."""
        bronze = self.spark.readStream.schema(self.bronze_schema()).parquet(self.bronze_path)
        joined = joined_readings(bronze, self.patients)
        counts = [F.count(F.lit(1)).alias("checked")]
        counts += [F.count_if(~r.holds()).alias(f"failed_{r.name}") for r in SILVER_RULES]
        observed = joined.observe(self.observed, *counts)
        return silver_columns(enforce(observed, SILVER_RULES))

    def _rule_reports(self, totals: Counter | None = None) -> writers.BatchReports:
        """Stores the rule counts of each silver batch as it finishes, and adds them to ``totals``."""
        store = writers.store_metrics(self.spark, self.observed, f"{self.root}/_rule_metrics")

        def on_batch(progress) -> None:
            store(progress)
            if totals is not None and self.observed in (progress.observedMetrics or {}):
                totals.update(progress.observedMetrics[self.observed].asDict())

        return writers.BatchReports(self.spark, on_batch)

    def rule_metrics(self) -> DataFrame:
        """Rule counts over every silver batch so far: rule, action, passed, failed."""
        path = f"{self.root}/_rule_metrics"
        names = [e for e in list_dir(self.spark, path) if e.endswith(".json")] \
            if path_exists(self.spark, path) else []
        rows = [(r.name, r.action, 0, 0) for r in SILVER_RULES]
        if names:
            batches = self.spark.read.json(path)
            agg = batches.agg(F.sum("checked").alias("checked"),
                              *[F.sum(f"failed_{r.name}").alias(r.name) for r in SILVER_RULES]).first()
            rows = [(r.name, r.action, int(agg["checked"] - agg[r.name]), int(agg[r.name]))
                    for r in SILVER_RULES]
        return self.spark.createDataFrame(rows, "rule string, action string, passed bigint, failed bigint")

    def gold_stream(self) -> DataFrame:
        silver = self.spark.readStream.schema(SILVER_SCHEMA).parquet(self.silver_path)
        return daily_patient_average(silver)

    # -- running ---------------------------------------------------------------------
    def refresh(self, trigger: str | dict = "availableNow", timeout_s: float = 600,
                max_files_per_trigger: int | None = None) -> RefreshReport:
        """Run bronze, silver and gold in order over whatever arrived since the last refresh."""
        bronze_rows = writers.run(self.bronze_stream(max_files_per_trigger), writers.append_to_folder,
                                  self.bronze_path, self._ck("bronze"), trigger=trigger,
                                  timeout_s=timeout_s)
        rule_counts: Counter = Counter()
        with self._rule_reports(rule_counts):
            silver_rows = writers.run(self.silver_stream(), writers.append_to_folder, self.silver_path,
                                      self._ck("silver"), trigger=trigger, timeout_s=timeout_s)
        writers.run(self.gold_stream(), writers.complete_to_table, self.gold,
                    self._ck("gold"), trigger=trigger, timeout_s=timeout_s)
        return RefreshReport(bronze_rows, silver_rows, self.gold.current_version(), dict(rule_counts))

    # -- continuous mode -----------------------------------------------------------
    def start(self, trigger: str = "10 seconds") -> list:
        """Run the three stages continuously on an interval trigger; returns the queries.

        The first files must have landed (the bronze schema is inferred from
        them). A first refresh creates each stage's output and its commit log,
        so every later stage reads only committed files of the one before.
        Stop with :meth:`stop`; :meth:`wait_until_current` waits until what
        has landed so far has reached gold.
        """
        if not self.gold.exists():
            self.refresh()
        self._reports = self._rule_reports().__enter__()
        self._running = [
            writers.append_to_folder(self.bronze_stream(), self.bronze_path, self._ck("bronze"),
                                     trigger=trigger),
            writers.append_to_folder(self.silver_stream(), self.silver_path, self._ck("silver"),
                                     trigger=trigger),
            writers.complete_to_table(self.gold_stream(), self.gold, self._ck("gold"), trigger=trigger),
        ]
        return list(self._running)

    def wait_until_current(self, timeout_s: float = 600) -> None:
        """Let each running stage, in order, process everything available to it."""
        for query in getattr(self, "_running", []):
            writers.drain(query, timeout_s)

    def stop(self) -> None:
        for query in getattr(self, "_running", []):
            query.stop()
            self._reports.wait_for_last(query)
        if getattr(self, "_running", []):
            self._reports.__exit__()
        self._running = []

    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(self.bronze_path)

    def silver(self) -> DataFrame:
        return self.spark.read.parquet(self.silver_path)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of ``data_dir``, a single file or a folder of files, read as a stream."""
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a single file only by way of a pattern; this one matches the table alone.
    return reader.parquet(f"{data_dir}/{name}.parque[t]")


def count_per_key(stream: DataFrame, key: str, counted: str, alias: str) -> DataFrame:
    """Running count of non-NULL ``counted`` per ``key`` (a NULL key forms one row)."""
    return stream.groupBy(key).agg(F.count(F.col(counted)).alias(alias))
