"""Clickstream decoding as checkpointed append streams over landed bus dumps.

:func:`stream_decoded` turns every delivery of a clickstream record into one
decoded row. :func:`stream_records_once` also collapses redeliveries: it
remembers records for as long as a timely copy may still come and keeps
deliveries beyond that bound apart. Both can be stopped and restarted on their
checkpoints, even with another trigger, without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.sources import bus
from riverbed.streaming import writers


def decoded_bus_stream(spark: SparkSession, landing: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(bus.RAW_BUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return bus.decode_events(reader.parquet(landing))


def stream_decoded(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   trigger: str | dict = "availableNow", max_files_per_trigger: int | None = None,
                   timeout_s: float = 600) -> int:
    """Append decoded clickstream events of new files; returns the records read."""
    return writers.run(decoded_bus_stream(spark, landing, max_files_per_trigger),
                       writers.append_to_folder, target, checkpoint,
                       trigger=trigger, timeout_s=timeout_s)


# A delivery is a bus record with its time of arrival, epoch milliseconds.
DELIVERY_SCHEMA = T.StructType([T.StructField("arrived", T.LongType()), *bus.RAW_BUS_SCHEMA.fields])
LATENESS_MS = 2 * 60 * 60 * 1000


def is_timely(lateness_ms: int) -> Column:
    """Whether a record arrived at most ``lateness_ms`` after it was produced, and not before."""
    return F.coalesce(F.col("timestamp").between(F.col("arrived") - lateness_ms, F.col("arrived")), F.lit(False))


def events_once(deliveries: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Decoded clickstream events of a stream of deliveries, one per record with a timely delivery.

    Copies of a record are equal in all but their arrival. The time of production
    is the watermark. Only timely deliveries move it, so a producer whose clock runs
    ahead can't, and a record is forgotten once no timely copy of it can come any more.
    The state holds a digest of each payload instead of the payload. Batches must come
    in order of arrival; within a batch any order will do.
    """
    key = ["partition", "offset", "topic", "key", "_rb_value", "_rb_produced"]
    timely = (deliveries.where(is_timely(lateness_ms) & (F.col("topic") == bus.CLICKSTREAM_TOPIC))
              .withColumn("_rb_value", F.sha2("value", 256))
              .withColumn("_rb_produced", F.timestamp_millis("timestamp")))
    # A row at the watermark itself counts as late, hence one millisecond more.
    once = timely.withWatermark("_rb_produced", f"{lateness_ms + 1} milliseconds").dropDuplicates(key)
    return bus.decode_events(once.select(*bus.RAW_BUS_SCHEMA.fieldNames()))


def stream_records_once(spark: SparkSession, landing: str, target: str, untimely: str, checkpoint: str,
                        trigger: str | dict = "availableNow", lateness_ms: int = LATENESS_MS,
                        max_files_per_trigger: int | None = None, timeout_s: float = 600) -> None:
    """Append the events of new files to ``target``, each record once, and untimely deliveries as they are to ``untimely``."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    deliveries = reader.parquet(landing)
    for rows, folder, name in ((events_once(deliveries, lateness_ms), target, "events"),
                               (deliveries.where(~is_timely(lateness_ms)), untimely, "untimely")):
        writers.run(rows, writers.append_to_folder, folder, f"{checkpoint}/{name}", trigger=trigger, timeout_s=timeout_s)
