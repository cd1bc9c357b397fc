"""Carts that shoppers filled and left, reported while the clickstream arrives.

A cart is a run of additions of one shopper, each less than ``wait`` after the one before, with
no purchase between. It is abandoned once the stream is ``wait`` past its last addition without a
purchase. Each batch of events goes on from the carts that the batch before left open: one row a
cart with when it opened, when it last grew and which items are in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import delete_own_path, path_exists, rename_to_new
from riverbed.sources.bus import EVENT_SCHEMA
from riverbed.streaming import writers

WAIT_MICROS = 24 * 60 * 60 * 1_000_000
CART_COLUMNS = ["user_id", "first_added", "last_added", "added_item_ids"]
FOLLOWED_SCHEMA = ("user_id STRING, first_added BIGINT, last_added BIGINT, added_item_ids ARRAY<STRING>, "
                   "bought BIGINT, abandoned BOOLEAN")


def cart_steps(events: DataFrame) -> DataFrame:
    """Each event's time, and for additions and purchases what they do to the shopper's cart."""
    kind, at = F.col("event_name"), F.col("event_timestamp")
    added = kind == "add_item"
    return events.select(at.alias("clock"), F.when(kind.isin("add_item", "finalize"), F.col("user_id")).alias("user_id"),
                         F.when(added, at).alias("first_added"), F.when(added, at).alias("last_added"),
                         F.when(added, F.col("items.item_id")).alias("added_item_ids"),
                         F.when(kind == "finalize", at).alias("bought"))


def follow_carts(steps: DataFrame, clock: int | None, wait: int = WAIT_MICROS) -> DataFrame:
    """Carts that are abandoned or still open at ``clock``, and purchases of that very moment.

    ``steps`` are additions, purchases and carts left open earlier. A purchase of the last moment
    is kept because it also covers additions of the same moment that are yet to come.
    """
    at, bought = F.coalesce("last_added", "bought"), F.col("bought").isNotNull()
    # A purchase comes after additions of the same moment, and belongs to the cart before it.
    in_order = Window.partitionBy("user_id").orderBy(at, bought)
    near = F.col("first_added") - F.lag("last_added").over(in_order) < wait     # NULL after a purchase
    carts = (steps.where(F.col("user_id").isNotNull() & at.isNotNull())
             .withColumn("opens", (~bought & ~F.coalesce(near, F.lit(False))).cast("int"))
             .withColumn("cart", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("item_id", F.explode_outer("added_item_ids"))
             .groupBy("user_id", "cart")
             .agg(F.min("first_added").alias("first_added"), F.max("last_added").alias("last_added"),
                  F.array_sort(F.collect_set("item_id")).alias("added_item_ids"),
                  F.min("bought").alias("next_bought"), F.max("bought").alias("bought")))
    kept = F.col("last_added").isNotNull() & F.coalesce(F.col("next_bought") - F.col("last_added") >= wait, F.lit(True))
    due = F.coalesce(F.col("last_added") + wait <= F.lit(clock).cast("bigint"), F.lit(False))
    past = F.coalesce(F.col("bought") < F.lit(clock).cast("bigint"), F.lit(False))
    return (carts.withColumn("abandoned", kept & due)
            .withColumn("bought", F.when(~past, F.col("bought")))
            .where(kept | F.col("bought").isNotNull())
            .select(*CART_COLUMNS, "bought", "abandoned"))


def steps_left_open(followed: DataFrame) -> DataFrame:
    """What the next batch has to know of :func:`follow_carts`' rows: open carts and purchases of the last moment."""
    unsold = F.col("bought").isNull()
    return (followed.where(~F.col("abandoned") | ~unsold)
            .select("user_id", *[F.when(unsold, F.col(c)).alias(c) for c in CART_COLUMNS[1:]], "bought"))


def _store_once(rows: DataFrame, parent: str, name: str) -> None:
    """Write ``rows`` to a folder that appears whole; one that is there already stays as it is."""
    spark = rows.sparkSession
    if not path_exists(spark, f"{parent}/{name}"):
        staged = f"{parent}/_{uuid.uuid4().hex}"
        rows.write.parquet(staged)
        if not rename_to_new(spark, staged, f"{parent}/{name}"):
            delete_own_path(spark, staged)


def report_abandoned(target: str, memory: str, wait: int = WAIT_MICROS) -> Callable[[DataFrame, int], None]:
    """The handler that adds a batch's abandoned carts to ``target`` as the partition ``batch=<its number>``.

    ``memory`` holds the carts after each batch. A batch that is run again adds nothing twice.
    """
    stored_here: set[int] = set()

    def report(steps: DataFrame, batch_id: int) -> None:
        spark = steps.sparkSession
        read = spark.read.schema(FOLLOWED_SCHEMA)
        if not path_exists(spark, f"{memory}/{batch_id}"):
            steps.persist()
            try:
                clock = steps.agg(F.max("clock")).first()[0]
                known = steps.drop("clock")
                if batch_id:
                    known = known.unionByName(steps_left_open(read.parquet(f"{memory}/{batch_id - 1}")))
                _store_once(follow_carts(known, clock, wait), memory, str(batch_id))
                stored_here.add(batch_id)
            finally:
                steps.unpersist()
        _store_once(read.parquet(f"{memory}/{batch_id}").where("abandoned").select(CART_COLUMNS), target, f"batch={batch_id}")
        if batch_id - 1 in stored_here:
            delete_own_path(spark, f"{memory}/{batch_id - 1}")
            stored_here.remove(batch_id - 1)
    return report


def stream_abandoned_carts(spark: SparkSession, landing: str, target: str, checkpoint: str, wait: int = WAIT_MICROS,
                           trigger: str | dict = "availableNow", max_files_per_trigger: int | None = None,
                           timeout_s: float = 600) -> int:
    """Append the carts that new event files show to be abandoned to ``target``, each once; returns the events read.

    ``wait`` is in microseconds. Batches must come in order of ``event_timestamp``; within a batch any
    order will do, and events of one moment may be spread over batches. Every event moves the clock.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return writers.run(cart_steps(reader.parquet(landing)), writers.hand_over_batches,
                       report_abandoned(target, f"{checkpoint}/carts", wait), f"{checkpoint}/events",
                       trigger=trigger, timeout_s=timeout_s)
