"""Incremental ingestion and streaming pipelines: incremental equals batch, reruns add nothing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T
from riverbed.session import new_work_dir
from riverbed.sources.files import load_new_files
from riverbed.streaming import writers
from riverbed.streaming.medallion import stream_table

READINGS = "device_id INT, mrn BIGINT, time DOUBLE, heartrate DOUBLE, landing_file STRING"


def _land(spark, rows, folder):
    """New files arriving in a landing folder (appended next to earlier ones)."""
    spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").json(folder)


def _wave(month, start):
    # Made-up monitor readings for the test, including bad and missing values.
    return [(1, 10, start + 0.5, 70.0, month), (1, 10, start + 60.25, -1.0, month),
            (2, 11, start + 120.0, None, month), (2, 99, start + 5.0, 80.0, month),
            (3, 11, None, 65.5, month)]


def test_load_new_files_skips_loaded_files(spark):
    root = new_work_dir(spark, "copy_into_test")
    _land(spark, _wave("a", 0.0), f"{root}/landing")
    assert load_new_files(spark, f"{root}/landing", READINGS, f"{root}/t", f"{root}/ck") == 5
    assert load_new_files(spark, f"{root}/landing", READINGS, f"{root}/t", f"{root}/ck") == 0
    _land(spark, _wave("b", 0.0), f"{root}/landing")
    assert load_new_files(spark, f"{root}/landing", READINGS, f"{root}/t", f"{root}/ck") == 5
    assert spark.read.parquet(f"{root}/t").count() == 10


def _orders(spark, numbers):
    """Made-up orders of one customer in Los Angeles."""
    return spark.createDataFrame([(7, "Ann", "1", "1690000000", n, [("USD", "p", "thing", 5, 2, "pcs")]) for n in numbers],
                                 "customer_id BIGINT, customer_name STRING, number_of_line_items STRING, "
                                 "order_datetime STRING, order_number BIGINT, ordered_products "
                                 "ARRAY<STRUCT<curr STRING, id STRING, name STRING, price BIGINT, qty BIGINT, unit STRING>>")


def test_table_streams_read_a_folder_of_files_like_a_single_file(spark, sf001):
    root = new_work_dir(spark, "folders")
    table = spark.read.parquet(f"{sf001}/heart_recordings.parquet")
    table.repartition(5).write.parquet(f"{root}/heart_recordings.parquet")
    table.limit(3).write.parquet(f"{root}/heart_recordings_old.parquet")           # another table beside it
    counts = {}
    for data_dir in (sf001, root):
        writers.run(stream_table(spark, data_dir, "heart_recordings"), writers.append_to_folder,
                    f"{root}/out-{len(counts)}", f"{root}/ck-{len(counts)}")
        counts[data_dir] = spark.read.parquet(f"{root}/out-{len(counts)}").groupBy("device_id").count()
    assert counts[sf001].exceptAll(counts[root]).isEmpty() and counts[root].exceptAll(counts[sf001]).isEmpty()


def test_counts_are_whole_with_more_batches_than_spark_keeps_reports_of(spark):
    root = new_work_dir(spark, "many_batches")
    for i in range(6):
        _orders(spark, [i, None]).write.json(f"{root}/landing/{i}")
    schema = _orders(spark, []).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").json(f"{root}/landing/*")
              .observe("seen_orders", F.count(F.lit(1)).alias("orders")))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        with writers.BatchReports(spark, writers.store_metrics(spark, "seen_orders", f"{root}/counts")):
            rows = writers.run(stream, writers.append_to_folder, f"{root}/out", f"{root}/ck")
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert rows == 12
    assert spark.read.json(f"{root}/counts").agg(F.sum("orders")).first()[0] == 12
