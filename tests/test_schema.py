"""Schema enforcement and evolution on append, and generated columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.schema import SchemaMismatch, conform, with_generated
from riverbed.operators.tables import VersionedTable
from riverbed.plans.orders import ORDER_DATE_CONSTRAINT, ORDER_DATE_EXPR
from riverbed.session import new_work_dir


def test_conform_matches_nested_fields_by_name(spark):
    target = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("s", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])),
        T.StructField("arr", T.ArrayType(T.StructType([T.StructField("q", T.LongType())])))])
    df = spark.createDataFrame([("x", 7, [(3,)], 1)],
                               "s_b STRING, s_a INT, arr ARRAY<STRUCT<q: INT>>, id INT")
    df = df.select(F.struct(F.col("s_b").alias("b"), F.col("s_a").alias("a")).alias("s"), "arr", "id")
    out = conform(df, target)
    assert out.schema == target
    assert out.first()["s"]["a"] == 7 and out.first()["s"]["b"] == "x"
    with pytest.raises(SchemaMismatch):
        conform(df.withColumn("extra", F.lit(1)), target)
    assert conform(df.withColumn("extra", F.lit(1)), target, evolve=True).columns[-1] == "extra"


def test_generated_date_rejects_differing_supplied_values(spark):
    # 600000000 microseconds is 1970-01-01, so a supplied 2020-06-18 differs.
    df = spark.createDataFrame([(600000000, "2020-06-18")], "transaction_timestamp BIGINT, d STRING") \
        .select("transaction_timestamp", F.to_date("d").alias("date"))
    with pytest.raises(Exception):
        with_generated(df, {"date": ORDER_DATE_EXPR}).collect()
    filled = with_generated(df.drop("date"), {"date": ORDER_DATE_EXPR}).first()
    assert str(filled["date"]) == "1970-01-01"


def test_date_constraint_refuses_old_rows_and_keeps_table(spark):
    table = VersionedTable(spark, new_work_dir(spark, "dated"))
    table.add_constraint(ORDER_DATE_CONSTRAINT)
    good = spark.createDataFrame([(1688169600000000,)], "transaction_timestamp BIGINT")
    table.publish(with_generated(good, {"date": ORDER_DATE_EXPR}), "CREATE")
    old = spark.createDataFrame([(600000000,)], "transaction_timestamp BIGINT")
    with pytest.raises(Exception):
        table.append(with_generated(old, {"date": ORDER_DATE_EXPR}))
    assert table.read().count() == 1
