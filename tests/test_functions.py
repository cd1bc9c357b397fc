"""Scalar helpers and stored SQL functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.functions.catalog import create_price_tier, create_yelling
from riverbed.functions.scalars import (
    email_domain, integer_text, readable_date, utc_clock_time, utc_date_from_micros, utc_midnight_from_seconds,
)
from riverbed.operators.catalog import Workspace


def test_time_helpers_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1688512496000000,)], "us BIGINT")    # 2023-07-04 23:14:56 UTC
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(readable_date(utc_date_from_micros("us")).alias("d"),
                          utc_clock_time("us").alias("t")).first()
            assert (r["d"], r["t"]) == ("Jul 4, 2023", "23:14:56")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    m = spark.createDataFrame([(1688512496.7,)], "s DOUBLE").select(
        F.unix_seconds(utc_midnight_from_seconds("s"))).first()[0]
    assert m == 1688428800


def test_email_domain_and_integer_text(spark):
    df = spark.createDataFrame([("a@b.c",), ("plain",), (None,), ("x@y@z",)], "e STRING")
    assert [r[0] for r in df.select(email_domain("e")).collect()] == ["b.c", "", None, "y@z"]
    df = spark.createDataFrame([("12",), ("1.5",), ("",), (" 3",), (None,)], "s STRING")
    assert [r[0] for r in df.select(integer_text("s")).collect()] == [12, None, None, None, None]


def test_stored_functions(spark):
    ws = Workspace(spark, "functions_test")
    yell = create_yelling(spark, ws.name("yelling"))
    tier = create_price_tier(spark, ws.name("price_tier"))
    got = spark.sql(f"SELECT {yell}('straße'), {yell}(NULL), {tier}(NULL), {tier}(250.0), "
                    f"{tier}(50.0), {tier}(49.99)").first()
    assert tuple(got) == ("STRASSE!!!", None, "unknown", "premium", "standard", "budget")
