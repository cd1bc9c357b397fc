"""Rules, constraints, profiles, distinct counts, dedupe and key checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbed.operators.quality import (
    Constraint, Rule, constraint_violations, dedupe, enforce, key_checks, profile, rule_counts,
)
from riverbed.plans.shoppers import distinct_counts


def test_rule_counts_treat_null_as_violation(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "x INT")
    rules = [Rule("positive", "x > 0", "drop"), Rule("present", "x IS NOT NULL", "warn")]
    got = {r["rule"]: (r["checked"], r["passed"], r["failed"]) for r in rule_counts(df, rules).collect()}
    assert got == {"positive": (3, 1, 2), "present": (3, 2, 1)}
    assert [r["x"] for r in enforce(df, rules).collect()] == [1]


def test_fail_rule_aborts(spark):
    df = spark.createDataFrame([(1,), (-1,)], "x INT")
    with pytest.raises(Exception):
        enforce(df, [Rule("positive", "x > 0", "fail")]).collect()


def test_constraint_violation_counts(spark):
    df = spark.createDataFrame([(1,), (None,)], "x INT")
    got = constraint_violations(df, [Constraint("c", "x > 0")]).collect()
    assert [(r["constraint_name"], r["violations"]) for r in got] == [("c", 1)]


def test_three_distinct_counts(spark):
    # (1,'a'), (2,NULL), (NULL,NULL) twice: 1 distinct row without NULLs, 3 tuples, 3 rows.
    df = spark.createDataFrame([(1, "a"), (2, None), (None, None), (None, None)], "k INT, v STRING")
    assert df.select(F.count_distinct("k", "v")).first()[0] == 1
    assert df.select(F.count_distinct(F.struct("k", "v"))).first()[0] == 3
    assert df.distinct().count() == 3


def test_profile_and_distinct_counts_on_odd_rows(spark):
    # Made-up shopper rows: repeats, all-NULL rows and an upper-cased, padded e-mail.
    df = spark.createDataFrame(
        [("u1", 1, "a@x", None), ("u1", 1, "a@x", None), (None, None, None, None),
         (None, None, None, None), ("u2", None, "A@X ", None)],
        "user_id STRING, user_first_touch_timestamp BIGINT, email STRING, updated TIMESTAMP")
    prof = {r["column_name"]: (r["non_null"], r["nulls"], r["distinct_values"])
            for r in profile(df).collect()}
    assert prof["user_id"] == (3, 2, 2)
    assert prof["email"] == (3, 2, 2)        # case and spaces matter
    assert prof["updated"] == (0, 5, 0)
    assert prof["*"] == (5, 2, 3)
    c = distinct_counts(df).first()
    assert (c["total_rows"], c["distinct_rows_no_nulls"], c["distinct_rows"],
            c["distinct_user_ids"], c["distinct_id_touch_pairs"]) == (5, 0, 3, 2, 3)


def test_dedupe_mixes_columns_and_is_idempotent(spark):
    # Made-up accounts: one user seen three times, one row without an id.
    df = spark.createDataFrame(
        [("u1", 1, None, 5), ("u1", 1, "b@x", 3), ("u1", 1, "a@x", 9), (None, 2, "z", 1)],
        "user_id STRING, t BIGINT, email STRING, n INT")
    once = dedupe(df, ["user_id", "t"], required=["user_id"])
    assert [tuple(r) for r in once.collect()] == [("u1", 1, "b@x", 9)]
    twice = dedupe(once, ["user_id", "t"], required=["user_id"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_key_checks(spark):
    schema = "user_id STRING, email STRING"
    ok = key_checks(spark.createDataFrame([("a", "x"), ("b", None), ("c", None)], schema),
                    "user_id", "email").first()
    assert (ok["unique_key"], ok["at_most_one"]) == (True, True)
    bad = key_checks(spark.createDataFrame([("a", "x"), ("a", "x")], schema), "user_id", "email").first()
    assert (bad["unique_key"], bad["at_most_one"]) == (False, False)
    empty = key_checks(spark.createDataFrame([], schema), "user_id", "email").first()
    assert (empty["unique_key"], empty["at_most_one"]) == (None, None)
