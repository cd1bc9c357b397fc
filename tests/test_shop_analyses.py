"""Margins, baskets and the check of the event history, on made-up orders and events."""

from __future__ import annotations

import datetime

import pytest

from riverbed.plans import baskets, reconcile, visits
from riverbed.session import new_work_dir
from riverbed.sources.bus import DECODED_COLUMNS, EVENT_SCHEMA

ITEM = "STRUCT<item_id: STRING, item_revenue_in_usd: DOUBLE, quantity: BIGINT>"
SATURDAY = 1_688_255_999_000_000                                # 2023-07-01 23:59:59 UTC


def test_refunds_never_exceed_what_was_paid(spark):
    orders = spark.createDataFrame([
        (1, SATURDAY, [("A", 30.0, 3), ("A", 10.0, 1), ("B", None, None)]), (1, SATURDAY, [("A", 30.0, 3), ("A", 10.0, 1), ("B", None, None)]),
        (2, SATURDAY + 86_401_000_000, [("A", 5.0, 1)]), (3, SATURDAY, [(None, 7.0, 1)])],
        f"order_id BIGINT, transaction_timestamp BIGINT, items ARRAY<{ITEM}>")
    touches = spark.createDataFrame([(1, 40.0, "email"), (2, 5.0, None), (3, 7.0, "email")],
                                    "order_id BIGINT, revenue DOUBLE, traffic_source STRING")
    returns = spark.createDataFrame([(1, "A", 1, 5), (1, "A", 1, 5), (1, "A", 1, 6), (1, "B", 2, 5), (1, "A", -3, 9), (2, "A", 9, 5),
                                     (3, None, 1, 5), (9, "A", 1, 5)],
                                    "order_id BIGINT, item_id STRING, quantity BIGINT, return_timestamp BIGINT")
    rows = {(str(r["week"]), r["traffic_source"]): tuple(r)[2:] for r in visits.source_margins(orders, touches, returns).collect()}
    assert rows == {("2023-06-26", "email"): (47.0, 20.0, 27.0), ("2023-07-03", None): (5.0, 5.0, 0.0)}


def test_orders_are_credited_to_the_latest_touch_of_any_account(spark):
    minute = visits.SLICE_MICROS
    orders = spark.createDataFrame(
        [(1, "A@x ", 10 * minute + 5, 1.0), (1, "A@x ", 10 * minute + 5, 1.0), (2, "a@x", 10 * minute + 9, 2.0), (3, "a@x", minute, 3.0),
         (4, None, 10 * minute, 4.0), (5, "a@x", None, 5.0), (None, "a@x", 10 * minute, 6.0), (6, "b@x", 99 * minute, 7.0)],
        "order_id BIGINT, email STRING, transaction_timestamp BIGINT, purchase_revenue_in_usd DOUBLE")
    accounts = spark.createDataFrame([("U", "a@x"), ("U", "a@x"), ("V", " A@X"), ("W", None), (None, "a@x"), ("B", "b@x")],
                                     "user_id STRING, email STRING")
    events = spark.createDataFrame([("U", 2 * minute, "search"), ("V", 3 * minute, "mail"), ("U", 10 * minute + 9, "direct"),
                                    ("W", 10 * minute, "none"), (None, 10 * minute, "none"), ("B", None, "undated"), ("V", None, "undated")],
                                   "user_id STRING, event_timestamp BIGINT, traffic_source STRING")
    rows = sorted(map(tuple, visits.last_touches(orders, accounts, events).collect()), key=lambda row: row[1])
    assert rows == [(1, 1.0, "mail", 3 * minute), (2, 2.0, "direct", 10 * minute + 9), (3, 3.0, "undated", None), (4, 4.0, None, None),
                    (5, 5.0, None, None), (None, 6.0, None, None), (6, 7.0, "undated", None)]


def test_pairs_of_items_and_their_lift(spark):
    held = {1: ["A", "B", "A"], 2: ["A", "B"], 3: ["A", None], 4: ["C"], 5: [None], 6: []}
    orders = spark.createDataFrame([(i, [(item, 1.0, 1) for item in items]) for i, items in [*held.items(), (1, held[1])]],
                                   f"order_id BIGINT, items ARRAY<{ITEM}>")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in baskets.bought_together(orders).collect()}
    assert rows == {("A", "B"): (2, pytest.approx(2 / 3), pytest.approx(4 / 3)), ("B", "A"): (2, 1.0, pytest.approx(4 / 3))}


def event(user, at, name, revenue, city="Austin"):
    return {"user_id": user, "event_timestamp": at, "event_name": name, "ecommerce": {"purchase_revenue_in_usd": revenue},
            "geo": {"city": city, "state": "TX"}}


def test_events_are_matched_by_any_agreeing_version(spark):
    history = spark.createDataFrame([event("U", 1, "view", None), event("U", 1, "view", None), event("U", 2, None, 5.0),
                                     event("U", 3, "buy", 1.0), event("U", 3, "buy", 2.0), event("V", -1, "view", None)], EVENT_SCHEMA)
    landed = [("U", 1, "view", None, "Austin"), ("U", 2, None, 6.0, "Austin"), ("U", 3, "buy", 2.0, "Austin"),
              ("U", 3, "buy", 9.0, "Austin"), ("W", 4, "view", None, None)]
    bus = spark.createDataFrame(landed, "user_id STRING, event_timestamp BIGINT, event_name STRING, revenue DOUBLE, city STRING") \
        .selectExpr("*", "'TX' AS state", "CAST(NULL AS STRING) AS device", "CAST(NULL AS STRING) AS traffic_source")
    found = reconcile.reconcile(history, bus, new_work_dir(spark, "reconcile"))
    days = {r["event_date"]: tuple(r)[1:] for r in found.days.collect()}
    assert days == {datetime.date(1970, 1, 1): (3, 1, 0, 1), datetime.date(1969, 12, 31): (0, 0, 1, 0)}
    assert [r["user_id"] for r in found.missing.collect()] == ["W"]
    assert sorted((r["revenue"], r["in_history"], r["on_bus"]) for r in found.differing.collect()) == [(5.0, True, False), (6.0, False, True)]
    assert set(reconcile.EVENT + reconcile.DETAILS) <= set(DECODED_COLUMNS)


def test_visits_do_not_depend_on_slices(spark):
    gap = visits.VISIT_GAP_MICROS
    times = [0, 59_999_999, 60_000_000, 60_000_000 + gap - 1, 60_000_000 + 2 * gap - 1, 10 ** 12]
    events = spark.createDataFrame([event("U", at, "finalize", 1.0) for at in times], EVENT_SCHEMA)
    assert sorted(r["events"] for r in visits.visits(events).collect()) == [1, 1, 4]
    assert sorted(r["events"] for r in visits.visits(events, gap=1).collect()) == [1] * 6
