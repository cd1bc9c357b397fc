"""Bus-record decoding, quarantine, JSON paths and the raw load."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from riverbed.sources import bus

RAW = "key BINARY, offset BIGINT, partition INT, timestamp BIGINT, topic STRING, value BINARY"


def _payload(**over):
    # Made-up clickstream payload for the test.
    p = {"device": "Linux", "ecommerce": {"purchase_revenue_in_usd": 12.5, "total_item_quantity": 1,
                                          "unique_items": 1},
         "event_name": "finalize", "event_previous_timestamp": None, "event_timestamp": 1688169600000001,
         "geo": {"city": "Austin", "state": "TX"},
         "items": [{"coupon": None, "item_id": "A1", "item_name": "Thing", "item_revenue_in_usd": 12.5,
                    "price_in_usd": 12.5, "quantity": 1}],
         "traffic_source": "email", "user_first_touch_timestamp": 1, "user_id": "U1"}
    p.update(over)
    return json.dumps(p).encode()


def _records(spark):
    good = _payload()
    rows = [
        (b"U1", 0, 0, 1000, "clickstream", good),
        (b"U1", 0, 0, 1000, "clickstream", good),                 # redelivery
        (None, 1, 0, 2000, "clickstream", _payload(items=[], app_version="2")),
        (b"U2", 2, 1, 3000, "clickstream", good[:40]),            # truncated JSON
        (b"U3", 3, 1, 4000, "checkout_audit", good),              # other topic
        (b"U4", 4, 1, 5000, "clickstream", None),                 # no payload
        (b"U5", 5, 1, 6000, "clickstream", _payload(user_id=None)),
        (b"U6", 6, 1, 7000, "clickstream", b"[1, 2]"),            # not an object
    ]
    return spark.createDataFrame(rows, RAW)


def test_json_paths_are_null_for_invalid_text(spark):
    df = _records(spark).filter(F.col("value").isNotNull())
    found = bus.json_paths(bus.payload_text("value"), e="$.event_name", r="$.ecommerce.purchase_revenue_in_usd",
                           i="$.items[0].item_id")
    got = df.select("offset", F.inline(F.array(found))).collect()
    by = {r["offset"]: r for r in got}
    assert (by[1]["e"], by[1]["r"], by[1]["i"]) == ("finalize", "12.5", None)
    assert (by[2]["e"], by[2]["r"]) == (None, None)


def test_payload_events_carry_extra_fields_on_request(spark):
    ev = bus.payload_events(_records(spark), {"app_version": "STRING"})
    assert ev.columns[-1] == "app_version"
    assert sorted(r["app_version"] or "" for r in ev.collect()) == ["", "", "2"]


def test_a_payload_is_parsed_once(spark, sf001):
    records = spark.read.parquet(f"{sf001}/bus_records.parquet")
    for events in (bus.payload_events(records), bus.decode_events(records)):
        assert events._jdf.queryExecution().executedPlan().toString().count("from_json") == 1


def test_numbers_by_path_are_as_written(spark):
    texts = [r'{"a": 10.50, "b": [1e3, {"c": -2.00}], "10": "7.10", "q": "say \"1.0\" \\", "n": 1E+2, "t": true, "z": null}',
             '{"a": [[], -0.0]}', '{"a": 1.50} x', '3.10', "", '{"a": "' + 'x1"'.replace('"', '\\"') * 20000 + '", "n": 2.0}']
    found = bus.json_paths(F.col("text"), a="$.a", b="$.b[0]", c="$.b[1].c", ten="$.10", q="$.q", n="$.n", t="$.t", z="$.z")
    rows = [tuple(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "text STRING").select(found).collect()]
    assert rows[0] == ("10.50", "1e3", "-2.00", "7.10", 'say "1.0" \\', "1E+2", "true", None)
    assert rows[1][0] == '[[],"-0.0"]' and set(rows[2]) == set(rows[3]) == set(rows[4]) == {None}
    assert len(rows[5][0]) == 60000 and rows[5][5] == "2.0"
