"""Each bus record once, whatever the batches, restarts and redeliveries."""

from __future__ import annotations

import json
import random

import pytest

from riverbed.session import new_work_dir
from riverbed.streaming.clickstream import DELIVERY_SCHEMA, stream_records_once

HOUR = 3_600_000


def delivery(arrived, offset, produced, value=None, topic="clickstream", key=b"k"):
    # Made-up event of a made-up user.
    value = value or json.dumps({"user_id": f"U{offset}", "event_timestamp": produced * 1000}).encode()
    return arrived, key, offset, 0, produced, topic, value


def land(spark, rows, folder):
    spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_batches_and_restarts_do_not_matter(spark, batches):
    draw = random.Random(8)
    rows = []
    for offset in range(60):
        produced = 10 * HOUR + offset * HOUR // 4
        delays = draw.choice([[0], [2 * HOUR], [2 * HOUR + 1], [-1], [0, 2 * HOUR], [HOUR, HOUR, 30 * HOUR], [5 * HOUR, HOUR]])
        rows += [delivery(produced + delay, offset, produced) for delay in delays]
    rows += [delivery(20 * HOUR, 7, 20 * HOUR, value=b'{"user_id": "cut'), delivery(20 * HOUR, 8, 20 * HOUR, topic="audit"),
             delivery(20 * HOUR, 3, 20 * HOUR, key=None), delivery(21 * HOUR, 3, 20 * HOUR, key=None),
             delivery(12 * HOUR, 99, 500 * HOUR)]                   # a clock that runs far ahead
    rows.sort(key=lambda row: row[0])
    root = new_work_dir(spark, "once")
    for at in range(batches):
        land(spark, rows[at * len(rows) // batches:(at + 1) * len(rows) // batches], f"{root}/landing")
        if at % 3 != 1:                                             # now and then two files wait
            stream_records_once(spark, f"{root}/landing", f"{root}/events", f"{root}/late", f"{root}/checkpoint",
                                max_files_per_trigger=1)
    timely = {row[1:] for row in rows if row[0] - 2 * HOUR <= row[4] <= row[0]}
    expected = sorted((row[1], row[3]) for row in timely if row[4] == "clickstream" and not row[5].endswith(b"cut"))
    found = spark.read.parquet(f"{root}/events").collect()
    assert sorted((r["offset"], int(r["producer_ts"].timestamp() * 1000)) for r in found) == expected
    late = spark.read.parquet(f"{root}/late").collect()
    assert sorted(r["arrived"] for r in late) == sorted(row[0] for row in rows if not row[0] - 2 * HOUR <= row[4] <= row[0])
    assert late[0]["value"] is not None
