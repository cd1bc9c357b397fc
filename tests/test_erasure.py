"""Erasure of made-up users from tables, branches and earlier versions."""

from __future__ import annotations

import pytest

from riverbed.operators.tables import VersionedTable, VersionRetired
from riverbed.plans import erasure
from riverbed.session import new_work_dir
from riverbed.sources.bus import RAW_BUS_SCHEMA


def make_tables(spark, root):
    accounts = VersionedTable(spark, f"{root}/accounts")
    accounts.publish(spark.createDataFrame([("U1", "a"), ("U1", "a"), ("u1", "b"), (None, "c"), ("U2", "d"), ("U2", "d")],
                                           "user_id STRING, email STRING"), "CREATE")
    records = [(b"U1", b'{"user_id": "U2"}'), (b"U1", b'{"user_id": "U1"}'), (b"U3", b'{"user_id": "U1", "x": 1}'),
               (b"U3", b'{"user_id": "U1"'), (None, None), (b"\xff", b"\xff"), (b"U2", b'["U1"]')]
    bus = VersionedTable(spark, f"{root}/bus")
    bus.publish(spark.createDataFrame([(key, i, 0, 0, "t", value) for i, (key, value) in enumerate(records)], RAW_BUS_SCHEMA),
                "CREATE")
    return {"accounts": accounts, "bus": bus}, VersionedTable(spark, f"{root}/erased")


def rows(table):
    return sorted(tuple(r)[:3] for r in table.read().collect())


def test_users_are_erased_everywhere_and_counted(spark):
    tables, record = make_tables(spark, new_work_dir(spark, "erase"))
    branch = tables["accounts"].branch(f"{tables['accounts'].root}-branch")
    users = spark.createDataFrame([("U1",), ("U1",), (None,), ("U9",)], "user_id STRING")
    left = erasure.erase_users(tables, users, record)
    assert sorted(r["email"] for r in tables["accounts"].read().collect()) == ["b", "c", "d", "d"]
    assert sorted(r["email"] for r in branch.read().collect()) == ["b", "c", "d", "d"]
    assert sorted(r["offset"] for r in tables["bus"].read().collect()) == [3, 4, 5, 6]
    assert rows(record) == [("U1", "accounts", 2), ("U1", "bus", 3)]
    assert tables["bus"].history().collect()[-1]["num_deleted"] == 3
    with pytest.raises(VersionRetired):
        tables["accounts"].read(0)
    assert not any(r.held or r.left for r in left)
    versions = [t.current_version() for t in tables.values()]
    erasure.erase_users(tables, users, record)                        # once more: nothing is left to erase
    assert [t.current_version() for t in tables.values()] == versions and len(rows(record)) == 2
    erasure.erase_users(tables, users.sparkSession.createDataFrame([("U2",)], "user_id STRING"), record)
    assert rows(record)[2:] == [("U2", "accounts", 2), ("U2", "bus", 1)]


def test_an_erasure_that_stopped_is_finished_without_a_second_record(spark, monkeypatch):
    tables, record = make_tables(spark, new_work_dir(spark, "erase_again"))
    users = spark.createDataFrame([("U1",)], "user_id STRING")
    with monkeypatch.context() as stop:
        stop.setattr(erasure, "clear", lambda *_: 1 / 0)              # a stop between the record and the deletion
        with pytest.raises(ZeroDivisionError):
            erasure.erase_users(tables, users, record)
    erasure.erase_users(tables, users, record)
    assert rows(record) == [("U1", "accounts", 2), ("U1", "bus", 3)]
    assert "U1" not in {r["user_id"] for r in tables["accounts"].read().collect()}
