"""Update, delete and merge: golden cases, audit counts, ambiguity and a row-by-row model."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.operators import changes
from riverbed.operators.changes import (
    AmbiguousMerge, MergeSpec, WhenMatched, WhenNotMatched, apply_changes, merge, merge_into,
)
from riverbed.operators.tables import VersionedTable
from riverbed.session import new_work_dir

STOCK = "id INT, name STRING, value DOUBLE"


def _values(df):
    return {r["id"]: r["value"] for r in df.collect()}


def test_each_change_is_a_version_that_can_be_read_back(spark):
    table = VersionedTable(spark, new_work_dir(spark, "stock"))
    table.publish(spark.createDataFrame([(1, "bolt", 10.0), (2, "nut", 20.0), (3, "gear", None)], STOCK), "CREATE")
    changes.update_table(table, {"value": "value * 2", "name": "concat(name, value)"}, "name = 'nut'")
    assert {r["name"]: r["value"] for r in table.read().collect()} == {"bolt": 10.0, "nut20.0": 40.0, "gear": None}
    changes.delete_from(table, "value >= 40")          # NULL is not true, so the gear stays
    assert _values(table.read()) == {1: 10.0, 3: None}
    assert table.versions() == [0, 1, 2]
    assert _values(table.read(0)) == {1: 10.0, 2: 20.0, 3: None}


def test_tagged_feed_counts_each_action_and_ignores_unmatched_updates(spark):
    table = VersionedTable(spark, new_work_dir(spark, "feed"))
    table.publish(spark.createDataFrame([(1, "bolt", 10.0), (2, "nut", 20.0), (3, "gear", 30.0)], STOCK), "CREATE")
    feed = spark.createDataFrame(
        [(1, "bolt", 11.0, "update"), (2, None, None, "delete"), (4, "cam", 4.0, "insert"), (5, "pin", 5.0, "update")],
        STOCK + ", op STRING")
    commit = merge_into(table, feed, MergeSpec(
        on=["id"], matched=[WhenMatched("update", "s.op = 'update'", "*"), WhenMatched("delete", "s.op = 'delete'")],
        not_matched=[WhenNotMatched("s.op = 'insert'", "*")]))
    assert _values(table.read()) == {1: 11.0, 3: 30.0, 4: 4.0}
    assert commit.metrics == {"num_updated": 1, "num_inserted": 1, "num_deleted": 1, "num_output_rows": 2}
    last = table.history().collect()[-1]
    assert (last["operation"], last["num_output_rows"]) == ("MERGE", 2)


def test_accumulating_merge_matches_on_two_columns(spark):
    shelf = "aisle INT, item STRING, units INT"
    target = spark.createDataFrame([(1, "tea", 5), (2, "tea", 7)], shelf)
    source = spark.createDataFrame([(2, "tea", 3), (1, "rice", 4), (3, "rice", -1)], shelf)
    got = apply_changes(merge(target, source, MergeSpec(
        on=["aisle", "item"], matched=[WhenMatched("update", None, {"units": "t.units + s.units"})],
        not_matched=[WhenNotMatched("s.units > 0", "*")])))
    assert sorted(map(tuple, got.collect())) == [(1, "rice", 4), (1, "tea", 5), (2, "tea", 10)]


def test_a_merge_computes_its_source_once(spark):
    table = VersionedTable(spark, new_work_dir(spark, "once"))
    table.publish(spark.createDataFrame([(i, "x", 0.0) for i in range(5)], STOCK), "CREATE")
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    source = spark.range(3, 8).selectExpr("cast(id AS INT) AS id", "'y' AS name", "1D AS value").mapInArrow(count, STOCK)
    merge_into(table, source, MergeSpec(on=["id"], matched=[WhenMatched()], not_matched=[WhenNotMatched()]))
    assert computed.value == 5
    assert _values(table.read()) == {0: 0.0, 1: 0.0, 2: 0.0, 3: 1.0, 4: 1.0, 5: 1.0, 6: 1.0, 7: 1.0}


def test_ambiguous_merge_fails_and_leaves_table(spark):
    table = VersionedTable(spark, new_work_dir(spark, "ambiguous"))
    table.publish(spark.createDataFrame([(1, "a", 1.0)], STOCK), "CREATE")
    source = spark.createDataFrame([(1, "b", 2.0), (1, "c", 3.0)], STOCK)
    spec = MergeSpec(on=["id"], matched=[WhenMatched("update", None, "*")])
    with pytest.raises(AmbiguousMerge):
        merge_into(table, source, spec)
    assert table.versions() == [0]
    assert _values(table.read()) == {1: 1.0}


def test_null_keys_never_match_and_null_predicates_leave_rows(spark):
    target = spark.createDataFrame([(None, "n", 1.0), (2, None, 2.0)], STOCK)
    source = spark.createDataFrame([(None, "n", 9.0)], STOCK)
    out = apply_changes(merge(target, source, MergeSpec(
        on=["id"], matched=[WhenMatched("update", None, "*")],
        not_matched=[WhenNotMatched(None, "*")])))
    assert sorted((r["id"] is None, r["value"]) for r in out.collect()) == [
        (False, 2.0), (True, 1.0), (True, 9.0)]
    # name LIKE 'x%' is NULL for the second row: neither updated nor deleted.
    assert apply_changes(changes.update(target, {"value": "0.0"}, "name LIKE 'x%'")).filter(
        F.col("value") == 0).count() == 0
    assert apply_changes(changes.delete(target, "name LIKE 'x%'")).count() == 2


def test_insert_only_merge_writes_only_new_rows_and_is_idempotent(spark):
    table = VersionedTable(spark, new_work_dir(spark, "insert_only"))
    table.publish(spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0)], STOCK), "CREATE")
    source = spark.createDataFrame([(1, "x", 5.0), (2, "b", 2.0), (2, "b", 2.0)], STOCK)
    spec = MergeSpec(on=["id"], not_matched=[WhenNotMatched(None, "*")])
    first = merge_into(table, source, spec)
    assert first.metrics["num_inserted"] == 2        # the source is not deduplicated
    parts = table.manifest()["parts"]
    assert len(parts) == 2                           # old folder reused, one new folder
    again = merge_into(table, source, spec)
    assert again.metrics["num_inserted"] == 0
    assert table.read().count() == 4


def _model_merge(target, source):
    """Row-by-row model: update on match, delete when value < 0, insert when value > 0."""
    src = {}
    for k, v in source:
        src.setdefault(k, []).append(v)
    out = []
    for k, v in target:
        hits = src.get(k, []) if k is not None else []
        if not hits:
            out.append((k, v))
            continue
        assert len(hits) == 1
        if hits[0] < 0:
            continue
        out.append((k, hits[0]))
    tkeys = {k for k, _ in target if k is not None}
    for k, v in source:
        if (k is None or k not in tkeys) and v > 0:
            out.append((k, v))
    return sorted(out, key=repr)


keys = st.one_of(st.none(), st.integers(0, 5))
vals = st.integers(-3, 3)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(st.tuples(keys, vals), max_size=6),
       source=st.lists(st.tuples(keys, vals), max_size=6, unique_by=lambda r: r[0]))
def test_merge_matches_row_model(spark, target, source):
    schema = "k INT, v INT"
    spec = MergeSpec(on=["k"],
                     matched=[WhenMatched("delete", "s.v < 0"), WhenMatched("update", None, "*")],
                     not_matched=[WhenNotMatched("s.v > 0", "*")])
    got = apply_changes(merge(spark.createDataFrame(target, schema),
                              spark.createDataFrame(source, schema), spec))
    assert sorted(((r["k"], r["v"]) for r in got.collect()), key=repr) == _model_merge(target, source)
