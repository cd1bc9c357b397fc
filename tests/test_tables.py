"""Versioned tables: atomic commits, time travel, branches, copies and constraints."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbed.operators.changes import (
    MergeSpec, WhenMatched, WhenNotMatched, delete_from, merge_into, update_table,
)
from riverbed.operators.quality import Constraint
from riverbed.operators import tables
from riverbed.operators.tables import CommitConflict, PublishRefused, VersionedTable, VersionRetired, sync_copy
from riverbed.session import new_work_dir, path_exists, rename_to_new, write_text_file

SCHEMA = "id INT, v STRING"


def test_failed_write_leaves_previous_version(spark):
    table = VersionedTable(spark, new_work_dir(spark, "atomic"))
    table.publish(spark.createDataFrame([(1, "a")], SCHEMA), "CREATE")
    boom = spark.range(100).select(
        F.col("id").cast("int").alias("id"),
        F.when(F.col("id") == 99, F.raise_error(F.lit("boom"))).otherwise(F.lit("x")).alias("v"))
    with pytest.raises(Exception):
        table.publish(boom, "REPLACE")
    assert table.versions() == [0]
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.publish(spark.createDataFrame([(2, "b")], SCHEMA), "REPLACE")
    assert table.versions() == [0, 1]
    assert [tuple(r) for r in table.read(0).collect()] == [(1, "a")]


def test_branch_is_zero_copy_and_isolated(spark):
    root = new_work_dir(spark, "branching")
    source = VersionedTable(spark, f"{root}/src")
    source.publish(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "CREATE")
    branch = source.branch(f"{root}/branch")
    assert branch.manifest()["parts"] == source.manifest()["parts"]
    branch.publish(branch.read().filter("id = 1"), "DELETE")
    assert branch.read().count() == 1
    assert source.read().count() == 2


def test_sync_copy_only_commits_on_change(spark):
    copy = VersionedTable(spark, new_work_dir(spark, "copy"))
    src = spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA)
    assert sync_copy(src, copy) is not None
    assert sync_copy(src, copy) is None
    changed = spark.createDataFrame([(1, "a")], SCHEMA)
    assert sync_copy(changed, copy) is not None
    assert copy.read().count() == 1


def test_constraints_checked_on_add_and_on_later_writes(spark):
    table = VersionedTable(spark, new_work_dir(spark, "checked"))
    table.publish(spark.createDataFrame([(1, "a")], SCHEMA), "CREATE")
    table.add_constraint(Constraint("positive_id", "id > 0"))
    with pytest.raises(Exception):
        table.append(spark.createDataFrame([(-1, "z")], SCHEMA))
    with pytest.raises(Exception):
        table.append(spark.createDataFrame([(None, "z")], SCHEMA))   # NULL violates
    assert table.read().count() == 1
    with pytest.raises(PublishRefused):
        table.add_constraint(Constraint("short_text", "length(v) > 3"))


def test_append_widens_schema_on_request(spark):
    table = VersionedTable(spark, new_work_dir(spark, "widen"))
    table.publish(spark.createDataFrame([(1, "a")], SCHEMA), "CREATE")
    wide = spark.createDataFrame([(2, "b", "x")], SCHEMA + ", extra STRING")
    with pytest.raises(PublishRefused):
        table.append(wide)
    table.append(wide, schema=wide.schema)
    rows = sorted(tuple(r) for r in table.read().collect())
    assert rows == [(1, "a", None), (2, "b", "x")]


def test_fingerprint_is_order_free_and_sees_swapped_values(spark):
    from riverbed.operators.tables import fingerprint

    a = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], SCHEMA)
    b = spark.createDataFrame([(2, "b"), (1, "a"), (2, "b")], SCHEMA).repartition(3)
    swapped = spark.createDataFrame([(1, "b"), (2, "a"), (2, "b")], SCHEMA)
    with_null = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], SCHEMA)
    assert fingerprint(a) == fingerprint(b)
    assert fingerprint(a) != fingerprint(swapped)
    assert fingerprint(a) != fingerprint(with_null)


def test_copy_sees_a_value_move_between_columns_and_ignores_nullability(spark):
    pair = "a STRING, b STRING"
    copy = VersionedTable(spark, new_work_dir(spark, "moved"))
    assert sync_copy(spark.createDataFrame([("x", None)], pair), copy) is not None
    assert sync_copy(spark.createDataFrame([(None, "x")], pair), copy) is not None
    ids = VersionedTable(spark, new_work_dir(spark, "not_nullable"))
    source = spark.range(3)                                   # its column cannot be NULL
    assert not source.schema["id"].nullable
    assert sync_copy(source, ids) is not None
    assert sync_copy(source, ids) is None


def test_changes_under_a_path_with_a_space(spark):
    table = VersionedTable(spark, new_work_dir(spark, "spaced") + "/a b")
    table.publish(spark.createDataFrame([(i, "v") for i in range(10)], SCHEMA), "CREATE")
    assert delete_from(table, "id < 5").metrics["num_deleted"] == 5
    assert update_table(table, {"v": "upper(v)"}, "id = 7").metrics["num_updated"] == 1
    source = spark.createDataFrame([(8, "new"), (20, "new")], SCHEMA)
    merge_into(table, source, MergeSpec(["id"], [WhenMatched()], [WhenNotMatched()]))
    assert sorted(map(tuple, table.read().collect())) == [
        (5, "v"), (6, "v"), (7, "V"), (8, "new"), (9, "v"), (20, "new")]


def test_adopted_partitioned_files_can_be_changed_and_appended_to(spark):
    root = new_work_dir(spark, "partitioned")
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], SCHEMA).write.partitionBy("v").parquet(f"{root}/files")
    table = VersionedTable(spark, f"{root}/table")
    table.adopt(f"{root}/files")
    table.append(spark.createDataFrame([(4, "c")], SCHEMA))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b"), (3, "b"), (4, "c")]
    delete_from(table, "id = 2")
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (3, "b"), (4, "c")]


def test_a_change_is_refused_if_another_writer_came_first(spark):
    table = VersionedTable(spark, new_work_dir(spark, "two_writers"))
    table.publish(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "CREATE")
    seen = table.current_version()
    remaining = table.read(seen).filter("id <> 1")
    table.append(spark.createDataFrame([(3, "c")], SCHEMA))            # the other writer
    with pytest.raises(CommitConflict):
        table.publish(remaining, "DELETE", based_on=seen)
    assert table.read().count() == 3
    # A version that exists is never replaced or written into.
    write_text_file(spark, f"{table.root}/staged/manifest.json", "{}")
    assert not rename_to_new(spark, f"{table.root}/staged", f"{table.root}/v00000001")
    assert table.read().count() == 3


def test_delete_on_a_branch_leaves_the_source(spark):
    root = new_work_dir(spark, "branch_delete")
    source = VersionedTable(spark, f"{root}/src")
    source.publish(spark.createDataFrame([(1, "a"), (-1, "bad"), (2, None)], SCHEMA), "CREATE")
    branch = source.branch(f"{root}/branch")
    delete_from(branch, "id <= 0")
    assert sorted(r["id"] for r in branch.read().collect()) == [1, 2]
    assert source.read().count() == 3
    assert all(p.startswith(f"{root}/branch") for p in branch.manifest()["parts"])


def test_retired_versions_cannot_be_read_and_their_data_is_removed(spark):
    root = new_work_dir(spark, "retired")
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(f"{root}/given")
    table = VersionedTable(spark, f"{root}/table")
    table.adopt(f"{root}/given")
    table.append(spark.createDataFrame([(2, "b")], SCHEMA))
    appended = table.manifest()["parts"][1]
    branch = table.branch(f"{root}/branch")
    delete_from(table, "id = 2")
    retired = table.retire()
    assert (retired.versions, retired.left, retired.held) == ([0, 1], [], sorted([f"{root}/given", appended]))
    assert table.versions() == [2] and [r["id"] for r in table.read().collect()] == [1]
    for version in (0, 1):
        with pytest.raises(VersionRetired):
            table.read(version)
    assert branch.read().count() == 2                                # its folders were kept
    delete_from(branch, "id = 2")
    assert branch.retire() == tables.Retired([0], [], [])           # the source's folders are the source's to remove
    assert path_exists(spark, appended)
    again = table.retire()
    assert not path_exists(spark, appended) and path_exists(spark, f"{root}/given")       # given files are not ours
    assert (again.versions, again.left, again.held) == ([], [f"{root}/given"], [])
    assert [r["version"] for r in table.history().collect()] == [0, 1, 2]


def test_folders_of_earlier_runs_are_named_and_not_removed(spark, monkeypatch):
    table = VersionedTable(spark, new_work_dir(spark, "earlier_run"))
    table.publish(spark.createDataFrame([(1, "a")], SCHEMA), "CREATE")
    first = table.manifest()["parts"][0]
    monkeypatch.setattr(tables, "_written_here", set())
    table.publish(spark.createDataFrame([(2, "b")], SCHEMA), "REPLACE")
    assert table.retire().left == [first] and path_exists(spark, first)
    with pytest.raises(ValueError):
        table.retire(7)


def test_every_version_has_its_audit_row(spark, monkeypatch):
    table = VersionedTable(spark, new_work_dir(spark, "audited"))
    table.publish(spark.createDataFrame([(1, "a")], SCHEMA), "CREATE")
    monkeypatch.setattr(table, "_repoint_view", lambda: 1 / 0)       # a stop right after the commit
    with pytest.raises(ZeroDivisionError):
        table.append(spark.createDataFrame([(2, "b")], SCHEMA))
    rows = table.history().collect()
    assert [(r["version"], r["operation"], r["num_output_rows"]) for r in rows] == [(0, "CREATE", 1), (1, "WRITE", 1)]
