"""Small files merged into few, laid out by patient."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbed.operators.layout import compact
from riverbed.operators.tables import CommitConflict, VersionedTable
from riverbed.session import new_work_dir


def readings(spark, start, count):
    """Made-up readings of 300 patients, one of whom has a third of them, and some without a patient."""
    return spark.range(start, start + count, 1, 3).select(
        F.when(F.col("id") % 3 == 0, 77).when(F.col("id") % 100 != 1, F.col("id") * 7919 % 300).alias("mrn"),
        F.rand(5).alias("heart rate"))


def files(table):
    """(smallest, largest patient, bytes) of each file."""
    return (table.spark.read.parquet(*table.manifest()["parts"]).groupBy("_metadata.file_path", "_metadata.file_size")
            .agg(F.min("mrn").alias("lo"), F.max("mrn").alias("hi")).select("lo", "hi", "file_size").orderBy("lo", "hi").collect())


def test_files_near_the_target_with_their_own_patients(spark):
    table = VersionedTable(spark, new_work_dir(spark, "layout"))
    for start in range(0, 120_000, 30_000):
        table.append(readings(spark, start, 30_000))
    before, target = table.read(), 100_000
    assert compact(table, "mrn", target).version == 4
    found = files(table)
    assert 6 <= len(found) <= 14 and all(size < 2.5 * target for *_, size in found)
    for (_, hi, _), (lo, _, _) in zip(found, found[1:]):
        assert hi < lo or hi == lo == 77
    assert table.read().exceptAll(before).isEmpty() and before.exceptAll(table.read()).isEmpty()
    assert table.read(3).count() == 120_000
    assert compact(table, "mrn", target) is None and table.current_version() == 4
    assert compact(table, "mrn").version == 5 and len(files(table)) == 1


def test_appends_during_a_compaction_stay_and_other_changes_refuse_it(spark):
    table = VersionedTable(spark, new_work_dir(spark, "layout"))
    table.append(readings(spark, 0, 10))
    read = table.read
    table.read = lambda version: (table.append(readings(spark, 10, 5)), read(version))[1]
    compact(table, "mrn")
    assert read().count() == 15
    table.read = read
    assert compact(table, "mrn") and len(table.manifest()["parts"]) == 1 and table.read().count() == 15
    table.append(readings(spark, 20, 1))
    table.read = lambda version: (table.publish(readings(spark, 0, 3), "REPLACE"), read(version))[1]
    with pytest.raises(CommitConflict):
        compact(table, "mrn")
    assert read().count() == 3
    empty = VersionedTable(spark, new_work_dir(spark, "layout"))
    empty.publish(readings(spark, 0, 0), "CREATE")
    compact(empty, "mrn")
    assert empty.read().count() == 0
