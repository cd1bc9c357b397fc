"""Re-issued files correct the raw, enriched and daily tables together, in any order."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from riverbed.plans.reissues import TABLES, PublishedReadings
from riverbed.session import new_work_dir

READINGS = "device_id INT, mrn BIGINT, time DOUBLE, heartrate DOUBLE, landing_file STRING"
NOON = 1684584000.0                                             # 2023-05-20

# Made-up readings of three patients: (patient, second, rate) by file.
FILES = {"may": [(1, 0, 60.0), (1, 1, 80.0), (1, 1, 80.0), (2, 0, 50.0)],
         "may_late": [(1, 0, 90.0), (3, 0, 70.0)],              # the second patient's reading stays
         "may_late_late": [(1, 5, 100.0), (2, 0, -1.0)]}        # nothing valid is left of that reading


def rows(spark, name):
    return spark.createDataFrame([(9, mrn, NOON + at, rate, name) for mrn, at, rate in FILES[name]], READINGS)


def take_in(published, readings):
    return published.refresh(readings, F.when(F.col("landing_file").contains("_late"), F.lit("may")))


@pytest.fixture
def published(spark):
    patients = spark.createDataFrame([(1, "Ann"), (2, None), (3, "Cid")], "mrn BIGINT, name STRING")
    return lambda: PublishedReadings(spark, new_work_dir(spark, "reissues"), patients)


def test_order_and_repeats_of_files_do_not_matter(spark, published):
    for order in list(permutations(FILES))[::2]:
        tables = published()
        for name in (*order, order[0], "may"):
            last = take_in(tables, rows(spark, name))
        assert {r["mrn"]: r["avg_heartrate"] for r in tables.read("daily").collect()} == {1: 95.0, 3: 70.0}
        assert sorted(r["heartrate"] for r in tables.read("raw").collect()) == [-1.0, 70.0, 90.0, 100.0]
        assert tables.read("enriched").count() == 3
    assert last.version == 4


def test_a_refresh_that_stops_shows_nowhere_and_can_be_repeated(spark, published):
    tables = published()
    first = take_in(tables, rows(spark, "may"))
    before = {name: sorted(map(str, tables.read(name).collect())) for name in TABLES}
    publish, tables.tables["daily"].publish = tables.tables["daily"].publish, lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        take_in(tables, rows(spark, "may_late"))
    assert before == {name: sorted(map(str, tables.read(name).collect())) for name in TABLES}
    tables.tables["daily"].publish = publish
    second = take_in(tables, rows(spark, "may_late"))
    assert {r["mrn"]: tuple(r)[3:] for r in tables.changes(first.version, second.version).collect()} == {
        1: (pytest.approx(220 / 3), 90.0), 2: (50.0, 50.0), 3: (None, 70.0)}
