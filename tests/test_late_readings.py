"""Daily means corrected by late files, within their reach."""

from __future__ import annotations

import pytest

from riverbed.plans.late_readings import DailyMeans
from riverbed.session import new_work_dir

READINGS = "device_id INT, mrn BIGINT, time DOUBLE, heartrate DOUBLE, landing_file STRING"
MAY_20, JUNE_2 = 1684540800.0, 1685664000.0


def test_late_readings_correct_means_within_reach_and_are_set_aside_beyond_it(spark):
    # Made-up readings of one patient.
    files = {"x/2023-05.json": [(MAY_20, 60.0)], "x/2023-06_late.json": [(MAY_20 + 5, 90.0), (JUNE_2, 70.0)],
             "x/2023-08_late.json": [(MAY_20, 200.0), (JUNE_2, 200.0)], "x/undated.json": [(JUNE_2, 200.0)]}
    patients = spark.createDataFrame([(7, "Ann")], "mrn BIGINT, name STRING")
    rows = {f: spark.createDataFrame([(1, 7, t, rate, f) for t, rate in own], READINGS) for f, own in files.items()}
    one_by_one = DailyMeans(spark, new_work_dir(spark, "late"), patients)
    set_aside = [one_by_one.refresh(own).metrics["num_late"] for own in rows.values()]
    assert set_aside == [0, 0, 2, 1] and one_by_one.set_aside().count() == 3
    assert {r["day"]: r["avg_heartrate"] for r in one_by_one.means.read().collect()} == {19497: 75.0, 19510: 70.0}
    found = [tuple(r)[4:] for r in one_by_one.corrections().collect()]
    assert found == [(1, 60.0, 75.0)]
    at_once = DailyMeans(spark, new_work_dir(spark, "late"), patients)
    first, *rest = rows.values()
    for own in rest:
        first = first.unionByName(own)
    at_once.refresh(first)
    assert [tuple(r)[4:] for r in at_once.corrections().collect()] == found
    # A refresh that stopped before the means were published is repeated, with one more file.
    stopped = DailyMeans(spark, new_work_dir(spark, "late"), patients)
    stopped.refresh(rows["x/2023-05.json"])
    publish, stopped.means.publish = stopped.means.publish, lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        stopped.refresh(rows["x/2023-06_late.json"])
    stopped.means.publish = publish
    stopped.refresh(first)
    stopped.refresh(first)
    assert stopped.means.read().exceptAll(one_by_one.means.read()).isEmpty() and stopped.set_aside().count() == 3
    assert [tuple(r)[4:] for r in stopped.corrections().collect()] == found
