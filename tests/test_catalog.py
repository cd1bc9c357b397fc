"""Tables, views and files in the catalog: managed vs external, views across sessions, raw file reads."""

from __future__ import annotations

import pytest

from riverbed.operators.catalog import Workspace, table_location
from riverbed.plans.orders import create_high_value_views
from riverbed.plans.products import create_managed_lookup
from riverbed.session import path_exists
from riverbed.sources.files import read_json, read_lines, read_whole_files, table_over_files


def test_managed_table_drop_removes_files_and_repeat_create_needs_a_guard(spark, sf001):
    ws = Workspace(spark, "managed_test")
    name = ws.name("lookup")
    create_managed_lookup(spark, f"{sf001}/product_lookup.parquet", name)
    location = table_location(spark, name)
    assert path_exists(spark, location)
    with pytest.raises(Exception):
        create_managed_lookup(spark, f"{sf001}/product_lookup.parquet", name)
    create_managed_lookup(spark, f"{sf001}/product_lookup.parquet", name, if_not_exists=True)
    spark.sql(f"DROP TABLE {name}")
    assert not path_exists(spark, location)


def test_table_over_files_keeps_files_after_drop(spark, sf001):
    ws = Workspace(spark, "external_test")
    path = f"{sf001}/heart_recordings.parquet"
    df = table_over_files(spark, ws.name("readings"), path)
    assert df.count() == spark.read.parquet(path).count()
    spark.sql(f"DROP TABLE {ws.name('readings')}")
    assert path_exists(spark, path)


def test_views_visible_where_they_should_be(spark, sf001):
    ws = Workspace(spark, "views_test")
    views = create_high_value_views(spark, f"{sf001}/web_orders.parquet", ws.database, f"{ws.database}_hv")
    counts = {k: spark.table(v).count() for k, v in views.items()}
    assert len(set(counts.values())) == 1
    other = spark.newSession()
    assert other.table(views["persistent"]).count() == counts["persistent"]
    assert other.table(views["global"]).count() == counts["global"]
    with pytest.raises(Exception):
        other.table(views["temporary"]).count()


def test_single_json_file_text_lines_and_whole_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up landed records for the test.
    (folder / "one.json").write_text('{"a": 1, "b": "x"}\n{"a": 2}\n')
    (folder / "two.json").write_text('{"a": 3, "c": true}\n')
    one = read_json(spark, str(folder / "one.json"))
    assert sorted(one.columns) == ["a", "b"] and one.count() == 2
    assert read_json(spark, str(folder)).count() == 3
    assert [r["value"] for r in read_lines(spark, str(folder / "one.json")).collect()] == \
        ['{"a": 1, "b": "x"}', '{"a": 2}']
    files = read_whole_files(spark, str(folder), glob="*.json").collect()
    assert sorted(f["length"] for f in files) == sorted(len(f["content"]) for f in files)
    assert len(files) == 2


def test_partitioned_load_registers_partitions_and_stamps_rows(spark, sf001):
    from riverbed.operators.catalog import table_comment
    from riverbed.plans.shoppers import load_partitioned

    ws = Workspace(spark, "partitioned_test")
    name = ws.name("shoppers")
    out = load_partitioned(spark, f"{sf001}/shoppers.parquet", name, "raw shoppers by first-touch date")
    raw = spark.read.parquet(f"{sf001}/shoppers.parquet")
    assert out.count() == raw.count()
    assert out.filter("load_time IS NULL OR source_file IS NULL").count() == 0
    dates = out.select("first_touch_date").distinct().count()
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == dates
    assert table_comment(spark, name) == "raw shoppers by first-touch date"
    assert out.filter("user_first_touch_timestamp IS NULL").count() == \
        out.filter("first_touch_date IS NULL").count()


def test_command_line_runner_writes_the_job_result(spark, sf001):
    from riverbed.__main__ import main
    from riverbed.session import new_work_dir

    out = new_work_dir(spark, "runner") + "/pings"
    main(["plans.pings:user_ping_summary", sf001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["user_id", "first_seen", "last_seen", "total_records", "total_avg_ping"]
    assert written.count() == spark.read.parquet(f"{sf001}/user_pings.parquet").select("user_id").distinct().count()
