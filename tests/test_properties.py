"""Properties over generated rows, and small golden and failure cases."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from riverbed.operators.changes import MergeSpec, WhenNotMatched, apply_changes, merge
from riverbed.operators.quality import Rule, dedupe, enforce

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"]))), max_size=8)


@SLOW
@given(data=rows)
def test_kept_plus_dropped_equals_input(spark, data):
    df = spark.createDataFrame(data, "k INT, v STRING")
    rules = [Rule("has_k", "k IS NOT NULL", "drop"), Rule("small", "k < 3", "drop"),
             Rule("has_v", "v IS NOT NULL", "warn")]
    kept = enforce(df, rules)
    dropped = df.exceptAll(kept)
    assert kept.count() + dropped.count() == df.count()
    assert kept.filter("k IS NULL OR k >= 3").count() == 0


@SLOW
@given(data=rows)
def test_dedupe_and_insert_only_merge_are_idempotent(spark, data):
    df = spark.createDataFrame(data, "k INT, v STRING")
    once = dedupe(df, ["k"], required=["k"])
    twice = dedupe(once, ["k"], required=["k"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    keyed = df.filter("k IS NOT NULL")
    spec = MergeSpec(on=["k"], not_matched=[WhenNotMatched(None, "*")])
    first = apply_changes(merge(once, keyed, spec))
    second = apply_changes(merge(first, keyed, spec))
    assert first.count() == second.count()


def test_sorting_an_unaggregated_stream_is_refused(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.json").write_text('{"x": 1}\n')
    stream = spark.readStream.schema("x INT").json(str(folder))
    with pytest.raises(AnalysisException):
        stream.orderBy("x").writeStream.format("memory").queryName("sorted_stream").start()
