"""Nearest vectors, URL rules, the FM-index and the secret scan, against brute force and odd rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riverbed.llm import exact_topk, secret_scan
from riverbed.llm.fm_index import FMIndex
from riverbed.llm.url_filter import SITE_RULES, UrlRule, filter_urls


@pytest.mark.parametrize("block,sent", [(exact_topk.QUERY_BLOCK, exact_topk.QUERY_BYTES), (2, exact_topk.QUERY_BYTES), (2, 100)])
def test_nearest_equal_sorting_all_scores(spark, monkeypatch, block, sent):
    monkeypatch.setattr(exact_topk, "QUERY_BLOCK", block)
    monkeypatch.setattr(exact_topk, "QUERY_BYTES", sent)                           # 100: several passes
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=4).round(2).tolist() for i in range(0, 60)}
    vectors |= {i: [0.5, 0.5, 0.5, 0.5] for i in range(60, 90)}                    # ties
    odd = [(90, None, 1), (91, [1.0, None, 0.0, 0.0], 1), (92, [float("nan")] * 4, 1), (93, [1.0, 2.0], 1), (None, [1.0] * 4, 1)]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()] + odd,
                                  "vec_id BIGINT, embedding ARRAY<FLOAT>, score INT")
    got = {}
    for r in exact_topk.nearest(table.repartition(4), F.col("vec_id") % 10 == 0, 3).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    steps = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    assert set(got) == {i for i in vectors if i % 10 == 0}
    for query, rows in got.items():
        best = sorted((-int(steps[query] @ v), i) for i, v in steps.items() if i != query)[:3]
        assert sorted(rows) == [(rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    few = exact_topk.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0, 5)
    assert few.count() == 2 and exact_topk.nearest(table.limit(0), F.lit(True)).count() == 0


def test_the_most_specific_url_rule_decides(spark):
    expected = {
        "http://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTPS://WWW.Example.NET/EN/1": ("www.example.net", "/EN/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/den": ("example.com", "/den", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/http://y.net/": ("x.org", "/fr/http://y.net/", "org/fr/", "allow"),
        "http://x.net#top": ("x.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(i, u, "own") for i, u in enumerate(expected)], "page_id BIGINT, url STRING, rule STRING")
    got = {r["page_id"]: tuple(r)[1:] for r in filter_urls(table, SITE_RULES).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "a.org"), UrlRule("allow", "a.org", "/en")]
    table = spark.createDataFrame([(0, "http://a.org/x"), (1, "http://a.org/english")], "page_id BIGINT, url STRING")
    assert [r["verdict"] for r in filter_urls(table, rules).orderBy("page_id").collect()] == ["block", "allow"]
    assert filter_urls(table.limit(0), rules).count() == 0


@pytest.mark.parametrize("size, symbols", [(1, 2), (40, 2), (500, 4), (800, 300)])
def test_index_finds_every_occurrence(size, symbols):
    rng = np.random.default_rng(size)
    text = rng.integers(0, symbols, size)
    text[size // 2: size // 2 + size // 5] = text[: size // 5]
    index = FMIndex(text)
    for length in (1, 2, 7):
        phrases = rng.integers(1, symbols + 2, (30, length))
        if size > length:
            phrases[:15] = [text[i:i + length] for i in rng.integers(0, size - length, 15)]
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            at = [i for i in range(size - length + 1) if (text[i:i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == at


def test_forest_tells_secrets_from_false_positives(spark):
    seen = Observation("rows")                # a session that has observed rows cannot be sent to tasks
    spark.range(1).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 1}
    rng = random.Random(5)
    prose = "the weather in these parts is understandably unpredictable and interchangeably characteristically mild".split()
    rows = []
    for i in range(240):                     # made-up keys and made-up harmless findings for the test
        key = "".join(rng.choice("0123456789abcdef") for _ in range(32))
        word = "".join(rng.sample(prose, 4))
        before, after = " ".join(rng.choices(prose, k=6)), " ".join(rng.choices(prose, k=6))
        rows.append((i, f'{before} token = "{key}" {after}' if i % 2 else f"{before} {word} {after}", "src/app", "own"))
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, value STRING")
    findings = secret_scan.find_candidates(table)
    labelled = findings.where("id < 160").withColumn("label", (F.col("id") % 2).cast("int"))
    model = secret_scan.fit(labelled.where("length(value) >= 16"), trees=10)
    kept = {r["id"] for r in secret_scan.scan(findings.where("id >= 160"), model).collect()}
    assert kept == {i for i in range(160, 240) if i % 2}
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "A1b2" * 9000 + " x", None), (4, "a\u0001b", "")],
                                "doc_id BIGINT, text STRING, source STRING")
    found = secret_scan.find_candidates(odd).collect()
    assert [(r["id"], len(r["value"]), r["path"]) for r in found] == [(3, 36000, "")]
    assert secret_scan.scan(secret_scan.find_candidates(odd), model).count() <= 1
    assert secret_scan.scan(findings.limit(0), model).count() == 0


def test_short_passwords_with_signs_and_very_long_runs_are_candidates(spark):
    # Made-up credentials for the test.
    texts = ['db: {password: "p@ss!w0"} done', "PWD=a$b%c^d and more", "token : x!y!z!1", "the password is long forgotten",
             "secret = ab, key==", "see https://example.org/a?key=Ab!12345&x=1", "passwords: none", "x" * 1_000_000]
    docs = spark.createDataFrame([(None if i == 1 else i, t, "src") for i, t in enumerate(texts)],
                                 "doc_id BIGINT, text STRING, source STRING")
    begin = time.monotonic()
    findings = secret_scan.find_candidates(docs)
    found = {r["id"]: r["value"] for r in findings.collect()}
    assert found.pop(7) == texts[7]
    assert found == {0: "p@ss!w0", None: "a$b%c^d", 2: "x!y!z!1", 5: "Ab!12345&x=1"}
    ready = secret_scan.with_features(findings, spark.createDataFrame([("xxx",)], "piece STRING"))
    assert {r["id"]: r["covered"] for r in ready.collect()} == {0: 0.0, None: 0.0, 2: 0.0, 5: 0.0, 7: 1.0}
    assert time.monotonic() - begin < 30
