"""Each stage of the corpus pipeline against a slow version of what it decides, on the rows that the stage before kept."""

from __future__ import annotations

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from riverbed.llm import sentencepiece_codec
from riverbed.session import new_work_dir
from test_text_operators import components, slow_fingerprint, slow_overlap, without_shared_runs


def rows_of(docs):
    return {row["doc_id"]: row for row in docs.collect()}


def test_stages_decide_as_slow_versions_do(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    benchmark = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    own = table.where("doc_id < 150 AND length(text) < 6000").collect()
    passage = next(text for _, text in benchmark if text and len(text.split()) >= 13)
    odd = [(9001, None, None), (9002, "", "en"), (9003, " \n12 ", None), (9004, own[0]["text"], own[0]["lang"]),
           (9005, "".join(c.upper() if c.isascii() else c for c in own[3]["text"]), None), (9006, f"{own[5]['text'][:200]} {passage}", own[5]["lang"]),
           (9007, "\n".join(own[7]["text"].split(". ")) + "\n", None), (9008, "\n".join(own[7]["text"].split(". ")) + "\nx", None)]
    docs = spark.createDataFrame([*map(tuple, own), *((i, t, lang, "own", len(t or "")) for i, t, lang in odd)], table.schema)
    folder, seen = new_work_dir(spark, "stages"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = rows_of(docs)
        stage(spark, docs, sf001).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        seen[name] = before, rows_of(docs)
        assert docs.count() == len(seen[name][1])
        assert docs.columns[:len(table.columns)] == table.columns

    before, after = seen["language"]
    assert {9001, 9002, 9003}.isdisjoint(after) and len(after) >= 0.97 * (len(before) - 3)
    assert all(row["lang"] and row["text"] == before[i]["text"] for i, row in after.items())
    assert after[9005]["lang"] == own[3]["lang"]

    before, after = seen["line_dedup"]
    ids = sorted(before)
    expected = dict(zip(ids, without_shared_runs([before[i]["text"] for i in ids])))
    assert {i: row["text"] for i, row in after.items()} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in after.values())

    before, after = seen["near_duplicates"]
    ids = sorted(before)
    groups = components([slow_fingerprint(before[i]["text"]) for i in ids], 2)
    assert set(after) == {i for at, i in enumerate(ids) if groups[at] == at} and 9005 not in after

    before, after = seen["decontamination"]
    for i, row in before.items():
        words, hit, _ = slow_overlap(row["text"], benchmark, 13)
        assert (i in after) == (not (hit and 20 * hit >= words))

    before, after = seen["tokens"]
    model = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model_file())
    assert set(after) == set(before)
    assert all(row["token_ids"] == model.encode(row["text"], add_eos=True) for row in after.values())


def test_an_empty_table_passes_through_the_later_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0 and docs.columns[-1] == "token_ids"
