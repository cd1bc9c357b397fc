"""Token counts against the tokenizers library, on made-up and random texts."""

from __future__ import annotations

import json
import random

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from riverbed.llm import token_count

BITS = ["a", "b", " ", "  ", "\n", "'s", "'re", "'l", "'ll", "'r", "'", "''", "!", "..", "1", "23", "\t", "é", "日", "本", "😀",
        "the", "ing", "<|endoftext|>", "<|endof", " ", "　", "²", "ZZ", "aaa", "\x00", "ſ", "ǅ", "१", "'S", "\r\n",
        "e", "l", "=", "=="]


@pytest.fixture(scope="module")
def counter():
    return token_count.TokenCounter(json.loads(open(token_count.default_tokenizer_file(), encoding="utf-8").read()))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_count.default_tokenizer_file())


def test_counts_of_random_texts_equal_the_library(counter, library, monkeypatch):
    monkeypatch.setattr(token_count, "MOST_STATES", 5000)        # the tables are started anew many times
    monkeypatch.setattr(token_count, "MOST_PIECES", 3000)
    draw = random.Random(2)
    texts = ["".join(draw.choices(BITS, k=draw.randrange(40))) for _ in range(8000)]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(32, 0x3000)])) for _ in range(50))
              for _ in range(2000)]
    texts += [letter * n for letter in "a= " for n in range(130)] + ["ab" * 5000, "", " ", "\n"]
    for at in range(0, len(texts), 997):
        part = texts[at:at + 997]
        expected = [len(e.ids) for e in library.encode_batch(part, add_special_tokens=False)]
        assert counter.count(part).tolist() == expected
    assert counter.count([]).tolist() == []


def test_pieces_start_where_the_library_splits(counter):
    """Chunks of 128 characters start in any state; texts longer than several chunks show that the scan finds it."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    draw = random.Random(3)
    for _ in range(50):
        text = "".join(draw.choices([bit for bit in BITS if bit != "\n"], k=600))
        starts = counter.splitter.starts(text + "\n", [len(text)])
        ends = [*starts.tolist()[1:]]
        assert [text[a:b] for a, b in zip(starts, ends)] == [text[a:b] for _, (a, b) in split(text)]


def test_common_pieces_are_counted_once_however_many_rare_ones_pass(counter, monkeypatch):
    monkeypatch.setattr(token_count, "MOST_PIECES", 50)
    monkeypatch.setattr(counter, "known", {})
    counted, count = [], counter.pieces.count
    monkeypatch.setattr(counter.pieces, "count", lambda piece: counted.append(piece) or count(piece))
    for batch in range(20):
        counter.count(["the river " + " ".join(chr(97 + batch) + chr(97 + i) for i in range(20))])
        assert len(counter.known) <= 50
    assert counted.count("the") == counted.count(" river") == 1


def test_rows_of_odd_tables(spark, library):
    texts = ["It's a test, isn't it?", None, "", "  x", "<|endoftext|>", "word " * 40000, "x" * 100000, "It's a test, isn't it?"]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)],
                                 "doc_id BIGINT, text STRING, n_tokens STRING, host STRING")
    rows = token_count.count_tokens(docs, token_count.default_tokenizer_file()).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert all(r["host"] == "own" for r in rows)
    assert token_count.count_tokens(docs.limit(0), token_count.default_tokenizer_file()).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    tokenizer = json.loads(open(token_count.default_tokenizer_file(), encoding="utf-8").read())
    with pytest.raises(ValueError):
        token_count.TokenCounter(tokenizer | {"pre_tokenizer": {"type": "Whitespace"}})


def test_documents_over_the_limit(spark, sf001, library):
    rows = {r["doc_id"]: r for r in token_count.document_token_counts(spark, sf001).collect()}
    for doc in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        text = doc["text"] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        row = rows.pop(doc["doc_id"])
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 1024)
    assert not rows
