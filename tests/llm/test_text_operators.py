"""Operators on texts against brute-force versions, with odd rows: NULL, empty, long and repeated texts."""

from __future__ import annotations

import hashlib
import html
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from riverbed.llm import (
    decontaminate, language_id, line_dedup, main_text, sentencepiece_codec, simhash, substring_dedup,
)

DOCS = "doc_id BIGINT, text STRING, spans STRING, host STRING"


def documents(spark, texts):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], DOCS)


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


# -- SentencePiece ------------------------------------------------------------------------

def test_ids_and_decoded_text_equal_those_of_the_library(spark):
    model_file = sentencepiece_codec.default_model_file()
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = ["the cat sat on the mat", "  two  spaces ", "▁marker▁", "tab\tline\nnul\x00", "日本 😀 ßé", "<s> </s>", " ",
             "", None, "long" * 5000, "the cat sat on the mat"]
    rows = sentencepiece_codec.encode_and_decode(documents(spark, texts), model_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["token_ids"] == ids and row["decoded"] == model.decode(ids) and row["spans"] == "own"
    assert sentencepiece_codec.encode_and_decode(documents(spark, []), model_file).count() == 0


# -- SimHash --------------------------------------------------------------------------------

def slow_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes, bits):
    """Smallest reachable index of each code, by comparing all pairs."""
    label = list(range(len(codes)))
    for _ in codes:
        label = [min(label[j] for j in range(len(codes)) if (codes[i] ^ codes[j]).bit_count() <= bits)
                 for i in range(len(codes))]
    return label


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_near_duplicate_groups_equal_comparing_all_pairs(spark, bits):
    base = [f"word{i % 97}" for i in range(400)]
    texts = [" ".join(base[:at] + ["changed"] + base[at + 1:]) for at in range(0, 300, 12)]
    texts += [texts[0].upper(), None, "", " \n", "one", "one two", "é É", "something else altogether here"]
    codes = [slow_fingerprint(t) for t in texts]
    groups = {r["doc_id"]: r for r in
              simhash.near_duplicate_groups(documents(spark, texts), max_bits=bits).collect()}
    assert [groups[i]["fingerprint"] for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [groups[i]["component_id"] for i in range(len(texts))] == components(codes, bits)


@pytest.mark.parametrize(("bits", "crowd"), [(0, 32), (1, 32), (2, 32), (3, 32), (4, 32), (6, 32), (1, 1), (2, 1), (3, 2), (4, 1)])
def test_links_connect_the_same_codes_as_comparing_all_pairs(spark, monkeypatch, bits, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)                  # 1: most codes share a segment with too many others
    draw = random.Random(bits)
    codes = {0, 2 ** 64 - 1, 1 << 63}
    for _ in range(8):
        code = draw.getrandbits(64)
        for _ in range(7):
            codes.add(code)
            for _ in range(draw.randrange(1, bits + 3)):
                code ^= 1 << draw.randrange(64)
    codes = sorted(codes)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.linked_codes(spark.createDataFrame([(c,) for c in signed], "code BIGINT"), bits).collect()
    label = list(range(len(codes)))
    at = {c: i for i, c in enumerate(signed)}
    for link in links:
        a, b = label[at[link["code"]]], label[at[link["near"]]]
        assert (codes[at[link["code"]]] ^ codes[at[link["near"]]]).bit_count() <= bits
        label = [min(a, b) if own in (a, b) else own for own in label]
    assert label == components(codes, bits)


def test_segments_follow_the_number_of_codes():
    assert simhash.segment_bounds(10 ** 5, 2) == [0, 21, 42, 64] and simhash.segment_bounds(10 ** 10, 2) == [0, 32, 64]


def test_chains_of_close_codes_form_one_group(spark):
    chain = [0, 0b11, 0b1111, 0b111111, 1 << 63, (1 << 63) | (1 << 40)]
    signed = [c - (1 << 64) if c >> 63 else c for c in chain]
    links = simhash.linked_codes(spark.createDataFrame([(c,) for c in signed], "code BIGINT"))
    from riverbed.operators.components import connected_components
    found = {r["node"]: r["component"] for r in connected_components(links, "code", "near").collect()}
    assert set(found) == set(signed) and len(set(found.values())) == 1      # 0 and the top bit differ in one bit
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


# -- substring and line dedup --------------------------------------------------------------

@pytest.mark.parametrize("most", [substring_dedup.GROUP_EDGES, 3])
def test_copied_passages_equal_a_search_of_every_run(spark, monkeypatch, most):
    monkeypatch.setattr(substring_dedup, "GROUP_EDGES", most)     # 3: most groups are divided
    monkeypatch.setattr(substring_dedup, "TASK_BYTES", 60)        # several batches a task
    monkeypatch.setattr(substring_dedup, "LEAST_GROUPS", 7)
    shared = "a b c d e f g h"
    texts = [f"x {shared} y", f"{shared}\t{shared}", None, "", "a b c", f"q {shared.upper()} r", f"x {shared} y",
             "z " * 50, "z z z z z", f"{shared} {'long ' * 300}", "e f g h a b"]
    k, words = 4, [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for doc, own in enumerate(words):
        for i in range(len(own) - k + 1):
            first.setdefault(tuple(own[i:i + k]), doc)
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_words(
        documents(spark, texts).repartition(3), k=k).collect()}
    for doc, own in enumerate(words):
        gone = {j for i in range(len(own) - k + 1) if first[tuple(own[i:i + k])] < doc for j in range(i, i + k)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (got[doc]["n_words"], got[doc]["n_removed"], got[doc]["kept"]) == (len(own), len(gone), kept)
    assert substring_dedup.remove_repeated_words(documents(spark, [])).count() == 0


def test_words_stay_whose_hash_alone_equals_that_of_an_earlier_run(spark, monkeypatch):
    exact = substring_dedup.edges_of

    def few_hashes(ids, texts, k):
        hashes, smallest, doc, start = exact(ids, texts, k)
        return hashes % 5, smallest % 1, doc, start

    monkeypatch.setattr(substring_dedup, "edges_of", few_hashes)
    texts = [" ".join(f"w{doc}_{i}" for i in range(30)) for doc in range(20)]
    got = substring_dedup.remove_repeated_words(documents(spark, texts), k=4).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == dict(enumerate(texts))


def test_edges_around_a_common_phrase_are_dealt_over_several_groups(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP_EDGES", 200)
    phrase = min((f"phrase {n} of five words" for n in range(500)), key=lambda text: substring_dedup.run_hashes(
        np.array([xxhash.xxh64_intdigest(word) for word in text.split()], np.uint64), 5)[0])
    docs = documents(spark, [" ".join([*(f"a{doc}_{i}" for i in range(8)), phrase,
                                       *(f"b{doc}_{i}" for i in range(8))]) for doc in range(300)])
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    largest = []
    for divided in (np.empty((0, 3), np.int64), substring_dedup.divided_groups(rows, 13, 512)):
        edges = Counter()
        for sent in substring_dedup.task_edges(rows, 13, 512, divided, settled=False).collect():
            edges[sent["part"]] += len(sent["hashes"]) // 8
        assert edges.total() == 300 * 9
        largest.append(max(edges.values()))
    assert largest[0] > 600 and largest[1] < 300


def without_shared_runs(texts):
    """Compare every run of two or more lines with every earlier place."""
    split, left = [None if text is None else text.split("\n") for text in texts], []
    for doc, own in enumerate(split):
        gone = set()
        for i in range(len(own or ())):
            for other, lines in enumerate(split[:doc + 1]):
                for j in range(len(lines or ()) if other < doc else i):
                    most = min(len(own) - i, len(lines) - j if other < doc else i - j)
                    size = next((n for n in range(most) if own[i + n] != lines[j + n]), most)
                    if sum(map(bool, own[i:i + size])) > 1:
                        while not own[i + size - 1]:
                            size -= 1
                        gone.update(range(i + (not own[i]), i + size))
        left.append(None if own is None else "\n".join(line for i, line in enumerate(own) if i not in gone))
    return left


def test_repeated_passages_go_from_all_but_the_first_document(spark):
    passage = "\n".join(f"line {i} of the passage" for i in range(12))
    texts = [f"intro\n{passage}\nend", None, "", "one line", "one line", f"other\nwords\n{passage}", passage, passage,
             "\n\n\n\n", "\n\n\n\n", f"{passage}\n{passage}", "new\nalso new\n\n\n\nlast\nnew\nalso new",
             "one line\n\nalso new\n\n\n\nlast\n", "z\nz\nz", "z\nz"]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert [got[i]["text"] for i in range(len(texts))] == without_shared_runs(texts)
    assert got[6]["n_removed"] > 0 and got[7]["text"] == "" and got[4]["text"] == "one line" and got[0]["text"] == texts[0]
    assert line_dedup.remove_repeated_chunks(documents(spark, [])).count() == 0


def test_short_passages_go_whatever_stands_around_them(spark):
    draw = random.Random(5)
    passages = [[f"passage {n} line {i}" for i in range(n % 4 + 2)] for n in range(40)]
    texts = ["\n".join(line for n in draw.sample(range(40), 4)
                       for line in [*(f"own {doc} {n} {i}" for i in range(draw.randrange(4))), *passages[n]])
             for doc in range(40)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == without_shared_runs(texts)


def test_chunk_boundaries_resist_shifts():
    lines = [f"line {i}" for i in range(60)]
    plain = {"\n".join(c) for c in line_dedup.chunks("\n".join(lines))}
    shifted = {"\n".join(c) for c in line_dedup.chunks("\n".join(["new", "lines", "first", *lines]))}
    assert len(plain & shifted) >= 0.8 * len(plain)


# -- decontamination -----------------------------------------------------------------------

def slow_overlap(text, items, width):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    hit, found = set(), set()
    for item, item_text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(item_text or ""))
        size = min(width, len(own))
        runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [decontaminate.BENCHMARK_BYTES, 40])
def test_benchmark_overlap_equals_a_search_of_every_phrase(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", block)          # 40: several passes
    items = [(1, "The quick brown fox jumps over the lazy dog"), (2, "short one"), (3, None), (4, "..."),
             (10, "Fox jumps over the lazy dog again and again"), (2, "short one")]
    texts = ["A quick-brown FOX jumps, over the lazy dog!", "a short. ONE here", None, "", "nothing at all",
             "short one short one", "the quick brown fox jumps over the lazy dog again and again " * 40, "x" * 30000]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    got = {r["doc_id"]: r for r in
           decontaminate.contamination(documents(spark, texts), benchmark, phrase_words=5).collect()}
    for doc, text in enumerate(texts):
        row, expected = got[doc], slow_overlap(text, items, 5)
        assert (row["n_words"], row["n_hit"], row["items"]) == expected
        assert row["contaminated"] == (expected[1] > 0 and 20 * expected[1] >= expected[0])
        cut = " ".join(text[s["start"]:s["end"]] for s in row["spans"]) if row["spans"] else ""
        assert len(decontaminate.WORD.findall(cut)) == expected[1]
    empty = decontaminate.contamination(documents(spark, texts), benchmark.limit(0))
    assert empty.where("contaminated OR n_hit > 0").count() == 0


# -- language ------------------------------------------------------------------------------

def test_languages_of_unseen_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    apart = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~apart), per_language=100)
    judged = language_id.identify(docs.where(apart), model)
    right = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.95
    assert judged.where("accepted").count() >= 0.97 * judged.count()
    odd = {r["doc_id"]: r for r in language_id.identify(documents(spark, [None, "", "123 ...", "é" * 40000]), model).collect()}
    assert [(odd[i]["lang_pred"], odd[i]["score"], odd[i]["accepted"]) for i in range(3)] == [("und", 0.0, False)] * 3
    assert odd[3]["lang_pred"] in model.languages and 0 <= odd[3]["score"] <= 1
    # Sentences made up in languages that the table lacks.
    foreign = ["Bugün hava çok güzel, arkadaşlarımla parkta uzun bir yürüyüş yaptık.",
               "Wczoraj wieczorem poszliśmy do kina, ponieważ chcieliśmy zobaczyć nowy film.",
               "Tegnap este moziba mentünk, mert meg akartuk nézni az új filmet.", "昨日の夜、私たちは映画館に行きました。",
               "Eilen illalla menimme elokuviin, koska halusimme nähdä uuden elokuvan.", "Вчера вечером мы пошли в кино."]
    assert language_id.identify(documents(spark, foreign), model).where("accepted").count() == 0
    with pytest.raises(ValueError):
        language_id.fit(docs.limit(0))


# -- main text -------------------------------------------------------------------------------

PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header>"
        "<nav><ul><li>Home<li>News</ul></nav><div class='cookie-notice'>We use</div>{}<footer>f</footer></body></html>")


def test_main_text_of_marked_articles():
    article = "<article><h1>Fish &amp; chips</h1><p>One <b>t</b>wo<br>three<p>four\n  five<form>no</form></article>"
    assert main_text.main_text(PAGE.format(article)) == "Fish & chips One two three four five"
    assert main_text.main_text(PAGE.format("<p>no article</p>")) == "no article"
    assert main_text.main_text("") == "" and main_text.main_text("plain < text") == "plain < text"


def test_comments_sidebars_and_layout_names():
    # Made-up pages.
    story = "<article>Story</article>"
    for beside in ('<section id="comments"><article>Nice post!</article></section>', "<aside><article>Teaser</article></aside>",
                   '<div class="related-posts"><main>More</main></div>', "<nav><article>Menu</article></nav>"):
        assert main_text.main_text(f"<body>{story}{beside}</body>") == main_text.main_text(f"{beside}{story}") == "Story"
    for names in ("single has-sidebar", "nav-fixed", "menu", "share-price", "no-ads"):
        assert main_text.main_text(f"<body class='{names}'><p class='share-price'>Up 3 %</p></body>") == "Up 3 %"
    for name in ("cookie-notice", "site-footer", "comments", "x sidebar", "newsletter_signup", "main-menu-2"):
        assert main_text.main_text(f"<body><div class='{name}'>beside</div><p>Text</p></body>") == "Text"


def test_pages_of_many_articles_take_little_time():
    source = "<body>" + "<article><p>one</p></article><div class='menu'>m</div>" * 16000 + "</body>"
    begin = time.process_time()
    assert main_text.main_text(source, frozenset({1})) == " ".join(["one"] * 16000)
    assert time.process_time() - begin < 5


def test_templates_equal_a_count_of_all_blocks(spark):
    draw = random.Random(6)
    blocks = [f"<div><p>block {i}</p></div>" for i in range(30)]
    pages = [(i, draw.choice(["a.org", "b.org", "c.org"]), draw.sample(range(30), 6)) for i in range(60)]
    table = spark.createDataFrame([(i, f"http://{host}/{i}", "<body>" + "".join(blocks[b] for b in own) + f"<p>own {i}</p></body>")
                                   for i, host, own in pages], "page_id BIGINT, url STRING, html STRING")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(table).collect()}
    sizes, counts = Counter(h for _, h, _ in pages), Counter((h, b) for _, h, own in pages for b in own)
    for i, host, own in pages:
        kept = [f"block {b}" for b in own if counts[host, b] < max(5, 0.2 * sizes[host])]
        assert found[i] == " ".join([*kept, f"own {i}"])


def test_subtrees_that_recur_on_a_host_are_removed(spark):
    box = "<div><p>Subscribe to our letter</p></div>"
    pages = [(i, f"http://site.org/{i}", PAGE.format(f"<div><p>story {i}</p></div>{box}"), "own") for i in range(8)]
    pages += [(100, "http://other.org/", PAGE.format(box), "own"), (101, None, PAGE.format(box), "own"),
              (102, "http://site.org/x", None, "own"), (103, "http://site.org/y", "", "own")]
    pages += [(200 + i, "http://copies.org/", PAGE.format("<article><p>same story</p></article>"), "own") for i in range(9)]
    table = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING, host STRING")
    texts = {r["page_id"]: r["text"] for r in main_text.extract_main_text(table).collect()}
    assert [texts[i] for i in range(8)] == [f"story {i}" for i in range(8)]
    assert texts[100] == texts[101] == "Subscribe to our letter" and texts[102] == texts[103] == ""
    assert {texts[200 + i] for i in range(9)} == {"same story"}
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_article_texts_of_the_pages_table(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for row in main_text.page_main_texts(spark, sf001).collect():
        body = re.search(r"(?s)<article>(.*?)</article>", pages[row["page_id"]])[1]
        plain = html.unescape(re.sub(r"</?b>", "", re.sub(r"</?(p|h1|br)[^>]*>", " ", body)))
        assert row["text"] == " ".join(plain.split()) and row["n_chars"] == len(row["text"])


def test_digests_of_the_token_job(spark, sf001):
    model = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model_file())
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(20).collect()}
    rows = sentencepiece_codec.document_token_digests(spark, sf001).where(F.col("doc_id").isin(*texts)).collect()
    for row in rows:
        ids = model.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(model.decode(ids).encode()).hexdigest()
