"""Find benchmark texts in training documents with an FM-index per shard of documents.

A benchmark item is searched as all its runs of consecutive words of a fixed length. Each
task takes a few megabytes of documents as a shard, numbers the words that the benchmark
knows, indexes them, finds all phrases by backward search, locates them from sampled suffix
positions and merges what they cover into removal spans. Words that the benchmark lacks
can be part of no phrase: a run of them is a single separator in the index, and stretches
too short for the shortest phrase are left out. That changes no result and keeps the index
of clean documents small.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.batches import by_bytes, shared
from riverbed.llm.fm_index import FMIndex
from riverbed.operators.components import stored
from riverbed.session import load_table, new_work_dir

PHRASE_WORDS = 13
#: A document is contaminated if at least one in this many of its words is covered.
COVERED_ONE_IN = 20
#: Bytes of benchmark text that are sent to the executors at once; more text takes more passes.
BENCHMARK_BYTES = 32_000_000
#: Phrases that a task searches at once.
PHRASE_BLOCK = 1 << 17
#: Words are ASCII letters and digits and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases ASCII letters and blanks what is no part of a word, byte by byte.
FOLDED = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))

REPORT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                     T.StructField("end", T.LongType())])))])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def numbered_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A number for the run of ``length`` words at each position, equal for equal runs, by doubling."""
    runs, done = words.astype(np.int64), 1
    while done < length:
        step = min(done, length - done)
        runs = np.unique(runs[:-step] * (int(runs.max()) + 1) + runs[step:], return_inverse=True)[1]
        done += step
    return runs


class Phrases:
    """The benchmark's distinct phrases by length, as places in its numbered words, with the items that hold each.

    It takes a few bytes for each word of the benchmark, whatever the length of the phrases.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], phrase_words: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [item for item, _ in items]
        by_length = defaultdict(list)
        for item, (_, text) in enumerate(items):
            words = words_of(text)
            if words:
                by_length[min(phrase_words, len(words))].append((item, np.array(
                    [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int32)))
        self.groups = [(length, *self._distinct(length, found)) for length, found in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)

    @staticmethod
    def _distinct(length: int, items: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, ...]:
        """All words; where each distinct phrase starts; where its items start in the last array; item numbers."""
        words = np.concatenate([own for _, own in items])
        sizes = np.array([len(own) for _, own in items])
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))          # words up to the item's end
        starts = np.flatnonzero(left >= length)
        item = np.repeat(np.array([item for item, _ in items]), sizes)[starts]
        _, first, phrase = np.unique(numbered_runs(words, length)[starts], return_index=True, return_inverse=True)
        held = np.unique(phrase * (int(item.max()) + 1) + item)
        phrase, item = np.divmod(held, int(item.max()) + 1)
        return words, starts[first].astype(np.int32), np.searchsorted(phrase, np.arange(len(first) + 1)).astype(np.int32), item.astype(np.int32)


def parts(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions of several stretches, one after the other."""
    return np.arange(int(size.sum())) + np.repeat(start - np.cumsum(size) + size, size)


def covered(words: np.ndarray, starts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words of a shard lie in a phrase, and each document's items.

    ``words`` are numbered as in ``phrases``, 0 where unknown; each document ends in a 0.
    """
    hit, items = np.zeros(len(words) + 1, np.int64), defaultdict(set)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], words > 0, [0]))))
    first, end = edges[::2], edges[1::2]
    long = end - first >= phrases.shortest
    first, size = first[long], (end - first)[long]
    if not phrases.groups or not len(first):
        return hit[:-1] > 0, items
    # The stretches in a row, each with the separator that follows it; source: where each word came from.
    stretch = np.cumsum(np.concatenate(([0], size[:-1] + 1)))
    source = np.arange(int(size.sum()) + len(size)) + np.repeat(first - stretch, size + 1)
    index = FMIndex(words[source])
    for length, text, places, held_from, held in phrases.groups:
        for block in range(0, len(places), PHRASE_BLOCK):
            low, high = index.search(text[places[block:block + PHRASE_BLOCK, None] + np.arange(length)])
            found = np.flatnonzero(high > low)
            counts = (high - low)[found]
            at = source[index.locate(parts(low[found], counts))]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + length, -1)
            documents = np.searchsorted(starts, at, "right") - 1
            document, phrase = np.unique(np.stack((documents, np.repeat(found + block, counts))), axis=1)
            holders = held_from[phrase + 1] - held_from[phrase]
            pairs = np.stack((np.repeat(document, holders), held[parts(held_from[phrase], holders)]))
            for doc, item in np.unique(pairs, axis=1).T.tolist():
                if phrases.names[item] is not None:
                    items[doc].add(phrases.names[item])
    return np.cumsum(hit[:-1]) > 0, items


def spans_of(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans (end exclusive) of the runs of covered words in a text."""
    places = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).reshape(-1, 2)
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.tolist()]


def search_block(docs: DataFrame, phrases: Phrases, text_col: str) -> DataFrame:
    """One pass over the documents for a block of phrases."""
    kept = [f for f in docs.schema.fields if f.name not in REPORT.names]
    schema = T.StructType([*kept, *REPORT.fields])
    sent = shared(docs.sparkSession, phrases)     # bounded by BENCHMARK_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent()
        for batch in by_bytes(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            numbers, sizes = [], []
            for text in texts:
                words = words_of(text)
                numbers.append(np.fromiter(map(own.numbers.get, words, repeat(0)), np.int32, len(words)))
                numbers.append(np.zeros(1, np.int32))
                sizes.append(len(words))
            starts = np.cumsum([0, *(n + 1 for n in sizes)])
            hit, items = covered(np.concatenate(numbers), starts[:-1], own)
            n_hit = np.add.reduceat(hit, starts[:-1], dtype=np.int64)
            spans = [spans_of(text, hit[a:a + n]) if h else []
                     for text, a, n, h in zip(texts, starts, sizes, n_hit.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(sizes, pa.int64()), pa.array(n_hit),
                 pa.array([sorted(items[i]) if i in items else [] for i in range(len(texts))], pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))],
                names=schema.names)

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(run, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, *, phrase_words: int = PHRASE_WORDS,
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add to every document what it shares with the benchmark.

    ``n_words``, ``n_hit`` (words inside a phrase of the benchmark), ``items`` (sorted ids, as
    text, of the items with such phrases), ``spans`` (merged character spans to remove) and
    ``contaminated`` (at least one word in twenty is hit). An item shorter than
    ``phrase_words`` is one phrase. NULL or empty texts have no words and hold no phrase, on
    either side; an item without an id still counts as hit. An empty benchmark hits nothing.
    Input columns stay, but for those with the names above. A benchmark of more than
    ``BENCHMARK_BYTES`` is searched in several passes, one after the other, whose words add up per document.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    passes = -(-size // BENCHMARK_BYTES) or 1
    found = docs.drop("contaminated")
    folder = new_work_dir(docs.sparkSession, "contamination")
    for part in range(passes):
        if part:                                  # its phrases are let go before the next ones are read
            found = stored(found, f"{folder}/{part}")
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        phrases = Phrases([(row["item"], row["text"]) for row in rows], phrase_words)
        before = found if part else None
        if before is not None:
            found = found.withColumnsRenamed({n: f"earlier_{n}" for n in REPORT.names})
        found = search_block(found, phrases, text_col)
        if before is not None:
            found = found.withColumns({
                "items": F.array_sort(F.array_union("items", "earlier_items")),
                "spans": merged_spans(F.concat("spans", "earlier_spans")),
            }).withColumn("n_hit", words_in(F.col(text_col), F.col("spans"))).drop(
                *(f"earlier_{n}" for n in REPORT.names))
    return found.withColumn("contaminated", (F.col("n_hit") > 0)
                            & (COVERED_ONE_IN * F.col("n_hit") >= F.col("n_words")))


def merged_spans(spans):
    """Join spans that touch or overlap."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def words_in(text, spans):
    """Number of words of a text inside its spans."""
    def count(total, span):
        inside = F.substring(text, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))
        return total + F.regexp_count(inside, F.lit(WORD.pattern))
    return F.aggregate(spans, F.lit(0).cast("long"), count)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark texts, and which items."""
    found = contamination(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                          load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
