"""Remove long word sequences that an earlier document has, with a compacted De Bruijn graph.

Every run of ``k`` words is an edge of the graph. Edges are dealt out by the smallest hash
among the shorter runs inside them, so neighbouring edges mostly meet in one group, and so do
all occurrences of an edge. There each edge gets its source: the place in the document with
the smallest id. Occurrences that go on together with their source form a path without
branches and are compacted to one row with both places. The paths of a document are glued
together to spans. The words at each span's source are then fetched and compared with its own,
and only where at least ``k`` words in a row are the same, they are removed.

An edge that occurs many times in one task's documents is sent once, for the smallest of
them; the others are settled on the spot. A passage that a third of all documents share is
therefore no heavier than any other. A short phrase in ever new surroundings gives ever new
edges with one smallest hash, so edges are counted first, and those of a group that would be
too large are dealt out by their own hashes over several.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.batches import by_bytes
from riverbed.operators.components import stored
from riverbed.session import load_table, new_work_dir

EDGE_WORDS = 13
#: Words of the runs whose smallest hash chooses an edge's group.
MINIMIZER_WORDS = 5
#: Bytes of text whose edges meet in one group, and the least number of groups.
GROUP_BYTES, LEAST_GROUPS = 4_000_000, 512
#: Edges from which a group is divided.
GROUP_EDGES = 2_000_000
#: Bytes of text among which edges are settled before they are sent.
TASK_BYTES = 4_000_000

EDGES = "part int, hashes binary, doc array<bigint>, start array<int>, size array<int>"
PATHS = "id bigint, start int, size int, source_id bigint, source_start int"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` word hashes."""
    size = max(0, len(words) - length + 1)
    total = np.zeros(size, np.uint64)
    for at in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[at:at + size]
    return mixed(total)


def edges_of(ids: list[int], texts: list[str | None], k: int) -> tuple[np.ndarray, ...]:
    """(hash, minimizer, document number, start) of all edges, documents in the order given."""
    split = [(text or "").encode().split() for text in texts]     # bytes split at ASCII white space only
    sizes = np.array([len(words) for words in split], np.int64)
    words = np.fromiter((xxhash.xxh64_intdigest(w) for one in split for w in one), np.uint64, int(sizes.sum()))
    hashes = run_hashes(words, k)
    short = run_hashes(words, min(MINIMIZER_WORDS, k))
    smallest = short[: len(hashes)].copy()
    for at in range(1, k - min(MINIMIZER_WORDS, k) + 1):
        np.minimum(smallest, short[at:at + len(hashes)], out=smallest)
    doc = np.repeat(np.arange(len(ids)), sizes)[: len(hashes)]
    start = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)[: len(hashes)]
    whole = start + k <= sizes[doc]
    return hashes[whole], smallest[whole], doc[whole], start[whole]


def first_of_each(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For every edge, the number of its occurrence with the smallest (document, start)."""
    order = np.lexsort((start, doc, hashes)) if (np.diff(doc) < 0).any() else np.argsort(hashes, kind="stable")
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))[: len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def runs(*steady: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, size) of the stretches over which every array grows by one."""
    breaks = np.zeros(len(steady[0]), bool)
    breaks[:1] = True
    for values in steady:
        breaks[1:] |= np.diff(values) != 1
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def paths(ids: np.ndarray, doc: np.ndarray, start: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Compact the occurrences that have an earlier source; ``doc`` numbers ``ids``."""
    copy = np.flatnonzero(ids[doc] > ids[doc[first]])
    source = first[copy]
    # A document's places follow each other in one numbering, with a gap between documents.
    place = lambda at: doc[at].astype(np.int64) * (1 << 32) + start[at]
    at, size = runs(place(copy), place(source))
    mine, theirs = copy[at], source[at]
    return pa.RecordBatch.from_pydict({
        "id": ids[doc[mine]], "start": start[mine].astype(np.int32), "size": size.astype(np.int32),
        "source_id": ids[doc[theirs]], "source_start": start[theirs].astype(np.int32)})


def task_sends(batches: Iterator[pa.RecordBatch], k: int, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per ``most`` bytes of text: ids, the edges of all documents, each one's first occurrence, and which are sent."""
    for batch in by_bytes(batches, "text", most):
        batch = batch.sort_by("id")
        ids = batch.column("id").to_numpy()
        hashes, smallest, doc, start = edges_of(ids.tolist(), batch.column("text").to_pylist(), k)
        first = first_of_each(hashes, doc, start)
        yield ids, hashes, smallest, doc, start, first, np.flatnonzero(ids[doc] == ids[doc[first]])


def divided_groups(docs: DataFrame, k: int, groups: int) -> np.ndarray:
    """Rows (group, first of its new groups, number of them) for the groups with too many edges, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, smallest, _, _, _, sent in task_sends(batches, k, TASK_BYTES):
            part, edges = np.unique((smallest[sent] % np.uint64(groups)).astype(np.int32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"part": part, "edges": edges.astype(np.int64)})

    large = (docs.mapInArrow(run, "part int, edges bigint").groupBy("part").agg(F.sum("edges").alias("edges"))
             .where(F.col("edges") > GROUP_EDGES).orderBy("part").collect())
    pieces = np.array([-(-row["edges"] // GROUP_EDGES) for row in large], np.int64)
    return np.stack([np.array([row["part"] for row in large], np.int64), groups + np.cumsum(pieces) - pieces, pieces], 1)


def group_of(hashes: np.ndarray, smallest: np.ndarray, groups: int, divided: np.ndarray) -> np.ndarray:
    """Each edge's group; equal edges have the same."""
    part = (smallest % np.uint64(groups)).astype(np.int32)
    if len(divided):
        row = np.minimum(np.searchsorted(divided[:, 0], part), len(divided) - 1)
        large = np.flatnonzero(divided[row, 0] == part)
        _, begin, pieces = divided[row[large]].T
        part[large] = begin + (hashes[large] % pieces.astype(np.uint64)).astype(np.int64)
    return part


def task_edges(docs: DataFrame, k: int, groups: int, divided: np.ndarray, settled: bool) -> DataFrame:
    """Per task: the paths that are settled on the spot, or the packed edges to send to the groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, smallest, doc, start, first, sent in task_sends(batches, k, TASK_BYTES):
            if settled:
                yield paths(ids, doc, start, first)
                continue
            part = group_of(hashes[sent], smallest[sent], groups, divided)
            order = np.argsort(part, kind="stable")
            sent, part = sent[order], part[order]
            begin, size = runs(part.astype(np.int64) * (1 << 48) + sent, doc[sent] * (1 << 32) + start[sent])
            edges = np.flatnonzero(np.concatenate(([True], np.diff(part) != 0))[: len(part)])
            cuts = np.searchsorted(begin, edges)
            offsets = pa.array(np.append(cuts, len(begin)).astype(np.int32))
            as_lists = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values))
            packed = [piece.tobytes() for piece in np.split(hashes[sent], edges[1:])] if len(edges) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[edges]), pa.array(packed, pa.binary()), as_lists(ids[doc[sent[begin]]]),
                 as_lists(start[sent[begin]].astype(np.int32)), as_lists(size.astype(np.int32))],
                names=["part", "hashes", "doc", "start", "size"])

    return docs.mapInArrow(run, PATHS if settled else EDGES)


def group_paths(table: pa.Table) -> pa.Table:
    """Find each edge's source among all that were sent to a group, and compact the copies."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    size, start, doc = (table[name].combine_chunks().flatten().to_numpy() for name in ("size", "start", "doc"))
    ids, doc = np.unique(doc, return_inverse=True)
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size)
    doc, start = np.repeat(doc, size), np.repeat(start, size) + within
    return pa.Table.from_batches([paths(ids, doc, start, first_of_each(hashes, doc, start))])


def repeated_paths(docs: DataFrame, k: int = EDGE_WORDS) -> DataFrame:
    """(id, start, size, source_id, source_start) of stretches of edges that an earlier document has.

    ``docs`` has the columns id and text. Places are numbers of words from 0; ``size`` counts
    edges, so a path covers ``size + k - 1`` words.
    """
    amount = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    groups = max(LEAST_GROUPS, -(-amount // GROUP_BYTES))
    divided = divided_groups(docs, k, groups)
    sent = task_edges(docs, k, groups, divided, settled=False).groupBy("part").applyInArrow(group_paths, PATHS)
    return sent.union(task_edges(docs, k, groups, divided, settled=True))


def glued(found: DataFrame) -> DataFrame:
    """Join the paths of each document that go on in step with one source; columns as before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("paths")
            start, size, source_id, source_start = (column.to_numpy() for column in lists.flatten().flatten())
            row = lists.value_parent_indices().to_numpy()
            ahead = start.astype(np.int64) - source_start
            order = np.lexsort((start, ahead, source_id, row))
            row, start, size, source_id, source_start, ahead = (
                values[order] for values in (row, start, size, source_id, source_start, ahead))
            new = np.ones(len(row), bool)
            new[1:] = ((np.diff(row) != 0) | (np.diff(source_id) != 0) | (np.diff(ahead) != 0)
                       | (start[1:] != start[:-1] + size[:-1]))
            at = np.flatnonzero(new)
            whole = np.add.reduceat(size, at) if len(at) else size
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[at])), pa.array(start[at]), pa.array(whole.astype(np.int32)),
                 pa.array(source_id[at]), pa.array(source_start[at])],
                names=["id", "start", "size", "source_id", "source_start"])

    return (found.groupBy("id").agg(F.collect_list(F.struct("start", "size", "source_id", "source_start")).alias("paths"))
            .mapInArrow(run, PATHS))


def source_words(whole: DataFrame, spans: DataFrame, k: int, text_col: str) -> DataFrame:
    """(source_id, source_start, size, words) of every place that a span names as its source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_text(batches, text_col):
            batch = batch.filter(batch.column("wanted").is_valid())
            found = [(i, place["source_start"], place["size"],
                      b" ".join(words[place["source_start"]:place["source_start"] + place["size"] + k - 1]))
                     for i, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "wanted")))
                     for words in [(text or "").encode().split()] for place in wanted]
            columns = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                names=["source_id", "source_start", "size", "words"])

    wanted = (spans.select("source_id", "source_start", "size").distinct().groupBy(F.col("source_id").alias("id"))
              .agg(F.collect_list(F.struct("source_start", "size")).alias("wanted")))
    # A left join reads the documents just as the last step does, so that they are shuffled once for both.
    return (whole.join(wanted, "id", "left").select("row", "id", "wanted")
            .mapInArrow(run, "source_id bigint, source_start int, size int, words binary"))


def with_text(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Slices of rows with the text inside ``row`` as a column of its own."""
    for batch in batches:
        at = batch.schema.field("row").type.get_field_index(text_col)
        yield from by_bytes([batch.append_column("text", batch.column("row").flatten()[at])], "text")


def remove_repeated_words(docs: DataFrame, *, k: int = EDGE_WORDS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Every document without the words in runs of ``k`` that also start in a document with a smaller id.

    Adds ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one space). Runs are
    judged on the input, and their words are compared with the source's; a run whose hash stands for
    different words may stay. A document with nothing to remove keeps all its words; a NULL or empty
    text has none. Rows with a NULL id are left out; rows with one id count as one document,
    none of which is the other's source. Ids are whole numbers. An empty table gives no rows.
    """
    added = {"n_words": T.LongType(), "n_removed": T.LongType(), "kept": T.StringType()}
    fields = [f for f in docs.schema.fields if f.name not in added]
    schema = T.StructType([*fields, *(T.StructField(name, kind) for name, kind in added.items())])
    docs = docs.where(F.col(id_col).isNotNull())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = new_work_dir(docs.sparkSession, "substring_dedup")
    spans = stored(glued(repeated_paths(rows, k)), f"{folder}/spans")
    whole = docs.select(F.struct(*(F.col(f"`{f.name}`") for f in fields)).alias("row"),
                        F.col(id_col).cast("long").alias("id"))
    copies = (spans.join(source_words(whole, spans, k, text_col), ["source_id", "source_start", "size"])
              .groupBy("id").agg(F.collect_list(F.struct("start", "words")).alias("copies")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_text(batches, text_col):
            results = [left_over((text or "").encode().split(), found, k)
                       for text, found in zip(*(batch.column(c).to_pylist() for c in ("text", "copies")))]
            counts, removed, kept = zip(*results)
            yield pa.RecordBatch.from_arrays(
                [*batch.column("row").flatten(), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    return whole.join(copies, "id", "left").select("row", "id", "copies").mapInArrow(run, schema)


def left_over(words: list[bytes], found: list[dict] | None, k: int) -> tuple[int, int, bytes]:
    """(number of words, number removed, the others joined by a space); ``found``: places and their sources' words."""
    if not found:
        return len(words), 0, b" ".join(words)
    gone = np.zeros(len(words), bool)
    for copy in found:
        at, source = copy["start"], copy["words"].split(b" ")
        own = words[at:at + len(source)]
        if own == source:
            gone[at:at + len(own)] = True
            continue
        for same, places in groupby(range(min(len(own), len(source))), lambda i: own[i] == source[i]):
            places = list(places)
            if same and len(places) >= k:
                gone[at + places[0]:at + places[-1] + 1] = True
    stay = np.flatnonzero(~gone).tolist()
    return len(words), len(words) - len(stay), b" ".join([words[i] for i in stay])


def documents_without_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words of every document, number removed as copied, and a digest of what is left."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed",
                                              F.sha2(F.col("kept"), 256).alias("kept_sha256"))
