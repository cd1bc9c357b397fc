"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

A fingerprint is cut into segments, and a table for each segment lists the fingerprints by
their value there. Two fingerprints that differ in few bits differ in still fewer within some
segment. So each one looks up a small Hamming ball around each of its segments' values, and the
complete distance is checked for what it finds.
Fingerprints are made distinct first. Where very many still share a segment, as those of a large family
of near copies do, they are not compared with each other. They meet instead in balls around
whole fingerprints, and each is linked to one centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.batches import by_bytes
from riverbed.operators.components import connected_components, stored
from riverbed.session import load_table, new_work_dir

HASH_SEED, BITS = 42, 64
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
#: Fingerprints with one value in a segment up to which they are compared with each other.
CROWD = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    ASCII letters are lower-cased and words are split at ASCII white space. A bit is set
    if it is set in over half of the shingles' XXH64 values, repeats included. Fewer words
    than a shingle make one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()       # bytes: ASCII letters and white space only
    if not words:
        return 0
    line = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist())]
    for at in range(0, len(hashes), COUNTED):
        rows = np.frombuffer(b"".join(hashes[at:at + COUNTED]), np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, code) of every row, where ``code`` is the fingerprint as a signed number."""
    schema = T.StructType([docs.schema[id_col], T.StructField("code", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text_col):
            codes = [fingerprint(text, shingle_words) for text in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(codes, pa.int64())],
                                             names=[id_col, "code"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def segment_bounds(codes: int, max_bits: int) -> list[int]:
    """Where to cut fingerprints: the number of segments with the fewest look-ups and expected matches."""
    def work(number: int) -> float:
        width, radius = BITS // number, max_bits // number
        return number * sum(comb(width, flips) for flips in range(radius + 1)) * (1 + codes / 2 ** width)

    number = min(range(1, max_bits + 2), key=work)
    return [BITS * i // number for i in range(number + 1)]


def ball(low: int, high: int, radius: int) -> Column:
    """An array of all masks that flip up to ``radius`` of the bits from ``low`` to below ``high``."""
    masks = [sum(1 << bit for bit in bits) for flips in range(radius + 1) for bits in combinations(range(low, high), flips)]
    return F.array(*(F.lit(mask - (1 << BITS) if mask >> BITS - 1 else mask) for mask in masks)).cast("array<bigint>")


def linked_codes(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (code, near) between distinct codes within ``max_bits`` of each other, enough to connect all such."""
    bounds = segment_bounds(codes.count(), max_bits)
    radius = max_bits // (len(bounds) - 1)
    parts = list(zip(bounds, bounds[1:]))

    def value(low: int, high: int) -> Column:
        mask = (1 << high) - (1 << low)
        return F.col("code").bitwiseAND(F.lit(mask - (1 << BITS) if high == BITS else mask).cast("bigint"))

    table = codes.select("code", F.explode(F.array(*(
        F.struct(F.lit(i).alias("part"), value(*part).alias("value")) for i, part in enumerate(parts)))).alias("at")).select(
            "code", "at.part", "at.value")
    masks = F.element_at(F.array(*(ball(*part, radius) for part in parts)), F.col("part") + 1)
    lookups = table.select("code", "part", F.explode(masks).alias("mask"), "value").select(
        F.col("code").alias("near"), "part", F.col("value").bitwiseXOR(F.col("mask")).alias("value")) if radius \
        else table.withColumnRenamed("code", "near")
    crowds = table.groupBy("part", "value").count().where(F.col("count") > CROWD).drop("count")
    matches = (table.join(crowds, ["part", "value"], "left_anti").join(lookups, ["part", "value"])
               .where(F.col("near") < F.col("code")) if max_bits else codes.select("code", F.col("code").alias("near")).limit(0))
    close = matches.where(F.bit_count(F.col("code").bitwiseXOR(F.col("near"))) <= max_bits).select("code", "near")
    crowded = lookups.join(crowds, ["part", "value"], "left_semi").select(F.col("near").alias("code")).distinct()
    return close.union(links_to_centres(crowded, max_bits)).distinct() if max_bits else close


def links_to_centres(codes: DataFrame, max_bits: int) -> DataFrame:
    """The same links without comparing codes in pairs, for codes that are too many for that.

    Two codes within ``max_bits`` have a point between them that is at most half of these bits away from
    one and at most half, rounded up, from the other. Every code goes to all points as near as that, and
    is linked there to the smallest code of the nearer kind.
    """
    met = (codes.select("code", F.explode(ball(0, BITS, (max_bits + 1) // 2)).alias("mask"))
           .select("code", F.bit_count("mask").alias("far"), F.col("code").bitwiseXOR(F.col("mask")).alias("met")))
    centre = F.min(F.when(F.col("far") <= max_bits // 2, F.col("code"))).over(Window.partitionBy("met"))
    return met.select("code", centre.alias("near")).where("code <> near")


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, the document's own included.
    NULL, empty and blank texts have fingerprint zero and are linked like any other.
    Ids must be distinct; other columns are not read. An empty table gives no rows.
    """
    folder = new_work_dir(docs.sparkSession, "simhash")
    coded = stored(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words),
                   f"{folder}/codes")
    first = coded.groupBy("code").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(linked_codes(first.select("code"), max_bits), "code", "near")
    of_code = first.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    smallest = of_code.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = of_code.join(smallest, "component").select("code", "component_id")
    return coded.join(named, "code").select(
        id_col, F.lower(F.lpad(F.hex("code"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: three-word shingles, up to two differing bits."""
    return near_duplicate_groups(load_table(spark, data_dir, "documents"))
