"""Remove passages of several lines that occur elsewhere in the corpus.

Each line and the next one form a chunk, so chunks overlap, and a passage of any length is
made up of the same chunks wherever it stands. Chunk hashes are counted over the corpus; the
texts behind a repeated hash are then compared byte by byte, and only chunks with the same
bytes count as copies. Together the copied chunks cover a shared passage from its first line
to its last. The copy in the document with the smallest id stays, all others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.batches import by_bytes
from riverbed.operators.components import stored
from riverbed.session import load_table, new_work_dir


def chunks(text: str) -> list[list[str]]:
    """Every line that is not blank with the next such line, and the blank ones between them."""
    lines = text.split("\n")
    full = [at for at, line in enumerate(lines) if line.strip()]
    return [lines[at:after + 1] for at, after in zip(full, full[1:])]


def chunk_hash(lines: list[str]) -> int:
    """Signed hash of a chunk's bytes."""
    return xxhash.xxh64_intdigest("\n".join(lines)) - (1 << 63)


def chunk_places(docs: DataFrame) -> DataFrame:
    """(id, hash) of every chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = [[chunk_hash(chunk) for chunk in chunks(text)] for text in batch.column("text").to_pylist()]
            hashes = pa.array(found, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(hashes.value_parent_indices()), hashes.flatten()],
                                             names=["id", "hash"])

    return docs.mapInArrow(run, T.StructType([T.StructField("id", docs.schema["id"].dataType),
                                              T.StructField("hash", T.LongType())]))


def repeated_texts(docs: DataFrame) -> DataFrame:
    """(hash, chunk) of the chunks whose hashes are in the document's ``copies``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = {(value, "\n".join(chunk))
                     for text, copies in zip(*(batch.column(c).to_pylist() for c in ("text", "copies")))
                     for wanted in [{c["hash"] for c in copies}]
                     for chunk in chunks(text) if (value := chunk_hash(chunk)) in wanted}
            hashes, texts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(texts, pa.string())],
                                             names=["hash", "chunk"])

    return docs.mapInArrow(run, "hash bigint, chunk string")


def by_document(repeats: DataFrame) -> DataFrame:
    """(id, copies) from (id, hash, first)."""
    return repeats.groupBy("id").agg(F.collect_list(F.struct("hash", "first")).alias("copies"))


def remove_repeated_chunks(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages of lines that an earlier document, or an earlier place in it, has.

    Adds ``n_lines`` and ``n_removed`` (lines). A passage has two lines or more, not counting
    blank ones. Passages are judged on the input; the first copy of every line stays. No row is
    dropped: a document of which nothing is left has an empty text. Single lines stay, as do
    blank lines around a passage and chunks whose hash is shared by different texts. NULL texts
    stay NULL, with no lines. Rows with one id count as one document. Other columns are kept,
    but for those with the two added names.
    """
    folder = new_work_dir(docs.sparkSession, "line_dedup")
    kept = [f for f in docs.schema.fields if f.name not in ("n_lines", "n_removed")]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    places = stored(chunk_places(rows), f"{folder}/places")
    repeated = (places.groupBy("hash").agg(F.count("*").alias("places"), F.min("id").alias("first_id"))
                .where("places > 1").select("hash", "first_id"))
    repeats = stored(places.distinct().join(repeated, "hash")
                     .select("id", "hash", (F.col("id") == F.col("first_id")).alias("first")), f"{folder}/repeats")
    # Only different texts with one 64-bit hash are left here, so this table is tiny.
    clashes = (repeated_texts(rows.join(by_document(repeats), "id").select("text", "copies")).distinct()
               .groupBy("hash").count().where("count > 1").select("hash"))
    copies = by_document(repeats.join(F.broadcast(clashes), "hash", "left_anti"))
    schema = T.StructType([*kept, T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())])
    at = [f.name for f in kept].index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            results = [without(text, {c["hash"]: c["first"] for c in found or ()})
                       for text, found in zip(*(batch.column(c).to_pylist() for c in ("text", "copies")))]
            texts, lines, removed = zip(*results)
            columns = batch.column("row").flatten()
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(removed, pa.int64())],
                                             names=schema.names)

    whole = docs.select(F.struct(*(F.col(f"`{f.name}`") for f in kept)).alias("row"),
                        F.col(id_col).alias("id"))
    return (whole.join(copies, "id", "left")
            .select("row", F.col(f"row.`{text_col}`").alias("text"), "copies").mapInArrow(run, schema))


def without(text: str | None, copies: dict[int, bool]) -> tuple[str | None, int, int]:
    """(text left, lines, lines removed); ``copies``: whether this document holds the copy that stays."""
    if text is None:
        return None, 0, 0
    if not copies:
        return text, text.count("\n") + 1, 0
    lines, first = text.split("\n"), {}
    gone = [False] * len(lines)
    at = next((i for i, line in enumerate(lines) if line.strip()), 0)
    for chunk in chunks(text):
        value, end = chunk_hash(chunk), at + len(chunk)
        if copies.get(value) and value not in first:
            first[value] = end
        elif value in copies and at >= first.get(value, 0):       # a copy that overlaps the first one stays
            gone[at:end] = [True] * len(chunk)
        at = end - 1                                              # the next chunk starts with this one's last line
    return "\n".join([line for line, out in zip(lines, gone) if not out]), len(lines), sum(gone)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of several lines that an earlier document has."""
    return remove_repeated_chunks(load_table(spark, data_dir, "documents").select("doc_id", "text"))
