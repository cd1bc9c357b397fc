"""SentencePiece ids of whole texts from a table of distinct marked words.

SentencePiece turns each space into a marker and puts one in front of the text. If no
piece of a model has a marker behind another character, no piece can reach from one
marked word into the next, and the ids of a text are those of its marked words in a row.
Each task therefore segments a marked word once, keeps its ids in a table, and builds
every text by looking its words up in their order. Decoding uses the same table.
Frequent words cost one lookup however often they occur, and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.batches import by_bytes
from riverbed.session import load_table

MARKER = "▁"
#: A marked word without its first marker; markers may also end a text.
MARKED_WORD = re.compile(" *[^ ]+| +")
#: Characters that a model which rewrites text would change.
PROBE = "ﬁ  Å　① "
#: Marked words that a task keeps before it starts a new table.
TABLE_WORDS = 500_000


def words_are_independent(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether the model keeps text as it is and no piece reaches beyond a marked word."""
    return (model.normalize(PROBE) == MARKER + PROBE.replace(" ", MARKER)
            and not any(re.search(f"[^{MARKER}]{MARKER}", model.id_to_piece(i))
                        for i in range(model.get_piece_size())))


class WordTable:
    """Ids (int32 bytes) and decoded text of each marked word, which is kept without its first marker."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model = model
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Segment the words that the table lacks; a full table is started anew."""
        new = words - self.ids.keys()
        if len(self.ids) + len(new) > TABLE_WORDS:
            self.ids, self.decoded, new = {}, {}, words
        new = list(new)
        marker = [self.model.piece_to_id(MARKER)]        # the library gives '' no ids
        ids = [found or marker for found in self.model.encode(new, num_threads=1)] if new else []
        self.ids.update((word, np.array(i, np.int32).tobytes()) for word, i in zip(new, ids))
        self.decoded.update((word, b" " + text.encode())
                            for word, text in zip(new, self.model.decode(ids, num_threads=1) if new else []))

    def code(self, words: list[str]) -> tuple[bytes, bytes]:
        """Ids and decoded text of a text, given as its marked words."""
        return (b"".join(map(self.ids.__getitem__, words)),
                b"".join(map(self.decoded.__getitem__, words))[1:])


def marked_words(text: str) -> list[str]:
    """Split a text before each run of markers; each word lacks its first marker, which encoding adds."""
    text = text.replace(MARKER, " ")
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    return [word[1:] for word in MARKED_WORD.findall(" " + text)] if text else []


def encode_and_decode(docs: DataFrame, model_file: str, *, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array<int>, closed by the end id) and ``decoded`` (the ids' text) to every row.

    The ids are those of the library's ``encode`` with ``add_eos``. A NULL text counts as
    empty: it has the end id alone and decodes to ''. Texts are encoded whole, however long.
    A model whose pieces do reach across markers, or that rewrites text, encodes whole texts.
    Input columns are kept; one that is already named ``token_ids`` or ``decoded`` is replaced.
    """
    session = docs.sparkSession
    proto = bytes(session.read.format("binaryFile").load(model_file).head()["content"]) \
        if "://" in model_file else Path(model_file).read_bytes()
    sent = session.sparkContext.broadcast(proto)      # a vocabulary file: its size is fixed
    kept = [f for f in docs.schema.fields if f.name not in ("token_ids", "decoded")]
    schema = T.StructType([*kept, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        table = WordTable(model) if words_are_independent(model) else None
        end = np.array([model.eos_id()], np.int32).tobytes()

        def code(texts: list[str]) -> list[tuple[bytes, bytes]]:
            if table is None:
                ids = model.encode(texts, num_threads=1)
                return [(np.array(i, np.int32).tobytes(), model.decode(i).encode()) for i in ids]
            words = [marked_words(text) for text in texts]
            table.learn(set().union(*words))
            return [table.code(w) for w in words]

        for batch in by_bytes(batches, text_col):
            coded = [(ids + end, text) for ids, text in
                     code([text or "" for text in batch.column(text_col).to_pylist()])]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids, _ in coded)], dtype=np.int32)
            flat = np.frombuffer(b"".join([ids for ids, _ in coded]), np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                 pa.array([text for _, text in coded], pa.binary()).cast(pa.string())],
                names=schema.names)

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(encode, schema)


def default_model_file() -> str:
    """The 32k BPE model with byte fallback in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of the ids and of the decoded text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, model_file or default_model_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
