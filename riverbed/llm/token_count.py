"""Token counts of whole texts by compiled transducers, without tokenizing.

A byte-level BPE tokenizer is compiled into two deterministic transducers. The first cuts a text
into pieces (words with the space before them, numbers, signs, white space). It has a dozen states,
so what a stretch of characters does to all of them at once is one of a few hundred state maps.
Chunks of text are mapped side by side, and a parallel prefix scan over the chunks' maps gives
the state in which each of them starts. The second reads a piece byte by byte, and its
transitions carry the number of tokens that a byte adds. Its states are compiled when first met.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from riverbed.llm.batches import by_bytes
from riverbed.session import load_table

#: Kinds of characters. The letters that can follow an apostrophe in a contraction ('s, 're, 'll) have their own.
LETTER, DIGIT, SPACE, BLANK, SIGN, APOSTROPHE, ENDS, R_OR_V, E, L, STOP = range(11)
CONTRACTED = {"'": APOSTROPHE, "s": ENDS, "t": ENDS, "m": ENDS, "d": ENDS, "r": R_OR_V, "v": R_OR_V, "e": E, "l": L, " ": SPACE}
LETTERS = (LETTER, ENDS, R_OR_V, E, L)
#: What the character before was part of; the ``ONE_`` states follow the first character of white space.
(FRESH, WORD, NUMBER, SIGNS, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK,
 QUOTE, QUOTE_R, QUOTE_L, CONTRACTION) = range(12)
#: Marks on transitions: a piece starts with this character, or with the one before it.
HERE, BEFORE = 1, 2
UNKNOWN = 255
#: Characters in a chunk.
CHUNK = 128
#: Pieces, and states of their transducer, that a worker keeps. Beyond that, it keeps the pieces of its latest texts.
MOST_PIECES, MOST_STATES = 500_000, 200_000
#: Pieces of more characters are not kept.
LONG_PIECE = 40


def start_piece(kind: int) -> int:
    """The state after the first character of a piece."""
    if kind in LETTERS:
        return WORD
    return {DIGIT: NUMBER, SPACE: ONE_SPACE, BLANK: ONE_BLANK, SIGN: SIGNS, APOSTROPHE: QUOTE, STOP: FRESH}[kind]


def split_step(state: int, kind: int) -> tuple[int, int]:
    """(next state, marks) of the transducer that cuts texts into pieces.

    The last of several blanks starts a piece if a word follows, and a single space belongs to what follows.
    """
    if state == WORD and kind in LETTERS or state == NUMBER and kind == DIGIT:
        return state, 0
    if state in (SIGNS, QUOTE) and kind in (SIGN, APOSTROPHE):
        return SIGNS, 0
    if state == QUOTE and kind in (ENDS, R_OR_V, L):
        return {ENDS: CONTRACTION, R_OR_V: QUOTE_R, L: QUOTE_L}[kind], 0
    if (state, kind) in ((QUOTE_R, E), (QUOTE_L, L)):
        return CONTRACTION, 0
    if state in (QUOTE_R, QUOTE_L):                  # no contraction: the letter started a word
        after, marks = split_step(WORD, kind)
        return after, marks | BEFORE
    if state in (ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK):
        if kind in (SPACE, BLANK):
            return MORE_SPACE if kind == SPACE else MORE_BLANK, 0
        if kind != STOP:
            marks = BEFORE if state in (MORE_SPACE, MORE_BLANK) else 0
            if state in (ONE_BLANK, MORE_BLANK):
                return start_piece(kind), marks | HERE
            return SIGNS if kind == APOSTROPHE else start_piece(kind), marks
    return start_piece(kind), HERE


class Splitter:
    """The first transducer, with its state maps and their products as tables."""

    def __init__(self) -> None:
        steps = np.array([[split_step(state, kind) for kind in range(STOP + 1)] for state in range(CONTRACTION + 1)])
        self.marks = steps[:, :, 1].astype(np.uint8)
        single = [tuple(steps[:, kind, 0].tolist()) for kind in range(STOP + 1)]
        maps = [tuple(range(CONTRACTION + 1))]
        number = {maps[0]: 0}
        for own in maps:                             # grows until no product is new
            for step in single:
                both = tuple(step[state] for state in own)
                if both not in number:
                    number[both] = len(maps)
                    maps.append(both)
        self.maps = np.array(maps, np.uint8)
        self.product = np.array([[number[tuple(second[state] for state in first)] for second in maps]
                                 for first in maps], np.uint16)
        self.after = self.product[:, [number[step] for step in single]].copy()
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.kinds[[ord(c) for c in CONTRACTED]] = list(CONTRACTED.values())

    def learn(self, codes: np.ndarray) -> None:
        """Ask the library what kinds of characters these are, so that both agree on every alphabet."""
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(codes).tolist():
            self.kinds[code] = next((kind for lead, kind in (("a", LETTER), ("1", DIGIT), ("!", SIGN))
                                     if len(split(lead + chr(code))) == 1), BLANK)

    def starts(self, text: str, stops: np.ndarray) -> np.ndarray:
        """Positions at which pieces start; the characters at ``stops`` separate texts and are pieces of their own."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        if (kinds == UNKNOWN).any():
            self.learn(codes[kinds == UNKNOWN])
            kinds = self.kinds[codes]
        kinds[stops] = STOP
        chunks = -(-len(kinds) // CHUNK)
        side_by_side = np.full(chunks * CHUNK, STOP, np.uint8)
        side_by_side[:len(kinds)] = kinds
        side_by_side = np.ascontiguousarray(side_by_side.reshape(chunks, CHUNK).T)
        so_far = np.empty((CHUNK, chunks), np.uint16)
        own = np.zeros(chunks, np.uint16)
        for at, kind in enumerate(side_by_side):
            so_far[at] = own
            own = self.after[own, kind]
        reach = 1
        while reach < chunks:                        # prefix scan: after each round, products of twice as many chunks
            own = np.concatenate([own[:reach], self.product[own[:-reach], own[reach:]]])
            reach *= 2
        entry = np.concatenate([[FRESH], self.maps[own[:-1], FRESH]])
        marks = self.marks[self.maps[so_far, entry[None, :]], side_by_side].T.ravel()[:len(kinds)]
        first = (marks & HERE).astype(bool)
        first[:-1] |= (marks[1:] & BEFORE).astype(bool)
        return np.flatnonzero(first)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one above 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class PieceTransducer:
    """Counts the tokens of a piece while reading its bytes.

    The best split of a prefix is a best split of a shorter one and a last token, which fits if no merge
    reaches across the two. A state holds what later bytes can depend on: each position from which
    a token may still be under way, as (node in the tree of tokens, token that ends there, tokens up
    to there less those up to here).
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_letters()
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(merges)}
        self.made = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in merges}
        self.fits: dict[tuple[int, int], bool] = {}
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        nodes = 1
        for text, token in vocabulary.items():
            if token in self.made and not self.stays_apart(*self.made[token], self.rank[self.made[token]]):
                continue                             # merges never arrive at this token
            node = 0
            for letter in text:
                step = node << 8 | letters[letter]
                if step not in self.children:
                    self.children[step] = nodes
                    nodes += 1
                node = self.children[step]
            self.token_at[node] = token
        self.inner = {step >> 8 for step in self.children}
        self.forget()

    def forget(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.number, self.steps = [start], {start: 0}, {}

    def edge(self, token: int, side: int, limit: int) -> list[tuple[int, int]]:
        """The tokens at one end while a token is merged: (token, rank of the merge that takes it up)."""
        found = [(token, limit)]
        while token in self.made:
            limit, token = self.rank[self.made[token]], self.made[token][side]
            found.append((token, limit))
        return found

    def stays_apart(self, left: int, right: int, limit: int | None = None) -> bool:
        """Whether no merge (of a rank below ``limit``) joins the end of one token to the start of the next."""
        limit = len(self.rank) if limit is None else limit
        starts = self.edge(right, 0, limit)
        for a, a_until in self.edge(left, 1, limit):
            for b, b_until in starts:
                rank = self.rank.get((a, b), limit)
                if rank < limit and rank < a_until and rank <= b_until:     # of equal pairs, the left one merges first
                    return False
        return True

    def compile_step(self, state: int, byte: int) -> tuple[int, int]:
        """(next state, tokens added) for a transition that is met for the first time."""
        under_way, last, added = [], -1, 0
        for node, before, ahead in self.states[state]:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:                   # else no longer token can come of it
                under_way.append((node, before, ahead))
            token = self.token_at.get(node)
            if token is not None and last < 0:
                pair = before, token
                if pair not in self.fits:
                    self.fits[pair] = before < 0 or self.stays_apart(before, token)
                if self.fits[pair]:
                    last, added = token, ahead + 1
        after = (*((node, before, ahead - added) for node, before, ahead in under_way), (0, last, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        self.steps[state << 8 | byte] = found = self.number[after], added
        return found

    def count(self, piece: str) -> int:
        state = total = 0
        steps = self.steps
        for byte in piece.encode():
            state, added = steps.get(state << 8 | byte) or self.compile_step(state, byte)
            total += added
        return total


class TokenCounter:
    """Both transducers, and the counts of pieces met before."""

    def __init__(self, tokenizer: dict):
        model, split = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
        added = tokenizer["added_tokens"]
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True)
                or split["add_prefix_space"] or tokenizer["normalizer"] or model.get("ignore_merges") or model.get("dropout")
                or any(token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"] for token in added)):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.pieces = PieceTransducer(model["vocab"], merges)
        self.splitter = Splitter()
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; strings of special tokens count as one."""
        parts, owners, total = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self.special.split(text) if self.special else [text]
            total[i] = len(own) - 1
            parts += own
            owners += [i] * len(own)
        if not parts:
            return total
        joined = "\n".join([*parts, ""])
        stops = np.cumsum([len(part) + 1 for part in parts]) - 1
        starts = self.splitter.starts(joined, stops)
        at = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)])]
        new = set(pieces) - self.known.keys()
        if len(self.known) + len(new) > MOST_PIECES:             # common words are in every batch, so they stay
            self.known = {piece: self.known[piece] for piece in set(pieces) - new}
        for piece in sorted(new):                    # neighbours share their first states
            if len(self.pieces.states) > MOST_STATES:
                self.pieces.forget()
            self.known[piece] = self.pieces.count(piece)
        counts = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        for piece in new:
            if len(piece) > LONG_PIECE:
                del self.known[piece]
        ends = np.searchsorted(starts, stops)
        counts[ends] = 0
        sums = np.diff(np.cumsum(counts)[ends], prepend=0)
        np.add.at(total, owners, sums)
        return total


def once_per_worker(spark: SparkSession, counter: TokenCounter) -> Callable[[], TokenCounter]:
    """Send the counter to the executors, where each worker unpacks it once and adds to it from task to task."""
    sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(counter)})      # the size of the vocabulary

    def unpacked() -> TokenCounter:
        box = sent.value
        if "counter" not in box:
            box["counter"] = pickle.loads(box["packed"])
        return box["counter"]
    return unpacked


def count_tokens(docs: DataFrame, tokenizer_file: str, *, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row: what the tokenizers library's ``encode`` gives for the whole text.

    No begin, end or other special tokens are added; the strings of special tokens inside a text count
    as one token each, as by the library's default. A NULL text counts as empty and has none.
    Input columns are kept, but for one that is already named ``n_tokens``, which is replaced.
    A tokenizer that is not plain byte-level BPE raises ValueError.
    """
    session = docs.sparkSession
    source = bytes(session.read.format("binaryFile").load(tokenizer_file).head()["content"]) \
        if "://" in tokenizer_file else Path(tokenizer_file).read_bytes()
    sent = once_per_worker(session, TokenCounter(json.loads(source)))
    kept = [field for field in docs.schema.fields if field.name != "n_tokens"]
    schema = T.StructType([*kept, T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = sent()
        for batch in by_bytes(batches, text_col):
            counts = counter.count([text or "" for text in batch.column(text_col).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in kept), pa.array(counts)],
                                             names=schema.names)

    return docs.select(*(F.col(f"`{field.name}`") for field in kept)).mapInArrow(run, schema)


def default_tokenizer_file() -> str:
    """The byte-level BPE tokenizer of 50k tokens in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit`` holds."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, tokenizer_file or default_tokenizer_file()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
