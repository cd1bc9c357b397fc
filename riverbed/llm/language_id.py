"""Language identification with averaged subword embeddings and a linear softmax.

A text is lower-cased, everything but letters becomes a word boundary, and all runs of
one to four characters are hashed to buckets. Each bucket has an embedding; the mean over
a whole text goes through a linear softmax. Embeddings and softmax are trained together
by stochastic gradient descent on a bounded sample of labelled rows. A temperature fitted
on rows kept apart turns the softmax into calibrated probabilities. Some language is always the
likeliest, though, even for a text in none of those learnt. So the mean log frequency of a text's runs
in the sample also counts: texts are rejected that are less probable or less familiar than all but a
few of the rows kept apart.

The model is linear in the mean, so for prediction embeddings and softmax are multiplied
once into a small table of bucket scores, and a text costs a few lookups per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.batches import by_bytes, shared
from riverbed.session import load_table

UNDETERMINED = "und"
ORDERS, BUCKETS, DIMENSION = 4, 1 << 16, 16
#: Labelled rows per language that the model is fitted on, about; the fit needs no more.
SAMPLE_PER_LANGUAGE = 500
#: Draws among which a row's hash picks one.
DRAWS = 1 << 20
#: Words of the short excerpt that each training text also gives, for the sake of short texts.
EXCERPT_WORDS = 6
#: Share of rightly labelled validation texts that each threshold may reject.
LOST_SHARE = 0.001


#: For every code point, whether it is a letter.
LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def subwords(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all texts by order of the character run, and each text's first position (with the end).

    Position i of order n is the run of n characters from i on; each text ends in
    boundaries, so that no run reaches into the next one.
    """
    parts = [(" " + text.lower() + " " * ORDERS).encode("utf-32-le", "replace") for text in texts]
    chars = np.frombuffer(b"".join(parts), np.uint32)
    starts = np.cumsum([0, *(len(part) // 4 for part in parts)])
    letter = LETTERS[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]                       # one boundary after each word
    keep[starts[:-1]] = True
    kept_before = np.concatenate(([0], np.cumsum(keep)))
    chars = np.where(letter, chars, np.uint32(32))[keep]
    runs, mixed = [], chars
    for order in range(1, ORDERS + 1):
        if order > 1:
            mixed = mixed[:-1] * np.uint32(0x01000193) ^ chars[order - 1:]
        bucket = (mixed + np.uint32(order)) * np.uint32(0x9E3779B1) >> np.uint32(16)
        runs.append(np.concatenate((bucket, np.zeros(len(chars) - len(bucket), np.uint32))))
    return runs, kept_before[starts]


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` has a row for each language, and one for familiarity, and a column for each bucket."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    least_familiar: float = -np.inf

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages, a row for each text, and its familiarity; NaN where it has no letter."""
        runs, starts = subwords(texts)
        sums = np.zeros((len(texts), len(self.scores)))
        for language, of_bucket in enumerate(self.scores):
            each = of_bucket[runs[0]]
            for run in runs[1:]:
                each += of_bucket[run]
            sums[:, language] = np.add.reduceat(each, starts[:-1], dtype=np.float64)
        sizes = np.diff(starts)[:, None]
        means = sums / (sizes * ORDERS)
        means[sizes[:, 0] <= 1] = np.nan          # the leading boundary alone
        return softmax((means[:, :-1] + self.bias) / self.temperature), means[:, -1]


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def excerpt(text: str) -> str:
    """A few words from the middle of a text."""
    words = text.split()
    at = max(0, len(words) // 2 - EXCERPT_WORDS // 2)
    return " ".join(words[at:at + EXCERPT_WORDS])


def labelled_subwords(docs: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """(lang, buckets, counts) of about ``per_language`` rows of each language, drawn by a hash of the id.

    Each row gives its whole text and an excerpt. A row is bounded by the number of buckets.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = labelled.groupBy(lang_col).count().collect()               # a row for each language
    drawn = F.pmod(F.xxhash64(id_col), F.lit(DRAWS))
    chosen = F.lit(False)
    for language, size in sizes:
        chosen |= (F.col(lang_col) == language) & (drawn * F.lit(size) < F.lit(per_language * DRAWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            texts, langs = texts + [excerpt(t) for t in texts], batch.column(lang_col).to_pylist() * 2
            runs, starts = subwords(texts)
            found = [np.unique(np.concatenate([run[a:b] for run in runs]), return_counts=True)
                     for a, b in zip(starts[:-1], starts[1:])]
            keep = np.flatnonzero(np.diff(starts) > 1).tolist()
            yield pa.RecordBatch.from_pydict(
                {"lang": [langs[i] for i in keep], "buckets": [found[i][0].astype(np.int32) for i in keep],
                 "counts": [found[i][1].astype(np.int32) for i in keep]},
                schema=pa.schema({"lang": pa.string(), "buckets": pa.list_(pa.int32()),
                                  "counts": pa.list_(pa.int32())}))

    return labelled.where(chosen).select(text_col, lang_col).mapInArrow(
        run, "lang string, buckets array<int>, counts array<int>")


def fit(docs: DataFrame, *, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 4, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on labelled rows: about ``per_language`` of each language; a fifth of them calibrates.

    Rows with NULL text or language, or without letters, teach nothing. Raises ValueError
    if no row is left.
    """
    rows = labelled_subwords(docs, per_language, id_col, text_col, lang_col).toArrow()
    if not rows.num_rows:
        raise ValueError("no labelled text with letters to learn from")
    languages = tuple(sorted(rows["lang"].unique().to_pylist()))
    labels = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    buckets_of, counts = (rows[name].combine_chunks() for name in ("buckets", "counts"))
    edges = buckets_of.offsets.to_numpy()[1:-1]
    examples = [(b, c.astype(np.float32) / c.sum()) for b, c in zip(
        *(np.split(x.flatten().to_numpy(), edges) for x in (buckets_of, counts)))]
    # In an order of their own, for the same model however the rows arrive.
    own = np.lexsort(([int(b.sum()) for b, _ in examples], [len(b) for b, _ in examples], labels))
    examples, labels = [examples[i] for i in own], labels[own]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(examples))
    apart, taught = order[: len(order) // 5], order[len(order) // 5:]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    weights, bias = np.zeros((DIMENSION, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, step = epochs * len(taught), 0
    for _ in range(epochs):
        for i in rng.permutation(taught):
            rate = 1.0 * (1 - step / steps)
            step += 1
            buckets, share = examples[i]
            mean = share @ embeddings[buckets]
            error = softmax(mean @ weights + bias)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
            embeddings[buckets] -= (20 * rate) * np.outer(share, back)
    scores = np.vstack([(embeddings @ weights).T, familiarity([examples[i] for i in taught], labels[taught])])
    model = LanguageModel(languages, scores.astype(np.float32), bias)
    held = apart if len(apart) else taught
    means = np.array([scores[:, b] @ s for b, s in (examples[i] for i in held)])
    return calibrated(model, means[:, :-1] + bias, means[:, -1], labels[held])


def familiarity(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """For each bucket, the log of its greatest share in the texts of one language."""
    shares = np.zeros((labels.max() + 1, BUCKETS))
    for (buckets, share), label in zip(examples, labels):
        shares[label, buckets] += share
    shares /= np.maximum(1, np.bincount(labels))[:, None]
    return np.log(shares.max(axis=0) + 0.01 / BUCKETS)


def calibrated(model: LanguageModel, logits: np.ndarray, familiar: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Choose the temperature of least log loss, and thresholds that lose ``LOST_SHARE`` of right answers each."""
    picks = np.arange(len(labels))
    loss = {t: -np.log(softmax(logits / t)[picks, labels] + 1e-12).mean() for t in np.geomspace(0.25, 20, 60)}
    temperature = float(min(loss, key=loss.get))
    chances = softmax(logits / temperature)
    right = chances.argmax(axis=1) == labels
    if not right.any():
        return replace(model, temperature=temperature)
    return replace(model, temperature=temperature, threshold=float(np.quantile(chances.max(axis=1)[right], LOST_SHARE)),
                   least_familiar=float(np.quantile(familiar[right], LOST_SHARE)))


def identify(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (calibrated probability) and ``accepted`` to every row.

    Only the text is read, whole. NULL texts and texts without a letter get ``und``, score 0,
    and are not accepted. Columns that already have these names are replaced.
    """
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "accepted": T.BooleanType()}
    kept = [f for f in docs.schema.fields if f.name not in added]
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in added.items())])
    sent = shared(docs.sparkSession, model)      # buckets x languages numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent()
        for batch in by_bytes(batches, text_col, 1_000_000):
            chances, familiar = own.judge([text or "" for text in batch.column(text_col).to_pylist()])
            known = ~np.isnan(chances[:, 0])
            best = np.where(known, np.nan_to_num(chances).argmax(axis=1), len(own.languages))
            score = np.where(known, np.nan_to_num(chances).max(axis=1), 0.0)
            names = np.array([*own.languages, UNDETERMINED], object)[best]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(names, pa.string()), pa.array(score),
                 pa.array(known & (score >= own.threshold) & (familiar >= own.least_familiar))], names=schema.names)

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that the model must not learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model learnt from three quarters of them."""
    docs = load_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
