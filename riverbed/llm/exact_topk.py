"""Exact nearest vectors by distributed histogram selection.

All candidates are scored against a block of queries. A first histogram of the scores,
summed over the cluster, shows in which bin each query's k-th best score lies; the next
histograms divide that bin further until it is a single value. Only then are rows kept:
those above the value, and of those at the value the smallest ids. The rows of a histogram
and of the result follow the number of queries, not of candidates, so a vector with very
many copies costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.batches import shared
from riverbed.session import load_table, new_work_dir

#: Bytes of queries that are sent to the executors at once; more queries take further passes over the candidates.
QUERY_BYTES = 16_000_000
#: Queries and candidates that a task scores at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 2048
#: Width of the bins in each round.
WIDTHS = (1 << 12, 1 << 6, 1)
#: Integers up to here are exact as doubles.
EXACT = 1 << 53

RESULT = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("rank", T.IntegerType()),
                       T.StructField("vec_id", T.LongType()), T.StructField("score", T.LongType())])


def steps_of(vectors: pa.Array, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of floor(steps * x)) for each length among a column of vectors.

    Rows that are NULL or hold a NULL or non-finite component are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row_of = np.repeat(np.arange(len(lengths)), np.maximum(lengths, 0))
    sound = lengths >= 0
    sound[row_of[~np.isfinite(flat)]] = False
    for length in np.unique(lengths[sound]):
        rows = np.flatnonzero(sound & (lengths == length))
        yield rows, np.floor(steps * flat[np.isin(row_of, rows)].reshape(len(rows), length))


class QueryBlock:
    """Queries of one length, with the interval that holds each one's k-th best score."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.low = np.full(len(ids), -np.inf)
        self.high = np.full(len(ids), np.inf)

    def scores(self, ids: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Inner products, a row for each query; minus infinity where the candidate is the query's own row."""
        most = np.abs(self.matrix).sum(axis=1).max(initial=0) * np.abs(matrix).max(initial=0)
        if most < EXACT:
            out = self.matrix @ matrix.T
        else:
            out = (self.matrix.astype(np.int64) @ matrix.astype(np.int64).T).astype(np.float64)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        own = np.flatnonzero(self.ids[at] == ids)
        out[at[own], own] = -np.inf
        return out


def scored(vectors: DataFrame, blocks: list[QueryBlock], steps: int, schema: str,
           keep: Callable[[QueryBlock, np.ndarray, np.ndarray], dict]) -> DataFrame:
    """Score every vector against the queries and return what ``keep`` makes of each matrix of scores."""
    sent = shared(vectors.sparkSession, blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_blocks = sent()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, matrix in steps_of(batch.column(1), steps):
                for block in own_blocks:
                    if block.matrix.shape[1] == matrix.shape[1]:
                        for at in range(0, len(rows), CANDIDATE_BLOCK):
                            own = ids[rows[at:at + CANDIDATE_BLOCK]]
                            yield pa.RecordBatch.from_pydict(
                                keep(block, own, block.scores(own, matrix[at:at + CANDIDATE_BLOCK])))

    return vectors.mapInArrow(run, schema)


def histogram(k: int, width: int) -> Callable[[QueryBlock, np.ndarray, np.ndarray], dict]:
    """Count scores inside each query's interval by bins of ``width``.

    Bins below the k-th best score of these candidates cannot hold the k-th best of all.
    """
    def keep(block: QueryBlock, ids: np.ndarray, scores: np.ndarray) -> dict:
        inside = np.where(scores < block.high[:, None], scores, -np.inf)
        least = block.low
        if scores.shape[1] > k:
            local = np.partition(inside, -k, axis=1)[:, -k]
            least = np.maximum(least, np.where(np.isfinite(local), np.floor(local / width) * width, -np.inf))
        query, candidate = np.nonzero((inside >= least[:, None]) & np.isfinite(inside))
        bins = np.floor(inside[query, candidate] / width).astype(np.int64)
        order = np.lexsort((bins, query))
        query, bins = query[order], bins[order]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(query) != 0) | (np.diff(bins) != 0)))[: len(bins)])
        return {"query_id": block.ids[query[first]], "bin": bins[first],
                "n": np.diff(np.append(first, len(bins)))}
    return keep


def best_rows(k: int) -> Callable[[QueryBlock, np.ndarray, np.ndarray], dict]:
    """Rows above each query's k-th best score, and at most k at it: those of the smallest ids."""
    def keep(block: QueryBlock, ids: np.ndarray, scores: np.ndarray) -> dict:
        order = np.argsort(ids, kind="stable")
        ids, scores = ids[order], scores[:, order]
        level = scores == block.low[:, None]
        level &= np.cumsum(level, axis=1) <= k
        query, candidate = np.nonzero(((scores > block.low[:, None]) | level) & np.isfinite(scores))
        return {"query_id": block.ids[query], "vec_id": ids[candidate],
                "score": scores[query, candidate].astype(np.int64)}
    return keep


def narrow(counts: DataFrame, blocks: list[QueryBlock], missing: dict[int, int], width: int) -> None:
    """Set each query's interval to the bin in which its k-th best score lies.

    ``missing`` holds how many scores are still to be found below what lies above the interval.
    """
    down = Window.partitionBy("query_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    wanted = counts.sparkSession.createDataFrame(list(missing.items()), "query_id long, missing long")
    found = (counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
             .withColumn("sum", F.sum("n").over(down)).join(wanted, "query_id")
             .where("sum >= missing AND sum - n < missing")
             .select("query_id", "bin", F.expr("missing - (sum - n)").alias("left")))
    bins = {row["query_id"]: (row["bin"] * width, row["left"]) for row in found.collect()}   # one row a query
    for block in blocks:
        for i, query in enumerate(block.ids.tolist()):
            if query in bins:
                block.low[i], missing[query] = bins[query]
                block.high[i] = block.low[i] + width


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, *, steps: int = 256,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank (from 1), vec_id, score.

    A component x counts as floor(steps * x); the score is the integer inner product, and
    ties go to the smaller id. A query has all other rows of the same length as candidates,
    and fewer than ``k`` rows if there are no more. Vectors that are NULL or hold NULL or
    non-finite components take no part, nor do NULL ids. Of several queries with one id,
    one is asked, and none of them is its candidate. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                          is_query.alias("asked")).where("vec_id IS NOT NULL")
    asked, rows = rows.where("asked").drop("asked"), rows.drop("asked")
    folder, last = f"{new_work_dir(spark, 'nearest')}/best", None
    spark.createDataFrame([], RESULT).write.parquet(folder)
    longest = asked.agg(F.max(F.size("vector"))).head()[0] or 0
    at_once = max(1, QUERY_BYTES // (8 * max(1, longest)))
    while block := (asked if last is None else asked.where(F.col("vec_id") > last)).orderBy("vec_id").limit(
            at_once).collect():
        last = block[-1]["vec_id"]
        block = list({row["vec_id"]: row["vector"] for row in block}.items())
        ids = np.array([i for i, _ in block], np.int64)
        kind = pa.list_(pa.float64())
        queries = [QueryBlock(ids[at[start:start + QUERY_BLOCK]], matrix[start:start + QUERY_BLOCK])
                   for at, matrix in steps_of(pa.array([v for _, v in block], kind), steps)
                   for start in range(0, len(at), QUERY_BLOCK)]
        missing = {query: k for b in queries for query in b.ids.tolist()}
        if not missing:
            continue
        for width in WIDTHS:
            narrow(scored(rows, queries, steps, "query_id long, bin long, n long", histogram(k, width)),
                   queries, missing, width)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        (scored(rows, queries, steps, "query_id long, vec_id long, score long", best_rows(k))
         .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
         .select(*RESULT.names).write.mode("append").parquet(folder))
    return spark.read.schema(RESULT).parquet(folder)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one, by exact integer scores."""
    return nearest(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
