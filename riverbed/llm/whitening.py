"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors, centred, are the rows of a tall matrix X that stays distributed. Each
step multiplies X by a direction and the result by X transposed, in one pass over the rows.
What comes back to Spark's driver is one number and one vector. The long left vectors are
never stored: each is X times a short vector that the driver knows, and its product with
any other left vector follows from short vectors too. So both sides are reorthogonalised in
full without touching the rows again. The SVD of the small bidiagonal matrix then yields
the components and the deviations along them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import shared
from riverbed.operators.components import stored
from riverbed.session import load_table, new_work_dir

#: Residual of a component, relative to the largest deviation, at which it counts as found.
TOLERANCE = 1e-14
#: Values below this, relative to the largest one, are rounding errors.
NOISE = 1e-12
#: Integers are summed in two halves, split at this bit, so that sums of many rows stay exact.
HALF = 20


@dataclass
class Whitening:
    """Components of a table of vectors: everything is over its distinct vectors.

    ``axes`` has one unit eigenvector of the covariance per row, ``variances`` the eigenvalues,
    largest first, ``explained`` their shares of the total variance. ``sums`` are exact.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        """Coordinates along the components, each with mean 0 and variance 1 over the distinct vectors."""
        mean = np.array([total / self.n for total in self.sums])
        return (matrix - mean) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def deviations(self, matrix: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sum) squared for each row; None where 64 bits can't hold it."""
        largest = self.n * int(np.abs(matrix).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest ** 2 * max(1, len(self.sums)) < 1 << 63 else object
        apart = self.n * matrix.astype(kind) - np.array(self.sums, kind)
        return [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]


def integer_vectors(vectors: DataFrame, steps: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) with x = floor(steps * component), without vectors that are NULL or hold NULL or non-finite ones."""
    sound = F.expr("v IS NOT NULL AND NOT exists(v, c -> c IS NULL OR isnan(c) OR abs(c) = double('infinity'))")
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(sound)
            .select("id", F.transform("v", lambda c: F.floor(c * steps)).alias("x")))


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(vectors: DataFrame) -> DataFrame:
    """Distinct vectors as blocks of rows: (n, data), with data an int64 matrix."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(
                    {"n": [batch.num_rows], "data": [matrix_of(batch.column(0)).astype(np.int64).tobytes()]})

    return vectors.select("x").distinct().mapInArrow(pack, "n long, data binary")


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the vector that ``part`` makes of each one's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = part(np.frombuffer(data.as_buffer(), np.int64).reshape(n, -1))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    rows = (blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
            .collect())                                    # as many rows as the vector has entries
    return np.array([row["value"] for row in sorted(rows, key=lambda row: row["at"])])


def without(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The vector less its part in the span of an orthonormal basis; done twice for full precision."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], dims: int,
                  wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X, and their right singular vectors as rows.

    ``product(p)`` returns the squared length of Xp, and X transposed times Xp. When the wanted
    values are found, a new start outside the space searched so far looks for further values as large,
    since one start finds only one direction of several with equal values.
    """
    draw = np.random.default_rng(7)
    right, short, back = [], [], []     # v_k; y_k and z_k with u_k = X y_k and z_k = X' u_k
    diagonal, above = [], []
    direction, first = draw.standard_normal(dims), 0
    restarted, beta = False, 0.0
    while True:
        direction = without(direction, right)
        direction /= np.linalg.norm(direction)
        p = direction - (beta * short[-1] if beta else 0)
        for _ in range(2 if short else 0):
            p = p - np.array(short).T @ (np.array(back) @ p)
        length, z = product(p)
        alpha, scale = np.sqrt(length), max([*diagonal, np.sqrt(length)])
        if alpha <= NOISE * scale or not alpha:
            alpha, y, z = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            y, z = p / alpha, z / alpha
        right.append(direction)
        short.append(y)
        back.append(z)
        diagonal.append(alpha)
        direction = without(z - alpha * right[-1], right)
        beta = float(np.linalg.norm(direction))
        if beta <= NOISE * scale:
            beta = 0.0
        small = np.diag(diagonal) + np.diag(above, 1)
        left_small, values, right_small = np.linalg.svd(small)
        if len(right) == dims:
            break
        open_ends = beta * np.abs(left_small[-1])
        found = len(right) >= wanted and bool((open_ends[:wanted] <= TOLERANCE * values[0]).all())
        if found and restarted:
            own_left, own, _ = np.linalg.svd(small[first:, first:])
            rest = beta * abs(own_left[-1, 0])
            if rest <= 0.01 * own[0] and own[0] + rest < values[wanted - 1] or not own[0]:
                break
        elif found:
            restarted, beta = True, 0.0
        if not beta:
            direction, first = draw.standard_normal(dims), len(right)
        above.append(beta)
    return values[:wanted], (right_small @ np.array(right))[:wanted]


def fit(vectors: DataFrame, components: int = 4, *, steps: int = 256, id_col: str = "vec_id",
        vector_col: str = "embedding") -> Whitening | None:
    """Learn the ``components`` directions of largest variance from each distinct vector once.

    Components count as floor(steps * x). Vectors that are NULL or hold NULL or non-finite components
    take no part, nor do those of another length than most (of the longer one, if two are as
    frequent). Directions without variance are no components, so there may be fewer than asked for.
    None if no vector is left.
    """
    return fit_integers(integer_vectors(vectors, steps, id_col, vector_col), components)


def fit_integers(vectors: DataFrame, components: int) -> Whitening | None:
    size = F.size("x").alias("size")
    common = vectors.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None or not common["size"]:
        return None
    dims = common["size"]
    blocks = stored(packed(vectors.where(F.size("x") == dims)), f"{new_work_dir(vectors.sparkSession, 'whitening')}/blocks")
    halves = summed(blocks, lambda rows: np.concatenate(
        [(rows >> HALF).sum(axis=0), (rows & (1 << HALF) - 1).sum(axis=0), [len(rows)]]), "long").tolist()
    n, sums = halves[-1], [(high << HALF) + low for high, low in zip(halves[:dims], halves[dims:])]
    mean = np.array([total / n for total in sums])

    def product(p: np.ndarray) -> tuple[float, np.ndarray]:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            long = centred @ p
            return np.append(centred.T @ long, long @ long)
        found = summed(blocks, part)
        return float(found[-1]), found[:-1]

    total = summed(blocks, lambda rows: np.array([np.square(rows - mean).sum()]))[0]
    if not total:
        return Whitening(n, sums, np.empty((0, dims)), np.empty(0), np.empty(0))
    values, axes = bidiagonalise(product, dims, min(components, dims))
    real = values > NOISE * values[0]
    variances = values[real] ** 2 / n
    model = Whitening(n, sums, axes[real], variances, variances * n / total)

    def squares(rows: np.ndarray) -> np.ndarray:
        white = model.whiten(rows)
        return (white.T @ white).ravel()

    covariance = summed(blocks, squares).reshape(len(variances), -1) / n
    model.identity_error = float(np.abs(covariance - np.eye(len(variances))).max())
    return model


def whiten_integers(vectors: DataFrame, model: Whitening) -> DataFrame:
    sent = shared(vectors.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent()
        for batch in batches:
            if batch.num_rows:
                matrix = matrix_of(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(list(own.whiten(matrix)), pa.list_(pa.float64())),
                     pa.array(own.deviations(matrix), pa.int64())], names=["id", "whitened", "deviation"])

    kind = vectors.schema["id"].dataType.simpleString()
    return (vectors.where(F.size("x") == len(model.sums))
            .mapInArrow(run, f"id {kind}, whitened array<double>, deviation long"))


def whiten(vectors: DataFrame, model: Whitening, *, steps: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(id, whitened, deviation) for every vector that could take part in a fit; repeated rows all stay.

    ``whitened`` has a coordinate for each component. ``deviation`` is the exact squared distance from
    the mean, times n squared; NULL where 64 bits can't hold it. Other columns are not returned.
    """
    return whiten_integers(integer_vectors(vectors, steps, id_col, vector_col), model)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the table's four strongest components, one row per component."""
    vectors = load_table(spark, data_dir, "embeddings")
    model = fit(vectors)
    if model is None:
        model = Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))
    shares = F.array(*(F.lit(float(share)) for share in model.explained)) if len(model.explained) \
        else F.array().cast("array<double>")
    return (whiten(vectors, model).select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.get(shares, F.col("pos")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
