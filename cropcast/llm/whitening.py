"""Whitening of embeddings along their strongest directions of variance.

The directions are eigenvectors of the covariance of all distinct vectors, found by
subspace iteration with a Chebyshev filter.  The covariance is never built: a pass
over the vectors multiplies it by a narrow block of directions, each task sending
back one small product.  A polynomial in the covariance, evaluated by the Chebyshev
recurrence with one pass a degree, keeps unwanted directions small while it lets the
wanted ones grow.  The block is then made orthonormal, and a small eigenproblem gives
the directions within it.  This repeats until each direction satisfies its eigenvalue
equation almost to machine precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.session import materialize

#: Vectors stored and multiplied together.
BLOCK = 4096
#: Directions kept besides the wanted ones; more of them make each filter stronger.
EXTRA = 20
#: Highest degree of a filter, and how much it may stretch the strongest direction.
DEGREE, STRETCH = 10, 1e10
#: Largest error of an eigenvalue equation, relative to the largest eigenvalue.
EXACT = 1e-13
#: Directions below this share of the largest eigenvalue hold rounding errors only.
NO_VARIANCE = 1e-10


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def quantised(vector: Column, size: int, scale: int) -> Column:
    """Whole numbers ``floor(scale * entry)``, with zeros after the end of vectors shorter than ``size``."""
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    return F.concat(whole, F.array_repeat(F.lit(0).cast("long"), size - F.size(vector)))


def _numbers(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def store_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors of column ``x`` in blocks: ``width, data``, whole numbers of ``width`` bytes in row order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _numbers(batch["x"], size)
            for at in range(0, len(x), BLOCK):
                some = x[at: at + BLOCK]
                width = next(w for w in (2, 4, 8) if w == 8 or np.abs(some).max(initial=0) < 1 << (8 * w - 1))
                yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([some.astype(f"<i{width}").tobytes()])],
                                                 names=["width", "data"])

    return materialize(vectors.mapInArrow(pack, "width int, data binary"), "vector-blocks")


def sum_over_blocks(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of ``part(vectors)``, an array of fixed shape, over all blocks; ``kind`` is long or double."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for width, data in zip(batch["width"].to_pylist(), batch["data"], strict=True):
                total = total + part(np.frombuffer(data.as_buffer(), f"<i{width}").reshape(-1, size))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = blocks.mapInArrow(parts, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return cells.sort_values("cell")["value"].to_numpy()


def leading_directions(multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and unit eigenvectors of the symmetric matrix behind ``multiply``.

    The matrix has no negative eigenvalue.  The block is widened when filters gain
    little, so close eigenvalues end in a full decomposition at worst.
    """
    random, before = np.random.default_rng(seed), np.inf
    block = np.linalg.qr(random.normal(size=(size, min(size, k + EXTRA))))[0]
    while True:
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        error = np.linalg.norm(product[:, :k] - block[:, :k] * values[:k], axis=0).max()
        if error <= EXACT * values[0] or block.shape[1] == size:
            return values[:k], block[:, :k]
        if error > before / 10:
            more = random.normal(size=(size, min(size, 2 * block.shape[1]) - block.shape[1]))
            block, before = np.linalg.qr(np.hstack([block, more]))[0], np.inf
            continue
        before = error
        # The filter stays within 1 on eigenvalues from 0 to the smallest one of the block and grows beyond.
        half = max(values[-1], values[0] / 1000) / 2
        growth = np.arccosh(max(values[0] / half - 1, 1 + 1e-9))
        last, block = block, (product - half * block) / half
        for _ in range(1, int(min(DEGREE, max(1, np.log(STRETCH) / growth)))):
            last, block = block, 2 * (multiply(block) - half * block) / half - last
        block = np.linalg.qr(block)[0]


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors.

    ``n`` vectors with the exact ``sums`` of each dimension; ``directions`` as columns
    with their ``variances``; the ``total`` variance; and ``identity_error``, how far the
    covariance of the whitened vectors is from the identity at most.
    """

    size: int
    scale: int
    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float

    def transform(self, rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
        """``key, deviation, whitened`` of every usable row.

        ``deviation`` is the exact sum of squares of ``n * x - sums``, ``whitened`` has one
        number for each direction.
        """
        n, sums = self.n, np.array(self.sums, object)
        mean = np.array([float(s) / n for s in self.sums])
        turn = self.directions / np.sqrt(self.variances)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _numbers(batch["x"], self.size)
                squares = ((x.astype(object) * n - sums) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], pa.array([Decimal(s) for s in squares], pa.decimal128(38, 0)),
                     pa.array(list((x - mean) @ turn), pa.list_(pa.float64()))], names=["key", "deviation", "whitened"])

        rows = rows.where(usable(F.col(vector))).select(
            F.col(key).alias("key"), quantised(F.col(vector), self.size, self.scale).alias("x"))
        kind = rows.schema["key"].dataType.simpleString()
        return rows.mapInArrow(whiten, f"key {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("key", key)


def fit(rows: DataFrame, *, vector: str = "embedding", components: int = 4, scale: int = 256) -> Whitening | None:
    """Learn to whiten the vectors of a table.

    Vectors become whole numbers, ``floor(scale * entry)``, and each distinct one counts
    once.  Null vectors and those with a null or non-finite entry are left out; shorter
    vectors end in zeros.  There are fewer directions than ``components`` where the vectors
    vary in fewer, and none for a single vector.  Without any usable entry the result is None.
    """
    rows = rows.where(usable(F.col(vector)))
    size = rows.agg(F.max(F.size(vector))).first()[0]
    if not size:
        return None
    blocks = store_blocks(rows.select(quantised(F.col(vector), size, scale).alias("x")).distinct(), size)
    counted = sum_over_blocks(blocks, lambda x: np.append(x.sum(0, dtype="int64"), len(x)), size, "long")
    n, sums = int(counted[-1]), tuple(int(s) for s in counted[:-1])
    mean = counted[:-1] / n

    def multiply(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)
        return sum_over_blocks(blocks, part, size, "double").reshape(size, -1) / n

    total = float(sum_over_blocks(blocks, lambda x: np.square(x - mean).sum(keepdims=True), size, "double")[0]) / n
    variances, directions = leading_directions(multiply, size, min(components, size))
    varied = variances > max(NO_VARIANCE * variances[0], 0)
    variances, directions = variances[varied], directions[:, varied]
    error = 0.0
    if len(variances):
        turn = directions / np.sqrt(variances)
        error = float(np.abs(turn.T @ multiply(turn) - np.eye(len(variances))).max())
    return Whitening(size, scale, n, sums, variances, directions, total, error)


def whiten(rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row per usable vector and direction, strongest first.

    Returns ``key, component, n, deviation, whitened, explained, identity_error``;
    ``explained`` is the direction's share of the variance.  See :func:`fit` for vectors
    that are left out.  Repeated rows are returned as often as they occur; other columns
    are ignored; an empty table gives no rows.
    """
    fitted = fit(rows, vector=vector, components=components, scale=scale)
    if fitted is None or not len(fitted.variances):
        kind = rows.schema[key].dataType.simpleString()
        return rows.sparkSession.createDataFrame(
            [], f"{key} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances))
    return fitted.transform(rows, key, vector).select(key, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        key, (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
