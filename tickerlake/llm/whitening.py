"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied with each other as a whole. Each step takes
one direction v, and Spark computes the left vector u = Xv and, in the same pass over the
rows, the way back Xᵀu; only these two short results reach the driver. Both kinds of vectors
are made orthogonal to all before them. Left vectors are as long as the table, so they
aren't stored: u = Xw holds for a short w, which the driver keeps instead. The steps
leave a small bidiagonal matrix, whose singular values and vectors give the
components.

A single start finds one direction of each singular value. So a further run, kept
orthogonal to the components found, confirms that no larger one is left, unless the
first one has gone through the whole space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import cut_lineage
from tickerlake.tables import read_table

#: Vectors that a task multiplies at a time.
BLOCK_ROWS = 4096
#: Error of a component, relative to the largest, at which it counts as found.
TOLERANCE = 1e-14
OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

#: Gets a direction w; gives the squared length of Xw, and Xᵀ(Xw).
Product = Callable[[np.ndarray], tuple[float, np.ndarray]]


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale`` rounded down, of the vectors that take part.

    These have no null or non-finite component and none that outgrows a long, and have the most
    frequent number of components (the smallest of these, if there are several).
    """
    v = F.col("embedding").cast("array<double>")
    fits = F.forall(v, lambda c: c.isNotNull() & (F.abs(c) < 2.0**62 / scale)) & (F.size(v) > 0)
    good = vectors.where(F.coalesce(fits, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(v, lambda c: F.floor(c * scale)).alias("x"))
    most = good.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("x") == (most["n"] if most else 0))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [_rows(batch.column(0)[i : i + BLOCK_ROWS]).astype("<i8").tobytes() for i in range(0, batch.num_rows, BLOCK_ROWS)]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["rows"])


class Rows:
    """Distinct vectors in packed blocks, written once and read in every pass."""

    def __init__(self, x: DataFrame, width: int):
        self.width = width
        self.blocks = cut_lineage(x.distinct().mapInArrow(_packed, "rows binary"), "whitening")

    def total(self, add: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
        """Sum over all blocks of what ``add`` gives for each: tasks add up their blocks, Spark sums the tasks by place."""
        width = self.width

        def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [add(np.frombuffer(rows.as_buffer(), "<i8").reshape(-1, width)) for batch in batches for rows in batch.column(0)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(found[0])), pa.int32()), pa.array(sum(found))], names=["place", "value"])

        sums = self.blocks.mapInArrow(by_task, f"place int, value {kind}").groupBy("place")
        exact = F.sum(F.col("value").cast("decimal(38,0)")) if kind == "long" else F.sum("value")
        return [r[1] for r in sorted(sums.agg(exact).collect())]


def bidiagonalise(product: Product, start: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Largest singular values of X and their right vectors (as columns), orthogonal to the columns of ``known``; and whether all there are were found.

    Ends when ``k`` are exact, or, if that is shorter than to confirm them, with the whole space.
    """
    width, room = len(start), len(start) - known.shape[1]
    right, left, back = np.empty((width, 0)), np.empty((width, 0)), np.empty((width, 0))  # v; w with u = Xw; Xᵀu
    matrix, v, beta = np.zeros((0, 0)), start, 0.0
    while True:
        done = right.shape[1]
        w = v - left @ (back.T @ v)  # Xw is orthogonal to all u, but for rounding
        square, g = product(w)
        rest = left.T @ g
        w, g = w - left @ rest, g - back @ rest
        alpha = float(np.sqrt(max(0.0, square - rest @ rest)))
        largest = max(alpha, *np.abs(matrix).ravel(), 0.0)
        grown = np.zeros((done + 1, done + 1))
        grown[:done, :done], grown[done, done] = matrix, alpha
        if done:
            grown[done - 1, done] = beta
        matrix, right = grown, np.column_stack([right, v])
        exhausted = alpha <= TOLERANCE * largest
        if not exhausted:
            left, back = np.column_stack([left, w / alpha]), np.column_stack([back, g / alpha])
            v = back[:, -1] - alpha * v
        for _ in range(2):
            v = v - right @ (right.T @ v) - known @ (known.T @ v)
        beta = float(np.linalg.norm(v))
        exhausted |= beta <= TOLERANCE * largest
        whole = done + 1 == room
        u, values, vt = np.linalg.svd(matrix)
        exact = done + 1 >= k and (beta * np.abs(u[-1, :k]) <= TOLERANCE * largest).all() and 2 * (done + 1) < room
        if whole or exhausted or exact:
            return values, right @ vt.T, whole
        v /= beta


def leading_components(product: Product, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of X that aren't zero, and their right vectors (as columns)."""
    values, vectors, rng = np.empty(0), np.empty((width, 0)), np.random.default_rng(0)
    while vectors.shape[1] < width:
        start = rng.normal(size=width)
        for _ in range(2):
            start -= vectors @ (vectors.T @ start)
        more, found, whole = bidiagonalise(product, start / np.linalg.norm(start), vectors, k if not len(values) else 1)
        lacking = len(values) < k or more[0] > values[k - 1]
        some = k if not len(values) else 1
        values, vectors = np.r_[values, more[:some]], np.column_stack([vectors, found[:, :some]])
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[:, order]
        if whole or not lacking or more[0] <= TOLERANCE * values[0]:
            break
    good = values[:k] > 1e-12 * values[:1].sum()
    return values[:k][good], vectors[:, :k][:, good]


def _exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n*x - S)² for each row, null where a long can't hold it."""
    about = ((n * x.astype(np.float64) - np.array(sums, np.float64)) ** 2).sum(axis=1)
    wrapped = np.uint64(n % 2**64) * x.astype(np.uint64) - np.array([s % 2**64 for s in sums], np.uint64)
    small = (wrapped * wrapped).sum(axis=1, dtype=np.uint64).tolist()  # right modulo 2**64
    out = [s if a < 2.0**62 else sum((n * c - t) ** 2 for c, t in zip(row.tolist(), sums)) for s, a, row in zip(small, about, x)]
    return [s if s < 2**63 else None for s in out]


def whiten(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Each vector of ``vec_id`` and ``embedding`` along the ``k`` strongest components: one row for each, of these columns.

    ``component`` (from 1), ``n`` (distinct vectors that the components rest on), ``deviation`` (exact squared
    distance from their mean, times n²; null beyond a long), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of ``whitened`` is from the identity). Vectors are rounded
    as in ``whole_numbers``, which tells which take part. Repeated vectors count once for the
    components; each row has its result. Components without variance are left out, so
    equal vectors, or fewer than two, give no rows.
    """
    spark = vectors.sparkSession
    given = whole_numbers(vectors)
    first = given.select("x").first()
    if first is None:
        return spark.createDataFrame([], OUTPUT)
    width = len(first["x"])
    rows = Rows(given.select("x"), width)
    counts = rows.total(lambda x: np.r_[len(x), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)], "long")
    n, sums = int(counts[0]), [int(a) * 2**32 + int(b) for a, b in zip(counts[1 : width + 1], counts[width + 1 :])]
    mean = np.array([float(Decimal(s) / n) for s in sums])

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.r_[u @ u, centred.T @ u]

        found = np.array(rows.total(both))
        return found[0], found[1:]

    values, components = leading_components(product, width, k)
    some, root = len(values), np.sqrt(n)
    directions = components / (values / root)

    def moments(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        whitened = centred @ directions
        return np.r_[(centred**2).sum(), (whitened.T @ whitened).ravel(), whitened.sum(axis=0)]

    found = np.array(rows.total(moments))
    middle = found[1 + some**2 :] / n
    error = float(np.abs(found[1 : 1 + some**2].reshape(some, some) / n - np.outer(middle, middle) - np.eye(some)).max(initial=0.0))
    explained = values**2 / found[0] if some else values

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if some and batch.num_rows:
                x, r = _rows(batch.column(1)), batch.num_rows
                deviation = pa.array(_exact_deviation(x, n, sums), pa.int64())
                each = np.repeat(np.arange(r), some)
                columns = [batch.column(0).take(pa.array(each)), np.tile(np.arange(1, some + 1, dtype=np.int32), r), np.full(r * some, n), deviation.take(pa.array(each)), ((x - mean) @ directions).ravel(), np.tile(explained, r), np.full(r * some, error)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[c.split()[0] for c in OUTPUT.split(", ")])

    return given.mapInArrow(along, OUTPUT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four strongest components of all."""
    return whiten(read_table(spark, folder, "embeddings"))
