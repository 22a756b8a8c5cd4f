"""Embeddings turned to their principal components and scaled to unit variance.

The leading eigenvectors of the covariance are found by a block Jacobi-Davidson method that
needs only products of the covariance with a few vectors.  Each product is one distributed
pass over the centred rows; the covariance itself is never formed.  Every round solves the
correction equation of each unfinished eigenvector by MINRES, orthogonally to the vectors
found so far, adds the corrections to the search space and takes the best approximations
from that space (Rayleigh-Ritz).  Eigenvectors are locked once their residual is as small as
double precision allows; the search ends when all are.

Entries are whole numbers, so sums and differences from the mean are exact however far the
mean lies from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import run_dir
from farebox.sources.tables import table_path

COMPONENTS = 32
# Entries are kept in steps of 1 / SCALE, counted from -SHIFT / SCALE.
SCALE = 64
SHIFT = 1_000_000

# Vectors that the search space starts with beyond those wanted; they speed up the last ones.
EXTRA = 8
INNER_STEPS = 10
INNER_GAIN = 1e-4
# Residuals of locked eigenvectors, and eigenvalues that count as zero, as parts of the largest eigenvalue.
RESIDUAL = 1e-13
ZERO = 1e-12
MOST_ROUNDS = 200
BLOCK_ROWS = 8_192

Product = Callable[[np.ndarray], np.ndarray]


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a few thousand rows, with their entries as a matrix of whole numbers."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            yield part, part[column].flatten().to_numpy().reshape(len(part), -1)


def summed(rows: DataFrame, compute: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], kind: str = "double") -> np.ndarray:
    """The sum over all rows of `compute`, which gets some rows' entries and returns a matrix of this shape.

    Each task sends one matrix, and these are added line by line in a shuffle; one matrix reaches the driver.
    """
    lines, columns = shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(entries) for _, entries in _blocks(batches, "x"))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(lines, dtype=np.int32)), *map(pa.array, total.reshape(shape).T)], ["line", *names])

    names = [f"c{i}" for i in range(columns)]
    parts = rows.mapInArrow(added, ", ".join(["line int", *(f"{name} {kind}" for name in names)]))
    found = parts.groupBy("line").agg(*[F.sum(name).alias(name) for name in names]).toArrow().sort_by("line")
    return np.stack([found[name].to_numpy() for name in names], axis=1)


def _orthonormal(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `vectors` add to the orthonormal columns `others`."""
    for _ in range(2):  # Once more, since the first time leaves rounding errors.
        vectors = vectors - others @ (others.T @ vectors)
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
        turned, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = turned[:, size > 1e-10 * max(1.0, size.max(initial=0))]
    return vectors[:, : len(vectors) - others.shape[1]]


def minres(product: Product, shifts: np.ndarray, wanted: np.ndarray, steps: int = INNER_STEPS, gain: float = INNER_GAIN) -> np.ndarray:
    """Approximate solutions t of (A - shift) t = wanted, one per column; each step takes one product with A."""
    x, before, w, w_before = (np.zeros_like(wanted) for _ in range(4))
    size = np.linalg.norm(wanted, axis=0)
    ratio = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    v, left, target = ratio(wanted, np.broadcast_to(size, wanted.shape)), size.copy(), gain * size
    cos, cos_before, sin, sin_before = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        if np.all(np.abs(left) <= target):
            break
        p = product(v) - shifts * v
        along = (v * p).sum(axis=0)
        p -= along * v + size * before
        grown = np.linalg.norm(p, axis=0)
        diagonal = cos * along - cos_before * sin * size
        length = np.hypot(diagonal, grown)
        w, w_before = ratio(v - sin_before * size * w_before - (sin * along + cos_before * cos * size) * w, np.broadcast_to(length, v.shape)), w
        cos, cos_before, sin, sin_before = ratio(diagonal, length), cos, ratio(grown, length), sin
        x += cos * left * w
        left = -sin * left
        before, v, size = v, ratio(p, np.broadcast_to(grown, p.shape)), grown
    return x


def leading_eigenpairs(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns.

    `product` multiplies a symmetric matrix of this width without negative eigenvalues by a
    few columns.
    """
    count = min(count, width)
    kept = min(width, count + EXTRA)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = _orthonormal(np.random.default_rng(11).standard_normal((width, kept)), locked)
    image = product(space)
    for _ in range(MOST_ROUNDS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        missing = count - len(values)
        residual = image[:, :missing] - space[:, :missing] * ritz[:missing]
        residual -= locked @ (locked.T @ residual)
        finished = np.linalg.norm(residual, axis=0) <= RESIDUAL * max(values.max(initial=0), ritz[0])
        ready = missing if finished.all() else int(np.argmin(finished))
        locked, values = np.hstack([locked, space[:, :ready]]), np.r_[values, ritz[:ready]]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, ready:], image[:, ready:], ritz[ready:], residual[:, ready:]
        if space.shape[1] > 3 * kept:
            space, image, ritz = space[:, :kept], image[:, :kept], ritz[:kept]
        known = np.hstack([locked, space])
        outside = lambda vectors: vectors - known @ (known.T @ vectors)
        corrections = minres(lambda v: outside(product(v)), ritz[: residual.shape[1]], -outside(residual))
        added = _orthonormal(corrections, known)
        if not added.shape[1]:  # The space holds all there is: only its products can be made more exact.
            image = product(space)
        else:
            space, image = np.hstack([space, added]), np.hstack([image, product(added)])
    raise ArithmeticError(f"only {len(values)} of {count} eigenvectors were found")


@dataclass(frozen=True)
class Whitening:
    """What `fit` learned: `directions` turns centred entries into components of unit variance."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vectors: DataFrame, keep: Sequence[str], vector: str, work: str) -> DataFrame:
    """Stores `document` (a struct of the columns `keep`) and `x`, the vector's entries in whole steps.

    Vectors that are null or hold a null or an entry that isn't finite take no part.
    Shorter vectors end in zeros.
    """
    entries = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    given = vectors.where(F.coalesce(finite, F.lit(False))).select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), entries.alias("x"))
    width = given.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x")))
    given.withColumn("x", F.transform(padded, lambda c: F.floor(c * SCALE) + SHIFT)).write.parquet(work)
    return vectors.sparkSession.read.parquet(work)


def fit(rows: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Learns up to `count` components from the whole numbers `x` of all rows, all of equal length.

    There are fewer where the vectors are narrower or vary in fewer directions, and none
    where all are equal.  None without rows.
    """
    n, width = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    if not width:
        return None
    sums = summed(rows, lambda x: x.sum(axis=0)[:, None], (width, 1), "long")[:, 0]
    centred = lambda x: (x * n - sums) / n
    trace = summed(rows, lambda x: (centred(x) ** 2).sum(axis=0)[:, None], (width, 1)).sum() / n

    def product(vectors: np.ndarray) -> np.ndarray:
        def compute(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ vectors)

        return summed(rows, compute, vectors.shape) / n

    values, vectors = leading_eigenpairs(product, width, count)
    varied = values > ZERO * values[0]
    values, vectors = values[varied], vectors[:, varied]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))] < 0, -1, 1)
    directions = vectors / np.sqrt(values)
    error = np.abs(directions.T @ product(directions) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, directions, values / trace, float(error))


def whitened(rows: DataFrame, learned: Whitening) -> DataFrame:
    """Returns `document`, `deviation` and `whitened`, the row's components.

    `deviation` is the squared distance from the mean times the squared number of rows,
    exactly; null if it doesn't fit a long.
    """
    schema = T.StructType([rows.schema["document"], T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, "x"):
            apart = x * learned.rows - learned.sums
            too_large = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
            made = (apart / learned.rows) @ learned.directions
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * made.shape[1])
            deviation = pa.array((apart**2).sum(axis=1), mask=too_large)
            yield pa.RecordBatch.from_arrays([part["document"], deviation, pa.ListArray.from_arrays(ends, pa.array(made.ravel()))], schema.names)

    return rows.mapInArrow(turned, schema)


def run_embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's leading components at unit variance, one row per component."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    rows = whole_numbers(vectors, ["vec_id"], "embedding", f"{run_dir(spark, 'whitening')}/x")
    learned = fit(rows) or Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    explained = F.array(*map(F.lit, learned.explained.tolist())).cast("array<double>")
    each = whitened(rows, learned).select("document.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(learned.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(learned.identity_error).alias("identity_error"),
    )
