"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard transform) turns
each unit vector; its bucket is the signed axis nearest to it.  Each of `TABLES` rotations
files every vector under one bucket, and a query looks into the `PROBES` buckets nearest
to it.  The candidates met there are ranked by their exact inner product.

Inner products of vectors of any length become angles by adding one coordinate, which
brings all of them to the length of the longest.  Buckets are compared in cells of at most
about `CELL` vectors and `CELL` queries, so neither a crowded bucket nor many copies of one
vector make a large task.  Queries that meet too few candidates are compared with every
vector, in cells too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.texts import grouped, mixed
from farebox.session import run_dir
from farebox.sources.tables import table_path

TABLES = 12
PROBES = 20
CELL = 4_096
NEAREST = 20
SEED = 5


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector in double precision; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _hadamard(rows: np.ndarray) -> np.ndarray:
    n, size, half = len(rows), rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return rows


def buckets(rows: np.ndarray, longest: float, probes: int, tables: int, seed: int = SEED) -> np.ndarray:
    """For each vector the `probes` nearest buckets of each table; one probe files a vector, more search.

    Without tables every vector has the same bucket.
    """
    if not tables:
        return np.zeros((len(rows), 1), np.int64)
    size = 1 << rows.shape[1].bit_length()
    lifted = np.zeros((len(rows), size))
    lifted[:, : rows.shape[1]] = rows
    if probes == 1:
        lifted[:, rows.shape[1]] = np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))
    found = []
    for table in range(tables):
        signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, size))
        turned = lifted
        for sign in signs:
            turned = _hadamard(turned * sign)
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
        found.append((table * size + axes) * 2 + (np.take_along_axis(turned, axes, axis=1) < 0))
    return np.concatenate(found, axis=1)


def best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, nearest: int) -> np.ndarray:
    """Indices of each query's `nearest` rows, those of equal score by vector; repeats count once."""
    order = np.lexsort((vector, -score, query))
    q, v, s = query[order], vector[order], score[order]
    new = np.r_[True, (q[1:] != q[:-1]) | (v[1:] != v[:-1]) | (s[1:] != s[:-1])][: len(order)]
    order, q = order[new], q[new]
    first = np.searchsorted(q, q)
    return order[np.arange(len(order)) - first < nearest]


def _compared(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's nearest rows, a few hundred queries at a time."""
    for at in range(0, len(queries), 512):
        part, own = queries[at : at + 512], query_ids[at : at + 512]
        rough = part @ rows.T
        rough[own[:, None] == ids] = -np.inf
        least = np.partition(rough, -nearest, axis=1)[:, -nearest, None] if len(ids) > nearest else np.full((len(part), 1), -np.inf)
        # Products of a whole matrix may differ in the last digit between equal rows.
        slack = 1e-9 * np.abs(np.where(np.isfinite(least), least, 0)) + 1e-12
        q, v = np.nonzero((rough >= least - slack) & (rough > -np.inf))
        for cut in range(0, len(q), 1 << 18):
            some = slice(cut, cut + (1 << 18))
            score = (part[q[some]] * rows[v[some]]).sum(axis=1)
            chosen = best(own[q[some]], ids[v[some]], score, nearest)
            yield own[q[some]][chosen], ids[v[some]][chosen], score[chosen]


def _search(vectors: DataFrame, queries: DataFrame, nearest: int, width: int, longest: float, tables: int, probes: int, cell: int) -> DataFrame:
    """(query_id, vec_id, score) of the nearest candidates, at least; each task gives `nearest` per query."""

    def filed(rows: DataFrame, probes: int) -> DataFrame:
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), cell):
                    part = batch.slice(at, cell)
                    found = buckets(matrix(part["vector"], width), longest, probes, tables)
                    which = np.repeat(np.arange(len(part)), found.shape[1])
                    taken = part.take(pa.array(which))
                    yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), taken["id"], taken["vector"]], ["bucket", "id", "vector"])

        return rows.mapInArrow(keys, f"bucket long, id long, vector {rows.schema['vector'].dataType.simpleString()}")

    filed_vectors, filed_queries = filed(vectors, 1), filed(queries, probes)
    # One row per bucket, of which there are 2 * tables * width or so.
    parts = [rows.groupBy("bucket").agg(F.ceil(F.count("*") / cell).alias(name)) for rows, name in ((filed_vectors, "vector_parts"), (filed_queries, "query_parts"))]
    parts = F.broadcast(parts[0].join(parts[1], "bucket"))

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.col(own))
        spread = rows.join(parts, "bucket").select("bucket", "id", "vector", part.alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))
        return spread.select(F.xxhash64("bucket", "vector_parts", "query_parts").alias("cell"), F.lit(asks).alias("asks"), "id", "vector")

    cells = dealt(filed_vectors, "vector_parts", "query_parts", False).union(dealt(filed_queries, "query_parts", "vector_parts", True))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def pruned() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            query, vector, score = (np.concatenate(x) for x in zip(*held, strict=True))
            chosen = best(query, vector, score, nearest)
            return query[chosen], vector[chosen], score[chosen]

        for group in grouped(batches, "cell"):
            asks = group["asks"].to_numpy()
            ids, rows = group["id"].to_numpy(), matrix(group["vector"], width)
            held.extend(_compared(ids[~asks], rows[~asks], ids[asks], rows[asks], nearest))
            if sum(len(x[0]) for x in held) > 1 << 20:
                held = [pruned()]
                if len(held[0][0]) > 1 << 19:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["query_id", "vec_id", "score"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pruned()], ["query_id", "vec_id", "score"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "query_id long, vec_id long, score double")


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, vec_id: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES, cell: int = CELL
) -> DataFrame:
    """For each query its `nearest` vectors found, by largest inner product.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller id.  A
    query never finds its own id.  Repeated rows count once; vectors that aren't `usable`
    and rows without an id take no part.
    """
    spark, work = vectors.sparkSession, run_dir(vectors.sparkSession, "neighbours")
    vectors, queries = (
        rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector"))) for rows in (vectors, queries)
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    width, longest = vectors.union(queries).agg(F.max(F.size("vector")), F.max(length)).first()
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= nearest)
    ranked(_search(vectors, queries, nearest, width or 1, longest or 1.0, tables, probes, cell)).write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    served = found.where(F.col("rank") == nearest).select(F.col("query_id").alias("id"))
    left = queries.join(served, "id", "left_anti")
    ranked(_search(vectors, left, nearest, width or 1, longest or 1.0, 0, 1, cell)).write.parquet(f"{work}/rest")
    whole = found.join(served, found["query_id"] == served["id"], "left_semi").unionByName(spark.read.parquet(f"{work}/rest"))
    return whole.select("query_id", "rank", "vec_id", "score")


def run_nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth embedding among all others."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
