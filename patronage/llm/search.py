"""Exact top-k search by inner product over blocks of documents.

Documents are vectors of whole numbers, one for each term.  They are cut into
blocks of similar vectors; a block knows the largest and smallest value of each
term, which bound the score of everything in it.  Each query visits blocks in
the order of their bounds and stops when the next bound can't reach its k-th
best score so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.sources import tables

#: Documents in one block, and queries that visit blocks together.
BLOCK, QUERIES = 64, 4_096
#: Vector elements that a task takes of either side, about.
ELEMENTS = 8_000_000
#: Sums up to this size are exact in floating point.
_EXACT = 2.0**53


class BlockIndex:
    """Blocks of vectors with the term bounds of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = self._similar_together(vectors)
        pad = -len(ids) % BLOCK
        # the last block is filled up with its first vector under no id
        order = np.concatenate((order, np.full(pad, order[-(len(ids) % BLOCK) or 0], dtype=order.dtype)))
        self.ids = ids[order].reshape(-1, BLOCK)
        self.real = np.ones(self.ids.size, dtype=bool)
        self.real[len(ids) :] = False
        self.real = self.real.reshape(-1, BLOCK)
        self.vectors = vectors[order].reshape(-1, BLOCK, vectors.shape[1])
        self.highest, self.lowest = self.vectors.max(axis=1), self.vectors.min(axis=1)

    @staticmethod
    def _similar_together(vectors: np.ndarray) -> np.ndarray:
        """Order that puts vectors next to each other that share their nearest pivots."""
        pivots = vectors[:: max(1, len(vectors) // 32)].astype(float)
        near = np.argsort(-(vectors.astype(float) @ pivots.T), axis=1, kind="stable")[:, :2]
        return np.lexsort((near[:, -1], near[:, 0]))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each query could have in each block."""
        return np.maximum(queries, 0) @ self.highest.T + np.minimum(queries, 0) @ self.lowest.T

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query rows, ids and scores of each query's best ``k``; ties go to the smaller id."""
        bounds = self.bounds(queries)
        order = np.argsort(-bounds, axis=1, kind="stable")
        lowest = -np.iinfo(np.int64).max  # can be negated
        best = np.full((len(queries), k), lowest, dtype=np.int64)
        names = np.full((len(queries), k), np.iinfo(np.int64).max, dtype=np.int64)
        open_ = np.arange(len(queries))
        for turn in range(order.shape[1]):
            block = order[open_, turn]
            reach = (bounds[open_, block] >= best[open_, -1]) | (best[open_, -1] == lowest)
            open_, block = open_[reach], block[reach]
            if not open_.size:
                break
            for b in np.unique(block):
                rows = open_[block == b]
                scores = (queries[rows] @ self.vectors[b].T).astype(np.int64)
                scores[(self.ids[b] == ids[rows][:, None]) | ~self.real[b]] = lowest
                merged = np.concatenate((best[rows], scores), axis=1)
                both = np.concatenate((names[rows], np.broadcast_to(self.ids[b], scores.shape)), axis=1)
                top = np.lexsort((both, -merged), axis=1)[:, :k]
                best[rows] = np.take_along_axis(merged, top, axis=1)
                names[rows] = np.take_along_axis(both, top, axis=1)
        row, place = np.nonzero(best > lowest)
        return row, names[row, place], best[row, place]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as rows, in floating point where every score is exact in it."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(column), -1)
    most = float(np.abs(flat).max(initial=0))
    return rows.astype(float) if most * most * max(1, rows.shape[1]) < _EXACT else rows


def _search_range(k: int):
    def search(queries: pa.Table, docs: pa.Table) -> pa.Table:
        if not len(queries) or not len(docs):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "doc_id", "score")})
        wanted, vectors = _matrix(queries["vector"]), _matrix(docs["vector"])
        if wanted.dtype != vectors.dtype:
            wanted, vectors = wanted.astype(np.int64), vectors.astype(np.int64)
        ids, index = queries["id"].to_numpy(), BlockIndex(docs["id"].to_numpy(), vectors)
        results = []
        for at in range(0, len(ids), QUERIES):
            row, found, score = index.search(ids[at : at + QUERIES], wanted[at : at + QUERIES], k)
            results.append(pa.table({"query_id": ids[at + row], "doc_id": found, "score": score}))
        return pa.concat_tables(results)

    return search


def top_k(queries: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents with the highest inner product for each query.

    Both sides have ``id`` (long) and ``vector`` (array of long).  A query is
    compared with documents of its own length only, and not with its own id.
    Rows with a null id, vector or element take no part.  The result has
    ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``; ties go to the
    smaller id, and queries with fewer than ``k`` candidates have fewer rows.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    queries, docs = (side.select("id", "vector").where(whole).checkpoint() for side in (queries, docs))
    elements = (side.agg(F.sum(F.size("vector") + 1)).first()[0] or 0 for side in (docs, queries))
    ranges, chunks = (max(1, math.ceil(n / ELEMENTS)) for n in elements)
    # small sides are still dealt over several tasks
    ranges = max(ranges, min(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(docs.count() / (64 * BLOCK))))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    size = F.size("vector").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("id", "vector", size, part(chunks).alias("chunk"), every(ranges).alias("range"))
    there = docs.select("id", "vector", size, every(chunks).alias("chunk"), part(ranges).alias("range"))
    by = ["size", "chunk", "range"]
    found = asked.groupBy(*by).cogroup(there.groupBy(*by)).applyInArrow(
        _search_range(k), "query_id long, doc_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def in_steps(vector: str, steps: int) -> Column:
    """A vector's elements as whole numbers of ``1 / steps``, rounded down; null if one isn't finite."""
    element = lambda x: x.cast("double")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(element(x)) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(element(x) * steps).cast("long")))


def similar_vectors(spark: SparkSession, root: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` most similar vectors for each one whose id is a multiple of ``every``."""
    vectors = tables.read_table(spark, root, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("id"), in_steps("embedding", 256).alias("vector"))
    found = top_k(vectors.where(F.col("id") % every == 0), vectors, k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias("vec_id"), "score")
