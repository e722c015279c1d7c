"""Exact nearest neighbours by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size.  In a block, one list per dimension holds the
rows sorted by their value there.  A query reads all its lists from their best end, scores the
rows that it meets, and adds up what a row not met yet could score at most.  It stops as soon as
that bound is below its k-th best score, so ties are always read.  Each pair of a query block
and a candidate block is one task's unit of work; k results a pair are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenvec.session import ship_library
from lumenvec.sources.tables import table_path

CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 2048
#: Rows read from every list in the first step; each later step reads twice as many.
FIRST_DEPTH = 16


class SortedLists:
    """One list per dimension over the integer vectors of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but those with the id ``own``, best first."""
        n = len(self.ids)
        dims = np.flatnonzero(query)
        rising = query[dims] < 0  # a negative weight is served best by small values
        seen = self.ids == own
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            until = min(n, depth + step)
            if len(dims):
                low = self.order[depth:until, dims[rising]]
                high = self.order[n - until : n - depth, dims[~rising]]
                met = np.zeros(n, bool)
                met[low.ravel()] = True
                met[high.ravel()] = True
                met = np.flatnonzero(met & ~seen)
            else:
                until, met = n, np.flatnonzero(~seen)
            seen[met] = True
            rows = np.concatenate((rows, met))
            scores = np.concatenate((scores, self.vectors[met] @ query))
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            depth, step = until, step * 2
            if depth < n and len(rows) == k:
                at = np.where(rising, self.values[depth, dims], self.values[n - 1 - depth, dims])
                if int(at @ query[dims]) < scores[-1]:
                    break
        return self.ids[rows], scores


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, with rows that repeat both counted once."""
    column = table.column("vector").combine_chunks()
    vectors = np.asarray(column.flatten()).reshape(len(column), -1)
    ids = np.asarray(table.column("id").combine_chunks())
    first = np.unique(np.column_stack((ids, vectors)), axis=0, return_index=True)[1]
    return ids[first], vectors[first]


def top_by_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for every query.

    Both tables have ``id`` long and ``vector`` array<long>, without NULLs.  A row whose id is
    the query's own is left out; ties go to the smaller id; vectors of other lengths than the
    query's are not compared with it; rows repeated in full count once.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.
    """
    ship_library(vectors.sparkSession)
    n_candidates = -(-max(1, vectors.count()) // CANDIDATE_BLOCK)
    n_queries = -(-max(1, queries.count()) // QUERY_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "vector", F.size("vector").alias("len"), _block("id", n_candidates).alias("c")).select("*", every(n_queries).alias("q"))
    right = queries.select("id", "vector", F.size("vector").alias("len"), _block("id", n_queries).alias("q")).select("*", every(n_candidates).alias("c"))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
        if len(candidates) and len(asked):
            lists = SortedLists(*_matrix(candidates))
            for own, query in zip(*_matrix(asked), strict=True):
                ids, scores = lists.top(query, k, own)
                out.append([np.full(len(ids), own), ids, scores])
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    keys = ("c", "q", "len")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` with every component x as floor(scale * x).

    Rows without key or vector, and vectors with a NULL or non-finite component or none at all,
    are left out.
    """
    whole = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(key).isNotNull() & (F.size(vector) > 0) & F.forall(vector, whole)
    cells = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return table.where(usable).select(F.col(key).cast("long").alias("id"), cells.alias("vector"))


def search_embeddings(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The 5 nearest rows of all ``embeddings`` for every row whose key is divisible by 50."""
    vectors = integer_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return top_by_product(vectors, vectors.where(F.col("id") % every == 0), k)
