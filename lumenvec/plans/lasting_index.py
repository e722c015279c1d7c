"""A stored search index over vectors that takes new, changed and deleted vectors.

Centroids are trained once, when the index is built.  Each vector belongs to the list of its
nearest centroid.  A search compares each query with all vectors in the lists nearest to it.  The
index is a table of the store, so a change rewrites only the key ranges it touches, and trains
nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.operators.neighbors import build_index, nearest_lists, place_in_lists, top_k_in_lists
from lumenvec.session import shared_dir
from lumenvec.sources.store import TableStore

#: Lists that a search reads for each query.
PROBES = 16


class LastingIndex:
    """The index ``name`` of a store; its vectors have a unique integer ``key``."""

    def __init__(self, store: TableStore, name: str, key: str):
        self.store, self.name, self.key = store, name, key
        self.trained = f"{name}_list_centroids"

    def built(self) -> bool:
        return self.store.committed(self.trained)

    def build(self, vectors: DataFrame) -> None:
        """Train centroids and store all ``vectors`` (``key, embedding``; none of them all zeros)."""
        index = build_index(vectors, self.key)
        self.store.write(self.name, index.rows.select(self.key, "embedding", "list"))
        rows = [(i, c.tolist()) for i, c in enumerate(index.centroids)]
        self.store.write(self.trained, self.store.spark.createDataFrame(rows, "list bigint, centroid array<double>"))

    def _centroids(self) -> np.ndarray:
        rows = self.store.read(self.trained).orderBy("list").collect()
        return np.array([r["centroid"] for r in rows])

    def put(self, vectors: DataFrame) -> None:
        """Add vectors, or replace those with the same keys."""
        centroids = self._centroids()
        if not len(centroids):  # built from nothing
            self.build(vectors)
            return
        placed = place_in_lists(vectors.select(self.key, "embedding"), "embedding", centroids, nearest_lists(np.ones(len(centroids)), 1))
        self.store.upsert(self.name, placed.drop("angle"), self.key)

    def remove(self, keys: DataFrame) -> None:
        self.store.delete(self.name, keys, self.key)

    def search(self, queries: DataFrame, query_key: str, k: int, exclude_same_key: bool = False, probes: int = PROBES) -> DataFrame:
        """``query_key, rank, neighbor_id, similarity`` of about the ``k`` most similar vectors.

        Similarities are exact; some of the true nearest may be missing.
        """
        shared_dir(self.store.spark)
        centroids = self._centroids()
        rows = self.store.read(self.name).withColumnRenamed(self.key, "neighbor_id")
        queries = queries.select(query_key, "embedding", F.lit(k).alias("k")).checkpoint()
        if not len(centroids):
            return queries.join(rows.select("neighbor_id"), F.lit(False)).select(query_key, F.lit(1).alias("rank"), "neighbor_id", F.lit(0.0).alias("similarity"))
        near = place_in_lists(queries, "embedding", centroids, nearest_lists(np.ones(len(centroids)), probes))
        return top_k_in_lists(rows, near, "neighbor_id", query_key, exclude_same_key)
