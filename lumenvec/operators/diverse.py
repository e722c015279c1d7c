"""Top items per query that do not repeat each other, by maximal marginal relevance.

Items are picked one at a time: each time the one with the highest ``weight * similarity -
(1 - weight) * overlap``, where the overlap is its highest similarity to an item already picked.  A
good pick can be far down the ranking by similarity, so no fixed shortlist is sure to hold it.

The picks are therefore made from a shortlist and then checked against all items in one scan, which
reports the best items at every step.  If these change no pick, the picks are those of the whole
table.  Otherwise at least the first changed pick is right from now on, and the next scan goes on from
there.  Items are scanned where they lie; only keys and scores of reported items are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenvec.operators.search import _matrix
from lumenvec.session import shared_dir, ship_library

#: Decimals that scores are compared by.
DECIMALS = 9


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _best(keys: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, ties to lower keys."""
    at = np.arange(len(keys))
    if len(keys) > n:
        at = np.nonzero(scores >= np.partition(scores, len(keys) - n)[len(keys) - n])[0]
    return at[np.lexsort((keys[at], -scores[at]))][:n]


def _rivals(scores: np.ndarray, best: np.ndarray, n: int) -> np.ndarray:
    """Positions of the scores that may belong to the ``n`` highest, given the ``best`` so far in falling order."""
    return np.flatnonzero(scores >= best[-1] - 10.0**-DECIMALS) if len(best) == n else np.arange(len(scores))


def _pick(keys: np.ndarray, units: np.ndarray, query: np.ndarray, k: int, weight: float) -> list[int]:
    """Positions of the picks among the given items, in order."""
    similarity = units @ query
    overlap = np.zeros(len(keys))
    free = np.ones(len(keys), bool)
    picks: list[int] = []
    while len(picks) < min(k, len(keys)):
        scores = np.where(free, np.round(weight * similarity - (1 - weight) * overlap, DECIMALS), -np.inf)
        picks.append(int(_best(keys, scores, 1)[0]))
        free[picks[-1]] = False
        with_last = units @ units[picks[-1]]
        overlap = with_last if len(picks) == 1 else np.maximum(overlap, with_last)
    return picks


def _report(items: DataFrame, state: list[dict], weight: float) -> DataFrame:
    """The best items of every query at each step of its picks: ``query_id, step, item_id, score, width``."""
    sent = items.sparkSession.sparkContext.broadcast(state)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for rb in batches:
            groups = rb.column("group").to_numpy(zero_copy_only=False)
            keys = rb.column("item_id").to_numpy()
            units = _units(_matrix(rb.column("embedding"), sent.value[0]["vectors"].shape[1])[0])
            for group in set(groups):
                rows = np.nonzero(groups == group)[0]
                own_keys, across = keys[rows], units[rows].T
                for q, query in enumerate(sent.value):
                    if query["group"] != group:
                        continue
                    cosines = query["vectors"] @ across
                    overlap = np.maximum.accumulate(cosines[1:], axis=0)
                    for step in range(min(query["k"], len(query["picks"]) + 1)):
                        score = weight * cosines[0] - ((1 - weight) * overlap[step - 1] if step else 0)
                        old = best.get((q, step), (keys[:0], score[:0]))
                        at = _rivals(score, old[1], query["width"])
                        at = at[~np.isin(own_keys[at], query["picks"][:step])]
                        found = np.append(old[0], own_keys[at]), np.append(old[1], np.round(score[at], DECIMALS))
                        top = _best(*found, query["width"])
                        best[q, step] = found[0][top], found[1][top]
        for (q, step), (found, score) in best.items():
            query = sent.value[q]
            yield pa.RecordBatch.from_pydict({
                "query_id": pa.array([query["id"]] * len(found), pa.int64()), "step": pa.array([step] * len(found), pa.int32()),
                "item_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64()),
                "width": pa.array([query["width"]] * len(found), pa.int32()),
            })

    return items.mapInArrow(scan, "query_id bigint, step int, item_id bigint, score double, width int")


def _choose(queries: DataFrame, shortlist: DataFrame, weight: float) -> DataFrame:
    """Picks from the shortlist: ``query_id, rank, group, item_id, similarity, embedding``."""

    def choose(query: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if query.empty or items.empty:
            return pd.DataFrame(columns=["query_id", "rank", "group", "item_id", "similarity", "embedding"], dtype=object)
        row = query.iloc[0]
        units = _units(np.stack(items["embedding"]).astype(np.float64))
        target = _units(np.asarray(row["embedding"], np.float64)[None])[0]
        at = _pick(items["item_id"].to_numpy(), units, target, int(row["k"]), weight)
        return pd.DataFrame({
            "query_id": row["query_id"], "rank": range(1, len(at) + 1), "group": row["group"],
            "item_id": items["item_id"].to_numpy()[at], "similarity": units[at] @ target, "embedding": list(items["embedding"].iloc[at]),
        })

    return queries.groupBy("query_id").cogroup(shortlist.groupBy("query_id")).applyInPandas(
        choose, "query_id bigint, rank int, group string, item_id bigint, similarity double, embedding array<float>"
    )


def _settle(items: DataFrame, queries: DataFrame, weight: float) -> DataFrame:
    """A shortlist of each query that holds all of its picks."""
    state = [
        {"id": r["query_id"], "group": r["group"], "k": r["k"], "picks": [], "width": 4 * r["k"],
         "query": _units(np.asarray(r["embedding"], np.float64)[None])}
        for r in queries.collect()
    ]
    for query in state:
        query["vectors"] = query["query"]
    shortlist = None
    while state:
        by_score = Window.partitionBy("query_id", "step").orderBy(F.col("score").desc(), "item_id")
        reported = _report(items, state, weight).withColumn("place", F.row_number().over(by_score)).where("place <= width")
        groups = queries.select("query_id", "group")
        wanted = reported.select("query_id", "item_id").distinct().join(groups, "query_id")
        if shortlist is not None:
            wanted = wanted.join(shortlist, ["query_id", "item_id"], "left_anti")
        found = items.join(F.broadcast(wanted), ["group", "item_id"]).select("query_id", "item_id", "embedding")
        shortlist = (found if shortlist is None else shortlist.unionByName(found)).checkpoint()
        open_ids = [query["id"] for query in state]
        picked: dict[int, list] = {}
        for r in _choose(queries.where(F.col("query_id").isin(open_ids)), shortlist, weight).orderBy("query_id", "rank").collect():
            picked.setdefault(r["query_id"], []).append(r)
        changed = []
        for query in state:
            rows = picked.get(query["id"], [])
            picks = [r["item_id"] for r in rows]
            if picks != query["picks"]:
                vectors = np.array([r["embedding"] for r in rows], np.float64)
                changed.append(query | {"picks": picks, "width": query["k"], "vectors": np.vstack([query["query"], _units(vectors)])})
        state = changed
    return shortlist


def pick_diverse(items: DataFrame, queries: DataFrame, weight: float = 0.7, max_block_bytes: int = 64 << 20) -> DataFrame:
    """The ``k`` picks of every query: ``query_id, rank, group, item_id, similarity``.

    ``items`` holds ``group, item_id, embedding`` and ``queries`` holds ``query_id, group, k, embedding``;
    a query meets the items of its group.  Vectors must have one length and finite values, and items a
    direction; queries without one get no rows.  Queries are answered in blocks whose vectors and picks
    take about ``max_block_bytes``, which is all that the driver holds and broadcasts.
    """
    shared_dir(items.sparkSession)
    ship_library(items.sparkSession)
    queries = queries.where(F.exists("embedding", lambda x: x != 0) & (F.col("k") > 0)).checkpoint()
    needed = queries.agg(F.sum((F.col("k") + 1) * F.size("embedding") * 8)).first()[0] or 0
    blocks = math.ceil(needed / max_block_bytes)
    out = None
    for block in range(max(1, blocks)):
        chosen = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(max(1, blocks))) == block)
        shortlist = _settle(items, chosen, weight)
        if shortlist is not None:
            picks = _choose(chosen, shortlist, weight).drop("embedding")
            out = picks if out is None else out.unionByName(picks)
    if out is None:
        return items.sparkSession.createDataFrame([], "query_id bigint, rank int, group string, item_id bigint, similarity double")
    return out
