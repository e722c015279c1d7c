"""Near-duplicate links on built vectors: near copies, chains, exact copies and a hot bucket."""

import numpy as np
import pytest
from pyspark.sql import types as T

DIM = 384


def _near_copy(rng, v, cosine):
    """A unit vector at the given cosine from unit vector ``v``."""
    noise = rng.standard_normal(len(v))
    noise -= (noise @ v) * v
    noise /= np.linalg.norm(noise)
    return cosine * v + np.sqrt(1 - cosine**2) * noise


def _points():
    rng = np.random.default_rng(7)
    vecs = []
    for _ in range(300):  # unrelated vectors
        x = rng.standard_normal(DIM)
        vecs.append(x / np.linalg.norm(x))
    for i in range(30):  # near copies at cosines around the threshold
        vecs.append(_near_copy(rng, vecs[i], [0.995, 0.985, 0.975][i % 3]))
    chain = vecs[40]
    for _ in range(5):  # a chain: each step is close, the ends are not
        chain = _near_copy(rng, chain, 0.985)
        vecs.append(chain)
    vecs.extend([vecs[50]] * 3)  # exact copies
    hot = vecs[60]
    vecs.extend(_near_copy(rng, hot, 0.999) for _ in range(400))  # one crowded bucket
    return np.stack(vecs)


def _brute_groups(U, threshold):
    n = len(U)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in zip(*np.nonzero(np.triu(U @ U.T >= threshold, 1))):
        parent[find(i)] = find(j)
    comps = {}
    for i in range(n):
        comps.setdefault(find(i), []).append(i)
    return {m: (min(c), len(c)) for c in comps.values() if len(c) > 1 for m in c}


def _search_data(spark):
    rng = np.random.default_rng(11)
    base = rng.standard_normal((500, 24)) + 3 * rng.standard_normal((12, 24))[np.arange(500) % 12]
    base[10] = base[11]  # a tie: the lower key must win
    base[20] = 0.0  # a zero vector never scores
    queries = base[:120] + 0.3 * rng.standard_normal((120, 24))
    queries[7] = 0.0
    ks = [1 + i % 4 for i in range(len(queries))]
    bdf = spark.createDataFrame(
        [(i, base[i].tolist()) for i in range(len(base))], "item_id bigint, embedding array<double>"
    )
    qdf = spark.createDataFrame(
        [(1000 + i, queries[i].tolist(), ks[i]) for i in range(len(queries))],
        "query_id bigint, embedding array<double>, k int",
    )
    return base, queries, ks, bdf, qdf


def _brute(base, q, k):
    with np.errstate(invalid="ignore", divide="ignore"):
        sims = base @ q / (np.linalg.norm(base, axis=1) * np.linalg.norm(q))
    order = sorted((not np.isfinite(s), -s if np.isfinite(s) else 0.0, j) for j, s in enumerate(sims))[:k]
    return [(rank + 1, j, None if blank else round(-s, 9)) for rank, (blank, s, j) in enumerate(order)]


def _hits(df):
    got = {}
    for r in df.collect():
        sim = None if r.similarity is None else round(r.similarity, 9)
        got.setdefault(r.query_id, []).append((r.rank, r.item_id, sim))
    return {q: sorted(rows) for q, rows in got.items()}


def test_connected_components_long_chain_and_star(spark):
    from lumenvec.operators.components import connected_components

    chain = [(i, i + 1) for i in range(1000, 1299)]  # 300 vertices in a line, listed out of order
    chain = chain[::2] + chain[1::2]
    star = [(5000, 5000 + j) for j in range(1, 200)]  # one vertex linked to many
    pair = [(9, 7), (7, 9)]  # a repeated link in both directions
    edges = spark.createDataFrame(chain + star + pair, "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    want = {v: 1000 for v in range(1000, 1300)}
    want.update({v: 5000 for v in range(5000, 5200)})
    want.update({7: 7, 9: 7})
    assert got == want
