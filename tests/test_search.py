"""Exact top-k search against NumPy brute force, with ties, zero vectors and groups."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumenvec.operators.search import MATRIX_ROWS, keep_existing, nearest, score_all, sliced
from lumenvec.plans import search
from tests.helpers import brute_top_k, frame, getter


def test_probe_search_golden_case(spark):
    # The probe (1) is excluded; an equal vector stays; ties go to the lower key;
    # a zero vector ranks last with NULL; the orphan (99) never takes a place.
    comments = frame(spark, "comments", [(i, None, "q", f"c{i}", "x", None, False) for i in range(1, 7)])
    vectors = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 1.0]), (4, [2.0, 2.0]), (5, [-1.0, 0.0]),
         (6, [0.0, 0.0]), (99, [1.0, 0.0])],
        "comment_id bigint, embedding array<float>",
    ).withColumn("created_at", F.current_timestamp())
    t = getter({"comments": comments, "comment_embeddings": vectors})
    got = [(r.rank, r.id, None if r.similarity is None else round(r.similarity, 4))
           for r in search.similar_comments(t, k=10).orderBy("rank").collect()]
    assert got == [(1, 2, 1.0), (2, 3, 0.7071), (3, 4, 0.7071), (4, 5, -1.0), (5, 6, None)]
    assert search.probe(t).first().id == 1


@pytest.mark.parametrize("seed", [0, 1])
def test_nearest_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    n, dim = 400, 16
    mat = rng.integers(-2, 3, size=(n, dim)).astype(float)  # small integers make ties likely
    mat[5] = 0.0
    mat[7] = mat[3]
    items = {i: mat[i] for i in range(n)}
    queries = {100 + j: rng.integers(-2, 3, size=dim).astype(float) for j in range(6)}
    queries[200] = np.zeros(dim)
    idf = spark.createDataFrame([(int(k), v.tolist()) for k, v in items.items()], "item_id bigint, embedding array<float>").repartition(3)
    qdf = spark.createDataFrame([(int(k), v.tolist()) for k, v in queries.items()], "query_id bigint, embedding array<float>")
    got = {}
    for r in nearest(idf, qdf, 7).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.item_id, r.similarity))
    for qid, qv in queries.items():
        want = brute_top_k(items, qv, 7)
        have = sorted(got[qid])
        assert [h[1] for h in have] == [w[0] for w in want]
        for h, w in zip(have, want):
            assert (h[2] is None) == (w[1] is None)
            if w[1] is not None:
                assert abs(h[2] - w[1]) < 1e-9


def test_nearest_per_query_k_groups_and_self_exclusion(spark):
    items = spark.createDataFrame(
        [(1, [1.0, 0.0], "a"), (2, [0.9, 0.1], "a"), (3, [1.0, 0.0], "b"), (4, [0.0, 1.0], "b")],
        "item_id bigint, embedding array<float>, entity string",
    )
    queries = spark.createDataFrame(
        [(1, [1.0, 0.0], "a", 1), (3, [1.0, 0.0], "b", 5)],
        "query_id bigint, embedding array<float>, entity string, k int",
    )
    rows = nearest(items, queries, "k", group="entity", exclude_same_key=True).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.item_id) for r in rows] == [(1, 1, 2), (3, 1, 4)]


def test_length_mismatch_fails(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0, 0.0])], "item_id bigint, embedding array<float>")
    queries = spark.createDataFrame([(0, [1.0, 0.0])], "query_id bigint, embedding array<float>")
    with pytest.raises(Exception):
        nearest(items, queries, 3).collect()


def test_keep_existing_drops_orphans_either_way(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [1.0])], "k bigint, embedding array<float>")
    entity = spark.createDataFrame([(1,), (3,), (4,)], "id bigint")
    for limit in (0, 10):
        keys = sorted(r.k for r in keep_existing(vectors, "k", entity, "id", max_broadcast_keys=limit).collect())
        assert keys == [1, 3]


def test_score_all(spark):
    items = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, None)], "item_id bigint, embedding array<float>")
    q = spark.createDataFrame([(0, [1.0, 0.0])], "query_id bigint, embedding array<float>")
    got = {r.item_id: r.similarity for r in score_all(items, q).collect()}
    assert got == {1: pytest.approx(0.6), 2: None, 3: None}


def test_sf001_probe_search_matches_numpy(spark, sf001):
    import pyarrow.parquet as pq

    t = search_tables(spark, sf001)
    comments = set(pq.read_table(f"{sf001}/comments.parquet", columns=["id"]).column(0).to_pylist())
    emb = pq.read_table(f"{sf001}/comment_embeddings.parquet").to_pydict()
    items = {k: v for k, v in zip(emb["comment_id"], emb["embedding"]) if k in comments}
    probe = min(items)
    want = brute_top_k(items, items[probe], 3, exclude=probe)
    got = search.similar_comments(t).orderBy("rank").collect()
    assert [r.id for r in got] == [w[0] for w in want]


def search_tables(spark, folder):
    from lumenvec.plans.jobs import tables

    return tables(spark, folder)


def test_nearest_streams_queries_in_blocks(spark, monkeypatch):
    # Beyond the collect limit queries are streamed and scored in blocks; the result
    # must not depend on the block size.
    from lumenvec.operators import search as search_ops

    rng = np.random.default_rng(3)
    n, dim = 200, 8
    mat = rng.integers(-2, 3, size=(n, dim)).astype(float)
    items = {i: mat[i] for i in range(n)}
    queries = {1000 + j: rng.integers(-2, 3, size=dim).astype(float) for j in range(25)}
    idf = spark.createDataFrame([(int(k), v.tolist()) for k, v in items.items()], "item_id bigint, embedding array<float>")
    qdf = spark.createDataFrame([(int(k), v.tolist()) for k, v in queries.items()], "query_id bigint, embedding array<float>")
    monkeypatch.setattr(search_ops, "MAX_COLLECT_QUERIES", 5)
    got = {}
    for r in nearest(idf, qdf, 4, max_block_bytes=8 * dim * 3).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.item_id))
    assert set(got) == set(queries)
    for qid, qv in queries.items():
        assert [i for _, i in sorted(got[qid])] == [w[0] for w in brute_top_k(items, qv, 4)]


def test_large_batches_are_sliced_without_losing_rows():
    batches = [pa.RecordBatch.from_pydict({"id": list(range(n))}) for n in (5000, 0, 3)]
    parts = list(sliced(batches))
    assert max(p.num_rows for p in parts) <= MATRIX_ROWS
    assert [i for p in parts for i in p.column(0).to_pylist()] == [*range(5000), *range(3)]
