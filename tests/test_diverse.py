"""Picks that do not repeat each other, against a plain greedy search over all items."""

import numpy as np

from lumenvec.operators.diverse import _rivals, pick_diverse
from lumenvec.operators.encoders import TokenHashEncoder
from lumenvec.plans import search
from tests.helpers import cosine, frame, getter


def greedy(items: dict, query, k: int, weight: float):
    picks = []
    while len(picks) < min(k, len(items)):
        def score(key):
            overlap = max((cosine(items[key], items[p]) for p in picks), default=0.0)
            return round(weight * cosine(items[key], query) - (1 - weight) * overlap, 9)
        picks.append(min((key for key in items if key not in picks), key=lambda key: (-score(key), key)))
    return picks


def test_equals_greedy_search_over_all_items(spark):
    rng = np.random.default_rng(3)
    items = {"a": {}, "b": {}}
    for i in range(300):
        # Near copies around few directions: the first places by similarity repeat each other.
        vector = np.eye(8)[i % 8] * 3 + rng.integers(-1, 2, 8) + (i % 8 < 2) * np.r_[2, 2, np.zeros(6)]
        items["a" if i % 3 else "b"][i] = vector if vector.any() else np.ones(8)
    items["b"][1] = items["a"][1]  # both groups hold an item of this key
    queries = [(q, "ab"[q % 2], 1 + q % 7, [2.0, 2.0, *rng.integers(-1, 2, 6).astype(float).tolist()]) for q in range(12)]
    queries += [(50, "a", 3, [0.0] * 8), (51, "none", 3, [1.0] * 8), (52, "a", 0, [1.0] * 8), (53, "b", 150, [1.0] + [0.0] * 7)]
    item_rows = [(g, k, v.tolist()) for g, rows in items.items() for k, v in rows.items()]
    item_table = spark.createDataFrame(item_rows, "group string, item_id bigint, embedding array<float>").repartition(3)
    query_table = spark.createDataFrame(queries, "query_id bigint, group string, k int, embedding array<float>")
    asked = {q: v for q, _, _, v in queries}
    got: dict = {}
    for r in pick_diverse(item_table, query_table, max_block_bytes=6_000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.item_id)
        assert r.rank == len(got[r.query_id])
        assert abs(r.similarity - cosine(items[r.group][r.item_id], asked[r.query_id])) < 1e-9
    want = {q: greedy(items[g], v, k, 0.7) for q, g, k, v in queries if k and any(v) and g in items}
    assert got == want


def test_only_items_that_may_be_picked_are_ranked():
    scores = np.array([0.1, 0.5, 0.4999999999, 0.9, 0.2])
    assert _rivals(scores, np.array([0.8, 0.5]), 2).tolist() == [1, 2, 3]
    assert _rivals(scores, np.array([0.8]), 2).tolist() == [0, 1, 2, 3, 4]


def test_picks_are_the_same_from_small_batches(spark):
    rng = np.random.default_rng(4)
    items = {i: np.append(rng.integers(0, 3, 4), 1.0) for i in range(90)}  # many equal scores
    table = spark.createDataFrame([("a", i, v.tolist()) for i, v in items.items()], "group string, item_id bigint, embedding array<float>")
    query = spark.createDataFrame([(1, "a", 6, [2.0, 1.0, 0.0, 1.0, 1.0])], "query_id bigint, group string, k int, embedding array<float>")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = [r.item_id for r in pick_diverse(table.repartition(2), query).orderBy("rank").collect()]
    finally:
        spark.conf.set(size, before)
    assert got == greedy(items, [2.0, 1.0, 0.0, 1.0, 1.0], 6, 0.7)


def test_context_holds_texts_and_skips_copies(spark):
    encoder = TokenHashEncoder()
    said = {1: "too much homework", 2: "too much homework", 3: "homework was graded late", 4: None}
    comments = frame(spark, "comments", [(i, None, "Workload?", text, "x", None, i == 2) for i, text in said.items()])
    vectors = [(i, [float(x) for x in v], None) for i, v in zip([1, 2, 3, 9], encoder.load()([said[1], said[2], said[3], said[1]]))]
    tables = {"comments": comments, "comment_embeddings": frame(spark, "comment_embeddings", vectors + [(4, [0.0] * 384, None)])}
    for name in ("ratings", "instructors", "courses", "course_instructors", "rating_embeddings", "instructor_embeddings", "course_embeddings"):
        tables[name] = frame(spark, name, [])
    requests = spark.createDataFrame([(7, "too much homework", "comments", 3), (8, "", "comments", 3)], "request_id bigint, query_text string, entity string, k int")
    rows = search.answer_context(getter(tables), requests, encoder).orderBy("rank").collect()
    # The copy shares the first pick's similarity of 1, and so scores 0.7 - 0.3.
    assert sorted(r.item_id for r in rows) == [1, 2, 3] and {r.request_id for r in rows} == {7}
    assert rows[0].item_id == 1 and rows[0].text == "Question: Workload?. Comment: too much homework. Category: x"
