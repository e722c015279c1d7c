"""Small changes to a store: what they write, and what a refresh does with rows that change."""

import datetime as dt
import os
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lumenvec.plans import imports, presets, refresh, sync
from lumenvec.plans.lasting_index import LastingIndex
from lumenvec.sources.store import TableStore
from tests.helpers import frame, getter

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T1 = dt.datetime(2026, 1, 1, 12)
VECTORS = "{} bigint, embedding array<float>, created_at timestamp"


class CountingEncoder:
    """Made-up encoder that notes every text it gets in a file."""

    dim = 2

    def __init__(self, log):
        self.log = str(log)

    def cache_key(self):
        return f"counting {self.log}"

    def load(self):
        def encode(texts):
            with open(self.log, "a") as out:
                out.writelines(f"{t}\n" for t in texts)
            return np.array([[len(t), 1.0] for t in texts], np.float32)

        return encode


def _store(spark, root, comments, vectors=(), kind=TableStore):
    """A store with made-up comments (id, text, flag) and one row of each other entity."""
    empty = lambda key: spark.createDataFrame([], VECTORS.format(key))
    tables = {
        "comments": frame(spark, "comments", [(i, 10, "q", text, "c", None, flag) for i, text, flag in comments]),
        "comment_embeddings": spark.createDataFrame(list(vectors), VECTORS.format("comment_id")),
        "ratings": frame(spark, "ratings", [(1, None, "q", "c", None, False)]),
        "instructors": frame(spark, "instructors", [(1, "Ann", False), (2, "", False)]),
        "courses": frame(spark, "courses", [(7, "CS1", "Intro", "CS", "001", "Fall", 2024, 9, 8, False), (8, "CS2", "More", "CS", "001", "Fall", 2024, 9, 8, False)]),
        "course_instructors": frame(spark, "course_instructors", [(1, 7), (2, 8)]),
        "rating_embeddings": empty("rating_id"), "instructor_embeddings": empty("instructor_id"), "course_embeddings": empty("course_id"),
    }
    for name in ("instructors", "courses", "course_instructors"):
        tables[f"{name}_before"] = tables[name].drop("embedding_needed")
    return kind(spark, str(root), source=getter(tables))


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _flags(store, name="comments"):
    return {r["id"]: r["embedding_needed"] for r in store.read(name).collect()}


def test_a_course_whose_only_instructor_has_an_empty_name(spark, tmp_path):
    store = _store(spark, tmp_path, [])
    texts = {r["id"]: r["text"] for r in presets.COURSES.texts(store.read, rows=store.read("courses")).collect()}
    assert texts[8] == "Course code: CS2 Course name: More. Subject: CS. Section: 001. Term: Fall 2024. Enrollment: 9 students, 8 responses. Instructors: None"
    assert texts[7].endswith("Instructors: Ann")


def test_each_text_is_encoded_once_across_rows_and_runs(spark, tmp_path):
    encoder = CountingEncoder(tmp_path / "calls")
    comments = [(1, "same", True), (2, "same", None), (3, "other", True), (9000, "far", False)]
    store = _store(spark, tmp_path / "store", comments, [(9000, [5.0, 5.0], T1), (3, [5.0, 5.0], T1)])
    assert refresh.refresh_entity(store, presets.COMMENTS, encoder, T1) == (3, 3)
    assert len(open(encoder.log).readlines()) == 2
    # Only flags were written beside the comments, and no text.
    assert store.path("comments") is None
    assert store.read_whole("comments_patch_embedding_needed").columns == ["id", "embedding_needed"]
    assert _flags(store) == {1: False, 2: False, 3: False, 9000: False}

    before = _files(f"{store.root}/comment_embeddings/ranges")
    store.patch("comments", spark.createDataFrame([(1, True)], "id bigint, embedding_needed boolean"), "id", "embedding_needed")
    assert refresh.refresh_entity(store, presets.COMMENTS, encoder, T1 + dt.timedelta(days=1)) == (1, 1)
    assert len(open(encoder.log).readlines()) == 2
    after = _files(f"{store.root}/comment_embeddings/ranges")
    assert before.items() <= after.items()
    assert ["range_start=0" in f for f in after.keys() - before.keys()] == [True]
    vectors = {r["comment_id"]: (r["embedding"][1], r["created_at"]) for r in store.read("comment_embeddings").collect()}
    assert vectors == {1: (1.0, T1 + dt.timedelta(days=1)), 2: (1.0, T1), 3: (1.0, T1), 9000: (5.0, T1)}


def test_a_row_edited_during_a_refresh_stays_pending(spark, tmp_path):
    class EditedStore(TableStore):
        def upsert(self, name, rows, key, tag=None):
            super().upsert(name, rows, key, tag)
            edited = F.when(F.col("id") == 2, "edited meanwhile").otherwise(F.col("comment_text"))
            self.write("comments", self.read("comments").withColumn("comment_text", edited))

    store = _store(spark, tmp_path, [(1, "a", True), (2, "b", True), (3, "c", False)], kind=EditedStore)
    assert refresh.refresh_entity(store, presets.COMMENTS, CountingEncoder(tmp_path / "calls"), T1) == (2, 2)
    assert _flags(store) == {1: False, 2: True, 3: False}


def test_a_sync_stopped_at_any_change_ends_like_a_whole_one(spark, tmp_path):
    class StoppingStore(TableStore):
        """Stops after each change of a table, as a crash would (made up for the test)."""

        left = 0

        def write(self, name, df, partition_by=None, tag=None):
            out = super().write(name, df, partition_by, tag)
            if not name.startswith("_"):
                self.left -= 1
                if self.left == 0:
                    raise KeyboardInterrupt(name)
            return out

    comments = [(1, "a", True), (2, "b", False), (3, "c", False)]
    vectors = [(2, [1.0, 2.0], T1), (3, [0.0, 0.0], T1), (77, [1.0, 1.0], T1)]
    encoder = CountingEncoder(tmp_path / "calls")

    def state(store):
        rows = {s.name: sorted((r[0], *r["embedding"]) for r in store.read(s.vector_table).collect()) for s in presets.ENTITIES}
        return rows, {s.name: _flags(store, s.name) for s in presets.ENTITIES}

    whole = _store(spark, tmp_path / "whole", comments, vectors)
    sync.sync(whole, encoder, T1, dim=2)
    assert {r[0] for r in whole.read("comment_embeddings").collect()} == {1, 2, 3}
    stopped = _store(spark, tmp_path / "stopped", comments, vectors, StoppingStore)
    stops = []
    for left in (3, 6, 5, 0):
        stopped.left = left
        try:
            sync.sync(stopped, encoder, T1, dim=2)
        except KeyboardInterrupt as stop:
            stops.append(str(stop))
        stopped.refresh()
    assert len(stops) == 3
    assert state(stopped) == state(whole)


def test_removed_rows_cost_no_rewrite_of_their_own(spark, tmp_path):
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "id bigint, value string")
    store = TableStore(spark, str(tmp_path), source=lambda name: rows(*((i, "old") for i in range(0, 20_000, 1000))))
    found = lambda: {r["id"]: r["value"] for r in TableStore(spark, str(tmp_path), source=store._source).read("things").collect()}
    expected = {i: "old" for i in range(0, 20_000, 1000)}
    for gone, new in (((1000, 2000, 7), (2000, "back")), ((2000, 9000), (1, "new")), ((1,), (19_000, "last"))):
        before = _files(f"{tmp_path}/things")
        for key in gone:
            store.delete("things", rows((key, None)), "id")
            expected.pop(key, None)
        assert _files(f"{tmp_path}/things") == before
        assert found() == expected
        store.upsert("things", rows(new), "id")
        expected[new[0]] = new[1]
        assert found() == expected


def test_import_keeps_rows_that_changed_since_the_export(spark, tmp_path):
    store = _store(spark, tmp_path, [(1, "a", True), (2, "b", False), (3, "new text", True), (4, "d", None)], [(3, [9.0, 9.0], T1)])
    text = "Question: q. Comment: {}. Category: c".format
    rows = [(1, text("a"), [1.0, 0.0]), (2, text("b"), [1.0, 0.0]), (3, text("old text"), [1.0, 0.0]), (4, text("d"), [1.0]), (5, text("e"), [1.0, 0.0])]
    reply = spark.createDataFrame([("comments", *r) for r in rows], "entity string, item_id bigint, text string, embedding array<float>")
    for day, first in ((0, "stored"), (1, "not_pending")):
        found = {r["item_id"]: (r["outcome"], r["embedding"]) for r in imports.import_vectors(store, reply, T1 + dt.timedelta(days=day), dim=2).collect()}
        assert found == {1: (first, [1.0, 0.0]), 2: ("not_pending", None), 3: ("edited", [9.0, 9.0]), 4: ("quarantined", None), 5: ("deleted", None)}
        assert _flags(store) == {1: False, 2: False, 3: True, 4: None}
        assert [r["id"] for r in store.read("import_quarantine").collect()] == [4]


@pytest.mark.parametrize("probes", [6])
def test_lasting_index_finds_neighbours_without_training_again(spark, tmp_path, monkeypatch, probes):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 16))
    vectors = {i: (centers[i % 12] + 0.4 * rng.normal(size=16)).astype(np.float32) for i in range(600)}
    rows = lambda ids: spark.createDataFrame([(i, vectors[i].tolist()) for i in ids], "id bigint, embedding array<float>")
    store = TableStore(spark, str(tmp_path))
    index = LastingIndex(store, "index", "id")
    index.build(rows(range(500)))
    monkeypatch.setattr("lumenvec.plans.lasting_index.build_index", None)
    vectors[3] = vectors[4] * 2
    index = LastingIndex(TableStore(spark, str(tmp_path)), "index", "id")
    index.put(rows([3, *range(500, 600)]))
    index.remove(spark.createDataFrame([(5,), (9999,)], "id bigint"))
    del vectors[5]
    found = {}
    for r in index.search(rows(range(0, 600, 10)), "id", 10, exclude_same_key=True, probes=probes).collect():
        found.setdefault(r["id"], {})[r["neighbor_id"]] = r["similarity"]
    keys = np.array(list(vectors))
    units = np.array([v / np.linalg.norm(v) for v in vectors.values()], float)
    hits = []
    for i, got in found.items():
        scores = units @ units[keys == i][0]
        best = [k for k in keys[np.argsort(-scores, kind="stable")].tolist() if k != i][:10]
        hits.append(len(set(best) & got.keys()) / 10)
        assert all(abs(scores[keys == k][0] - s) < 1e-6 for k, s in got.items())
    assert len(found) == 60 and np.mean(hits) >= 0.9


def test_lasting_index_tells_vectors_with_one_large_value_apart(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = np.column_stack((np.full(300, 500.0), rng.normal(size=(300, 8)))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, embedding array<float>")
    index = LastingIndex(TableStore(spark, str(tmp_path)), "index", "id")
    index.build(rows)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for r in index.search(rows.where("id >= 290"), "id", 1, exclude_same_key=True, probes=300).collect():
        scores = units @ units[r["id"]]
        scores[r["id"]] = -1
        assert r["neighbor_id"] == scores.argmax()
