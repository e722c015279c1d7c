"""Refresh runs: flags, upserts, failures that stay pending, resuming after a stop."""

import datetime as dt
import os
import sys
import tempfile

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lumenvec.plans import presets, refresh
from lumenvec.sources.store import TableStore
from tests.helpers import frame, getter

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2026, 1, 1, 12, 0, 0)


class FlakyEncoder:
    """Made-up encoder: multi-row calls with a marked text fail; 'slow' texts fail once
    as single calls, 'bad' texts always."""

    dim = 4

    def cache_key(self):
        return "flaky-refresh"

    def load(self):
        calls = {}

        def encode(texts):
            if len(texts) > 1 and any(("slow" in t or "bad" in t) for t in texts):
                raise RuntimeError("batch failed")
            if len(texts) == 1:
                calls[texts[0]] = calls.get(texts[0], 0) + 1
                if "bad" in texts[0] or ("slow" in texts[0] and calls[texts[0]] < 2):
                    raise RuntimeError("row failed")
            return np.full((len(texts), 4), 2.0, dtype=np.float32)

        return encode


class OkEncoder(FlakyEncoder):
    def cache_key(self):
        return "ok-refresh"

    def load(self):
        return lambda texts: np.full((len(texts), 4), 2.0, dtype=np.float32)


def _tables(spark):
    # Made-up comments covering every flag/vector combination of one refresh.
    comments = frame(spark, "comments", [
        (1, 10, "q", "ok1", "c", None, True),
        (2, 10, "q", "ok2", "c", None, None),
        (3, 10, "q", "ok3", "c", None, False),
        (4, 10, "q", "ok4", "c", None, False),
        (5, 10, "q", "slow5", "c", None, True),
        (6, 10, "q", "bad6", "c", None, True),
        (7, 10, "q", "bad7", "c", None, None),
    ])
    old = [1.0, 0.0, 0.0, 0.0]
    vectors = spark.createDataFrame(
        [(2, old, T0), (3, old, T0), (6, old, T0), (99, old, T0)],
        "comment_id bigint, embedding array<float>, created_at timestamp",
    )
    return getter({"comments": comments, "comment_embeddings": vectors})


def _state(store):
    flags = {r.id: r.embedding_needed for r in store.read("comments").collect()}
    vecs = {r.comment_id: (r.embedding[0], r.created_at) for r in store.read("comment_embeddings").collect()}
    return flags, vecs


def test_refresh_table_of_cases(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-"), source=_tables(spark))
    found, processed = refresh.refresh_entity(store, presets.COMMENTS, FlakyEncoder(), T1, retry_delay=0.0)
    assert (found, processed) == (5, 3)
    flags, vecs = _state(store)
    assert flags == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True, 7: None}
    assert vecs == {1: (2.0, T1), 2: (2.0, T1), 3: (1.0, T0), 5: (2.0, T1), 6: (1.0, T0), 99: (1.0, T0)}
    again = refresh.refresh_entity(store, presets.COMMENTS, FlakyEncoder(), T1.replace(hour=13), retry_delay=0.0)
    assert again == (2, 0)
    assert _state(store) == (flags, vecs)


class StoppingStore(TableStore):
    """Fails its n-th write of one table, as a crash would (made up for the test)."""

    def __init__(self, spark, root, source, table, nth=1):
        super().__init__(spark, root, source)
        self.table, self.left = table, nth

    def write(self, name, df, partition_by=None, tag=None):
        if name == self.table or name.rsplit("/", 1)[-1].startswith(self.table):
            self.left -= 1
            if self.left == 0:
                raise KeyboardInterrupt(f"stopped at {name}")
        return super().write(name, df, partition_by, tag)


@pytest.mark.parametrize("stops", [("encoded-00000",), ("comment_embeddings",), ("comments",),
                                   ("texts", "comment_embeddings", "comments")])
def test_resume_equals_one_uninterrupted_run(spark, stops):
    source = _tables(spark)
    clean = TableStore(spark, tempfile.mkdtemp(prefix="clean-"), source=source)
    refresh.refresh_entity(clean, presets.COMMENTS, OkEncoder(), T1)
    root = tempfile.mkdtemp(prefix="resume-")
    for table in stops:
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_entity(StoppingStore(spark, root, source, table), presets.COMMENTS, OkEncoder(), T1)
    resumed = TableStore(spark, root, source=source)
    refresh.refresh_entity(resumed, presets.COMMENTS, OkEncoder(), T1)
    assert _state(resumed) == _state(clean)
    keys = [r.comment_id for r in resumed.read("comment_embeddings").collect()]
    assert len(keys) == len(set(keys))


def test_a_finished_layer_is_not_written_again(spark):
    source, root = _tables(spark), tempfile.mkdtemp(prefix="layer-")
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_entity(StoppingStore(spark, root, source, "comment_embeddings"), presets.COMMENTS, OkEncoder(), T1)
    layers = lambda: {name for name in os.listdir(f"{root}/comment_embeddings/ranges") if name.startswith("layer=")}
    first = layers()
    store = TableStore(spark, root, source=source)
    refresh.refresh_entity(store, presets.COMMENTS, OkEncoder(), T1)
    assert len(first) == 1 and layers() == first
    assert _state(store)[1] == {i: (2.0, T1) for i in (1, 2, 5, 6, 7)} | {3: (1.0, T0), 99: (1.0, T0)}

    # A layer made before the table changed is of no use.
    with pytest.raises(KeyboardInterrupt):
        StoppingStore(spark, root, source, "comment_embeddings").upsert("comment_embeddings", _vector(spark, 1, 5.0), "comment_id", tag="late")
    store.upsert("comment_embeddings", _vector(spark, 2, 6.0), "comment_id")
    again = TableStore(spark, root, source=source)
    again.upsert("comment_embeddings", _vector(spark, 1, 5.0), "comment_id", tag="late")
    vectors = _state(again)[1]
    assert (vectors[1][0], vectors[2][0]) == (5.0, 6.0)


def _vector(spark, key, value):
    return spark.createDataFrame([(key, [value] * 4, T1)], "comment_id bigint, embedding array<float>, created_at timestamp")


def test_refresh_selected_reports_failures_and_totals(spark):
    t = _tables(spark)
    frames = {n: t(n) for n in ("comments", "comment_embeddings")}
    frames["ratings"] = frame(spark, "ratings", [(1, None, "q", "c", None, True)])
    frames["rating_embeddings"] = spark.createDataFrame([], "rating_id bigint, embedding array<float>, created_at timestamp")
    store = TableStore(spark, tempfile.mkdtemp(prefix="selected-"), source=getter(frames))
    reports = []
    out = refresh.refresh_selected(store, OkEncoder(), T1, only=["comments", "ratings", "instructors"],
                                   report=lambda s: reports.append(1))
    rows = {r.entity: (r.found, r.processed, r.error) for r in out.collect()}
    assert rows["comments"] == (5, 5, None)
    assert rows["ratings"] == (1, 1, None)
    assert rows["instructors"][:2] == (0, 0) and rows["instructors"][2]
    assert rows["total"] == (6, 6, None)
    assert reports == [1]


def test_rebuild_flags_everything_first_and_keeps_orphans(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="rebuild-"), source=_tables(spark))
    refresh.flag_everything(store, [presets.COMMENTS])
    assert all(r.embedding_needed for r in store.read("comments").collect())
    found, processed = refresh.refresh_entity(store, presets.COMMENTS, OkEncoder(), T1)
    assert (found, processed) == (7, 7)
    keys = {r.comment_id for r in store.read("comment_embeddings").collect()}
    assert 99 in keys and len(keys) == 8
