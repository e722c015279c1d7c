"""Moving a store to another encoder: all at once, after any stop, and never mixed."""

import datetime as dt
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lumenvec.operators.encoders import TokenHashEncoder
from lumenvec.plans import refresh
from lumenvec.plans.encode_once import encoder_name
from lumenvec.plans.encoder_switch import search_store, switch_encoder
from lumenvec.sources.store import TableStore
from tests.test_store_changes import _store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
COMMENTS = [(1, "good", False), (2, "good", None), (3, "bad", False), (4, None, True)]


class LoggingEncoder:
    """Made-up encoder that notes its texts in a file and fails on one of them."""

    dim = 3

    def __init__(self, log):
        self.log = str(log)

    def cache_key(self):
        return "logging"

    def load(self):
        def encode(texts):
            if any("bad" in t for t in texts):
                raise RuntimeError("made-up failure")
            with open(self.log, "a") as out:
                out.writelines(f"{t}\n" for t in texts)
            return np.array([[len(t), 1.0, 2.0] for t in texts], np.float32)

        return encode


class StoppingStore(TableStore):
    """Stops the run before its n-th commit."""

    left = 0

    def write_together(self, *args, **options):
        if self.left == 0:
            raise KeyboardInterrupt
        self.left -= 1
        super().write_together(*args, **options)


def test_switch_survives_stops(spark, tmp_path):
    old = [(1, [1.0, 0.0], None), (99, [1.0, 0.0], None)]
    store = _store(spark, tmp_path / "store", COMMENTS, old, kind=StoppingStore)
    encoder = LoggingEncoder(tmp_path / "log")
    for stops in range(40):
        store.left = 3  # a few more steps each time
        store.refresh()
        try:
            result = switch_encoder(store, encoder, AT, max_attempts=2, retry_delay=0.0)
            break
        except KeyboardInterrupt:
            # Until the switch, searches see the old vectors and nothing else.
            assert encoder_name(store) is None
            assert sorted(r.comment_id for r in store.read("comment_embeddings").collect()) == [1, 99]
    assert stops > 3
    rows = {(r.entity, r.item_id): r for r in result.collect()}
    assert sorted(rows) == [("comments", 1), ("comments", 2), ("comments", 4), ("courses", 7), ("courses", 8),
                            ("instructors", 1), ("instructors", 2), ("ratings", 1)]
    assert {(r.encoder, len(r.embedding)) for r in rows.values()} == {("logging", 3)}
    assert {r.id: r.embedding_needed for r in store.read("comments").collect()} == {1: False, 2: False, 3: True, 4: False}
    assert {r.entity: (r.found, r.stored) for r in store.read("switch_report").collect()}["comments"] == (4, 3)
    texts = (tmp_path / "log").read_text().splitlines()
    assert len(texts) == len(set(texts)) == 7

    # A further call with the same run time changes nothing.
    assert result.exceptAll(switch_encoder(store, encoder, AT)).isEmpty()


def test_other_encoders_are_refused(spark, tmp_path):
    store = _store(spark, tmp_path, [(1, "good", None), (2, "fine", False)])
    first, second = TokenHashEncoder(8), TokenHashEncoder(16)
    refresh.refresh_selected(store, first, AT, only=["comments"])
    assert encoder_name(store) == "token-hash-8"
    store.write("comments", store.read("comments").withColumn("embedding_needed", F.lit(True)))
    later = AT + dt.timedelta(days=1)
    failed = refresh.refresh_selected(store, second, later, only=["comments"]).collect()[0]
    assert "token-hash-8" in failed.error and failed.processed == 0
    requests = spark.createDataFrame([(1, "comments", "good", 2)], "request_id bigint, entity string, query_text string, k int")
    with pytest.raises(ValueError, match="token-hash-8"):
        search_store(store, requests, second)
    switch_encoder(store, second, later)
    assert search_store(store, requests, second).count() == 2
    with pytest.raises(ValueError, match="token-hash-16"):
        search_store(store, requests, first)
