"""Streams give the batch results, once each, also after a restart from the checkpoint."""

import os
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lumenvec.operators import vector_log
from lumenvec.operators.encoders import TokenHashEncoder
from lumenvec.operators.upsert import upsert
from lumenvec.plans import jobs, presets, refresh, search
from lumenvec.plans.jobs import tables
from lumenvec.sources.store import TableStore
from lumenvec.streaming.refresh_stream import _run, log_merge_stream, read_stream, refresh_stream, search_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split(src: str, name: str, parts: int, reverse: bool = False) -> str:
    """Copy a table into a new folder as ``parts`` files, to arrive as separate batches."""
    folder = tempfile.mkdtemp(prefix=f"arrivals-{name}-")
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks.reverse()
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_stream_search_equals_batch_and_survives_restart(spark, sf001):
    t = tables(spark, sf001)
    enc = TokenHashEncoder(384)
    want = sorted(tuple(r) for r in search.batch_search(t, t("search_requests"), enc).collect())
    arrivals = _split(f"{sf001}/search_requests.parquet", "requests", 3, reverse=True)
    root = tempfile.mkdtemp(prefix="stream-search-")
    first = search_stream(read_stream(spark, arrivals, "search_requests"), t, enc, f"{root}/out", f"{root}/ck")
    again = search_stream(read_stream(spark, arrivals, "search_requests"), t, enc, f"{root}/out", f"{root}/ck")
    got = sorted(tuple(r) for r in again.select("request_id", "rank", "entity", "item_id", "similarity").collect())
    assert got == want
    assert first.count() == len(want)


def test_stream_refresh_equals_batch_refresh(spark, sf001):
    t = tables(spark, sf001)
    enc = TokenHashEncoder(384)
    arrivals = _split(f"{sf001}/comments.parquet", "comments", 4, reverse=True)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-refresh-"), source=t)
    ck = f"{store.root}/_ck"
    out = refresh_stream(read_stream(spark, arrivals, "comments"), store, enc, ck, retry_delay=0.0)
    batch = TableStore(spark, tempfile.mkdtemp(prefix="batch-refresh-"), source=t)
    refresh.refresh_entity(batch, presets.COMMENTS, enc, refresh_time())
    a = {r.comment_id: r.embedding for r in out.collect()}
    b = {r.comment_id: r.embedding for r in batch.read("comment_embeddings").collect()}
    assert a == b
    pending = [r.id for r in store.read("comments").collect() if r.embedding_needed is not False]
    assert pending == []
    # A restart from the checkpoint finds nothing new and encodes nothing twice.
    again = refresh_stream(read_stream(spark, arrivals, "comments"), TableStore(spark, store.root, source=t), enc, ck)
    assert {r.comment_id: r.embedding for r in again.collect()} == a


def refresh_time():
    import datetime as dt

    return dt.datetime(2026, 1, 1)


def test_log_merge_stream_never_regresses(spark, sf001):
    t = tables(spark, sf001)
    arrivals = _split(f"{sf001}/comment_vector_log.parquet", "log", 5, reverse=True)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-merge-"), source=t)
    out = log_merge_stream(read_stream(spark, arrivals, "comment_vector_log"), store, f"{store.root}/_ck", f"{store.root}/q")
    chosen = vector_log.chosen(t("comment_vector_log")).select("comment_id", "embedding", F.lit(None).cast("timestamp").alias("created_at"))
    want = {r.comment_id: r.embedding for r in upsert(t("comment_embeddings"), chosen, "comment_id").collect()}
    got = {r.comment_id: r.embedding for r in out.collect()}
    assert got == want
    keys = [r.comment_id for r in out.collect()]
    assert len(keys) == len(set(keys))


def test_small_files_are_stored_in_one_batch(spark, tmp_path):
    rows = [(i, "comments", f"made-up request {i}", 3) for i in range(6)]
    table = spark.createDataFrame(rows, "request_id bigint, entity string, query_text string, k int")
    table.repartition(3).write.parquet(f"{tmp_path}/requests")
    stream = read_stream(spark, f"{tmp_path}/requests", "search_requests", bytes_per_trigger=jobs.STREAMED)
    batches = []
    _run(stream, lambda batch, _: batches.append(batch.count()), f"{tmp_path}/checkpoint")
    assert batches == [6]
