"""The stream jobs over tables that are single files and over tables that are folders."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from lumenvec.operators.search import nearest
from lumenvec.plans import jobs


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    """The same tables, each written as a folder of two part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf0001):
        table = spark.read.parquet(os.path.join(sf0001, name))
        table.repartition(2).write.parquet(str(root / name))
    return str(root)


@pytest.mark.parametrize("job", [jobs.stream_text_search, jobs.stream_vector_log_merge, jobs.stream_refresh_comments])
def test_same_rows_from_files_and_folders(spark, sf0001, folder_tables, job):
    started = dt.datetime.now(dt.timezone.utc)
    single, parts = job(spark, sf0001), job(spark, folder_tables)
    names = [c for c in single.columns if c not in ("created_at", "embedding", "similarity")]
    rows = lambda df: sorted(map(repr, df.select(*names).collect()))
    assert rows(single) == rows(parts)
    if "created_at" in single.columns:
        new = F.col("created_at") >= F.lit(started)
        assert single.where(new).count() == parts.where(new).count() > 0


def test_written_time_does_not_depend_on_the_local_zone(spark, sf0001, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        began = time.time()
        latest = jobs.upsert_embeddings(spark, sf0001).select(F.max(F.unix_micros("created_at")).alias("t")).first()["t"] / 1e6
        assert began - 1 <= latest <= time.time() + 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_query_without_vector_scores_null(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "item_id long, embedding array<float>")
    query = spark.createDataFrame([(9, None)], "query_id long, embedding array<float>")
    assert [(r["item_id"], r["similarity"]) for r in nearest(items, query, 3).orderBy("rank").collect()] == [(1, None), (2, None)]
