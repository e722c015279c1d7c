"""Jobs on a lasting store: repeated refreshes, vector sync, and merges by key range."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lumenvec.operators.encoders import TokenHashEncoder
from lumenvec.plans import jobs
from lumenvec.plans.presets import ENTITIES
from lumenvec.operators.upsert import upsert_within
from lumenvec.sources.ranges import RangeTable
from lumenvec.sources.store import TableStore

T1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
ENCODER = TokenHashEncoder(384)


def test_a_second_refresh_stores_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    first = jobs.refresh_comments(spark, sf0001, store_root=root, encoder=ENCODER, run_at=T1)
    pending = jobs.comment_texts(spark, sf0001).count()
    assert first.where(F.col("created_at") == F.lit(T1)).count() == pending > 0
    later = T1 + dt.timedelta(days=1)
    second = jobs.refresh_comments(spark, sf0001, store_root=root, encoder=ENCODER, run_at=later)
    assert second.where(F.col("created_at") == F.lit(later)).count() == 0
    assert second.exceptAll(first).count() == 0 and second.count() == first.count()
    report = TableStore(spark, root).read("refresh_report").where("entity = 'comments'").collect()
    assert [(r.found, r.processed) for r in report] == [(0, 0)]


def test_sync_leaves_one_good_vector_per_row(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    got = jobs.sync_vector_store(spark, sf0001, store_root=root, encoder=ENCODER, run_at=T1)
    table = jobs.tables(spark, sf0001)
    for spec in ENTITIES:
        ids = sorted(r[0] for r in table(spec.name).select("id").collect())
        assert sorted(r[0] for r in got.where(F.col("entity") == spec.name).select("item_id").collect()) == ids
    flagged = {(r.entity, r.id) for r in jobs.cascade_reflag(spark, sf0001).where("embedding_needed").collect()}
    renewed = {(r.entity, r.item_id) for r in got.where(F.col("created_at") == F.lit(T1)).collect()}
    assert flagged <= renewed
    store = jobs.store_for(spark, sf0001, "sync", root)
    assert all(store.read(s.name).where("embedding_needed").count() == 0 for s in ENTITIES)
    jobs.sync_vector_store(spark, sf0001, store_root=root, encoder=ENCODER, run_at=T1 + dt.timedelta(days=1))
    again = {r.entity: r.found for r in TableStore(spark, root).read("sync_report").collect()}
    assert again["instructors"] == again["courses"] == 0


def _files(folder):
    return {
        os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
        for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")
    }


def test_merge_rewrites_only_touched_ranges(spark, tmp_path):
    ranges = RangeTable(TableStore(spark, str(tmp_path)), "things", "id", width=10)
    ranges.create(spark.createDataFrame([(i, "old") for i in range(-5, 35)], "id bigint, value string"))
    before = _files(ranges.folder)
    assert len(before) == 5  # one file for each of -10, 0, 10, 20 and 30
    changes = spark.createDataFrame(
        [(1, 12, "a"), (3, 12, "c"), (2, 12, "b"), (4, 47, "new")], "change_id bigint, id bigint, value string"
    )
    layer = ranges.merge(changes, order="change_id")
    after = _files(ranges.folder)
    assert before.items() <= after.items() and len(after) == 7
    rows = {r.id: r.value for r in ranges.read().collect()}
    assert rows == {i: "old" for i in range(-5, 35)} | {12: "c", 47: "new"}
    assert {r.range_start for r in ranges.read().where(F.col("layer") == layer).collect()} == {10, 40}
    assert ranges.merge(changes, order="change_id") is None
    assert _files(ranges.folder) == after


def test_first_change_writes_the_table_once_and_shuffles_it_once(spark, tmp_path):
    rows = spark.createDataFrame([(i, "old") for i in range(25)], "id bigint, value string")
    for kind, expected in (("upsert", {**{i: "old" for i in range(25)}, 3: "new", 90: "new"}), ("delete", {i: "old" for i in range(25) if i != 3})):
        store = TableStore(spark, str(tmp_path / kind), source=lambda name: rows)
        ranges = RangeTable(store, "things", "id", width=10)
        changes = spark.createDataFrame([(3, "new"), (90, "new")], "id bigint, value string")
        ranges.change(*((changes,) if kind == "upsert" else (None, changes)))
        assert {r.id: r.value for r in store.read("things").collect()} == expected
        assert len({f.split("layer=")[1].split("/")[0] for f in map(str, _files(ranges.folder))}) == 1
    merged = upsert_within(rows.withColumn("part", F.lit(1)), changes.withColumn("part", F.lit(1)), "id", "part")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
