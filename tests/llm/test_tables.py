"""Top-k search, source mixing, WARC archives, shard tables and URL rules on small invented rows."""

import numpy as np
import pytest
from pyarrow import fs

from lumenvec.llm.shard_table import SHARDS, fill_table, place
from lumenvec.llm.source_mix import apportion, mix_sources
from lumenvec.llm.threshold_search import SortedLists, integer_vectors, top_by_product
from lumenvec.llm.url_filter import judge_urls
from lumenvec.llm.warc import read_archives, records_in_range, write_archives
from lumenvec.session import new_run_dir


def test_threshold_search_equals_full_scan():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 5, (700, 6))
    vectors[100:300] = vectors[100]
    ids = rng.permutation(700)
    lists = SortedLists(ids, vectors)
    for i in [*range(0, 700, 23), 100]:
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        got = lists.top(vectors[i], 5, ids[i])
        assert got[0].tolist() == ids[best].tolist() and got[1].tolist() == scores[best].tolist()


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (None, [1.0, 1.0]), (2, [0.5, 0.5])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in top_by_product(vectors, vectors, 5).orderBy("query_id").collect()] == [(1, 1, 2, 256 * 128 + 128 * 128), (2, 1, 1, 256 * 128 + 128 * 128)]


def test_apportionment_equals_highest_quotients(spark):
    shares = [53.0, 24.0, 23.0, 0.0, 7.5, 7.5, 1.0]
    frame = spark.createDataFrame([(0, i, s) for i, s in enumerate(shares)], "g int, unit int, share double")
    for seats in (0, 1, 3, 10, 101):
        quotients = sorted((-s / (2 * j + 1), i, j) for i, s in enumerate(shares) for j in range(seats) if s)[:seats]
        expected = [sum(q[1] == i for q in quotients) for i in range(len(shares))]
        got = apportion(frame.selectExpr("*", f"{seats}L as seats"), ["g"], "unit", "share", "seats").orderBy("unit").collect()
        assert [r["quota"] for r in got] == expected


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (20 + i % 7), s) for i, s in enumerate(["a"] * 10 + ["b"] * 200 + ["c"] * 100 + [None] * 60)] + [(900, None, "b"), (901, "", None)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 64).all()
    assert by_source["target"]["a"] == 3 * by_source["size"]["a"]
    assert by_source["target"].sum() == pytest.approx(found["size"].sum())


def test_archives_round_trip_in_ranges_of_any_length(spark):
    rows = [(1, "http://a/ b", "x" * 5000), (2, None, ""), (3, "u", None), (4, "u", "x" * 5000), (5, "u", "é\r\n\r\n"), (None, "u", "q")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = write_archives(pages, new_run_dir(spark, "warc-test"))
    expected = {(1, 5000, "response", None), (4, 5000, "revisit", 1), (2, 0, "response", None), (3, 0, "revisit", 2), (5, 6, "response", None), (None, 1, "response", None)}
    for length in (37, 1 << 20):
        got = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in read_archives(archives, length).collect()]
        assert len(got) == 6 and set(got) == expected


def test_pages_that_share_an_id_stay_apart(spark):
    rows = [(1, "u", "same"), (5, "u", "same"), (5, "u", "other"), (7, "u", "other")]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), new_run_dir(spark, "warc-test"))
    got = sorted((r["page_id"], r["record_type"], r["refers_to"] or 0) for r in read_archives(archives).collect())
    assert got == [(1, "response", 0), (5, "response", 0), (5, "revisit", 1), (7, "revisit", 5)]


def test_ranges_are_read_by_many_tasks(spark):
    pages = spark.range(400).selectExpr("id as page_id", "'u' as url", "sha2(string(id), 512) as html")
    records = read_archives(write_archives(pages, new_run_dir(spark, "warc-test")), 1 << 12)
    assert records.select("page_id").distinct().count() == 400
    assert records.rdd.getNumPartitions() >= 10


def test_false_member_starts_are_passed_over(tmp_path):
    import gzip

    member = gzip.compress(b"WARC/1.1\r\n\r\n")
    noise = b"\x1f\x8b\x08 no member" + gzip.compress(b"other data")
    path = tmp_path / "a.warc.gz"
    path.write_bytes(member + noise + member)
    store, end = fs.LocalFileSystem(), len(member + noise + member)
    for cut in range(1, end):
        assert len([*records_in_range(store, str(path), 0, cut), *records_in_range(store, str(path), cut, end)]) == 2


def test_shard_table_is_even_and_stable(spark):
    table = fill_table(SHARDS, 65_537)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = fill_table(SHARDS[:-1], 65_537)
    assert np.mean([a != b for a, b in zip(table, fewer, strict=True) if a < 63]) < 0.05
    rows = place(spark.createDataFrame([(1,), (1,), (None,)], "shard long").withColumnRenamed("shard", "k"), "k").collect()
    assert len(rows) == 3 and len({r["shard"] for r in rows if r["k"] == 1}) == 1
    with pytest.raises(ValueError):
        fill_table(SHARDS, 100)


def test_url_rules_and_judge(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/2", "http://b.com/x#y", "http://x.net/es/", "http://notcom/", None, "no url", "http://com?q", "http://mega-casino.org/en/1", "http://city-museum.org/en/1"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in found] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None, None, None]
    assert (found[0]["host"], found[0]["path"], found[5]["host"], found[7]["path"]) == ("www.example.com", "/en/1", "", "")
    assert [found[i]["verdict"] for i in (0, 1, 3, 8, 9)] == ["allow", "block", "block", "block", "allow"]
