"""Passages of long comments, their vectors, and searches that find a comment once."""

import regex
from pyspark.sql import functions as F

from lumenvec.operators.encoders import TokenHashEncoder
from lumenvec.plans.passages import embed_passages, passages, search_passages
from lumenvec.sources.store import TableStore
from tests.helpers import frame, getter


def expected(text, length, step):
    starts = [m.start() for m in regex.finditer(r"[\p{L}\p{N}]+", text or "")]
    if len(starts) <= length:
        return [text]
    out, first = [], 0
    while True:
        begin = 0 if first == 0 else starts[first]
        if first + length >= len(starts):
            return [*out, text[begin:]]
        out.append(text[begin : starts[first + length]])
        first += step


def test_passages_cover_the_text(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " ?! ", "one", " ".join(words[:5]), " ".join(words[:6]), "¡" + ", ".join(words) + "!\n",
             " ".join(words[:8]), " ".join(words[:9]), "𝐀𝐁 𝐂𝐃 é ß 漢字 7 x-y \t z 🙂 q", "a\n\nb c\td e f g h"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for length, step in ((5, 3), (5, 5), (1, 1)):
        got = {r.id: r.p for r in df.select("id", passages("text", length, step).alias("p")).collect()}
        assert got == {i: expected(t, length, step) for i, t in enumerate(texts)}


def test_stored_passages_and_search(spark, tmp_path):
    long_text = " ".join(["lecture"] * 120 + ["homework", "deadline"])
    comments = frame(spark, "comments", [(1, None, "q", long_text, "x", None, False), (2, None, "q", "nice", "x", None, True),
                                         (3, None, "q", None, None, None, None), (4, None, "q", "nice", "x", None, None)])
    store = TableStore(spark, str(tmp_path), source=getter({"comments": comments}))
    encoder = TokenHashEncoder(384)
    stored = embed_passages(store, encoder, "first")
    rows = {(r.comment_id, r.passage_no): r for r in stored.collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (3, 1), (4, 1)]
    assert rows[3, 1].passage is None
    for r in rows.values():
        text = f"Question: q. Comment: {r.passage}. Category: {'None' if r.comment_id == 3 else 'x'}"
        assert r.embedding == encoder([text])[0].tolist()

    query = stored.where("comment_id = 1 AND passage_no = 2").select("embedding")
    hits = search_passages(stored, query, 3).orderBy("rank").collect()
    assert [(h["rank"], h.comment_id, h.passage_no) for h in hits][0] == (1, 1, 2)
    assert len({h.comment_id for h in hits}) == 3
    assert stored.agg(F.count("*")).first()[0] == 5
