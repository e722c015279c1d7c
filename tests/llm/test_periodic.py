"""Periodic runs against a plain search, on small invented texts."""

import random

from lumenvec.llm.periodic import collapse, collapse_runs, describe_runs


def _slow_runs(words):
    out, n = [], len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length, part = j + q - i, words[i : j + q]
            if length >= max(24, 3 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                out.append((i, length, q))
            i = max(i, j) + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        kinds, texts = rng.choice([1, 2, 3, 9]), []
        for _ in range(rng.randint(1, 4)):
            draw = lambda n, kinds=kinds: [str(rng.randrange(kinds)) for _ in range(n)]
            words = draw(rng.randint(0, 40))
            for _ in range(rng.randint(0, 3)):
                words += (draw(rng.randint(1, 12)) * rng.randint(2, 12))[: rng.randint(5, 90)]
            texts.append(rng.choice([" ", "\n", " \t"]).join(words))
        found = collapse(texts)
        for text, runs, collapsed in zip(texts, found["runs"].to_pylist(), found["collapsed"].to_pylist(), strict=True):
            words, expected = text.split(), _slow_runs(text.split())
            assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
            dropped = {i for s, length, q in expected for i in range(s + q, s + length)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows_and_the_most_repetitive_run(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (2, " \n"), (None, "a " * 30), (4, "x " + "a b " * 12 + "c " * 48), (5, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS start")
    collapsed = {r["collapsed"] for r in collapse_runs(docs).collect()}
    assert collapsed == {"", "a", "x a b c", long}
    found = {r["doc_id"]: tuple(r)[1:6] for r in describe_runs(collapse_runs(docs)).collect()}
    nothing = (0, None, None, None, None)
    assert found == {1: nothing, 2: nothing, None: (1, 0, 30, 1, 30_000), 4: (2, 25, 48, 1, 48_000), 5: nothing}
    assert describe_runs(collapse_runs(docs.limit(0))).count() == 0
