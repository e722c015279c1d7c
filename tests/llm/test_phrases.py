"""Phrase mining against a plain count of all word sequences, on small invented texts."""

import random
import re
from collections import Counter, defaultdict

from lumenvec.llm.phrases import collocations


def _slow(rows, min_count, top):
    found, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(4)
    words = ["a", "B", "b", "É", "é", "zu m", "c-d", "\U0001f600"]
    rows = [(None, "x"), ("", None), (" \t;", "x"), ("a" * 5000, "x")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", "\t", ", ", "\r\n", "."]) for _ in range(rng.randint(1, 60)))
        rows.append((text + rng.choice(["", "This phrase comes back again and again"]), rng.choice(["x", "x", "y", None])))
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "0 AS rank", "'' AS phrase").repartition(3)
    for shard_words, top in ((1_000_000, 2000), (700, 7)):
        got = sorted(tuple(r) for r in collocations(docs, min_count=12, top=top, shard_words=shard_words).collect())
        assert got == _slow(rows, 12, top)
    assert collocations(docs.limit(0)).count() == 0
