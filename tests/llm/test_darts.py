import random

import numpy as np

from lumenvec.llm import darts
from lumenvec.llm.darts import keep_one_per_group, near_duplicates, signatures


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    element = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = rng.random(400) * 3, rng.random(400) * 3
    b[:150] = a[:150]
    found = signatures(np.repeat([0, 1], 400), np.tile(element, 2), np.concatenate((a, b)), 2, 4000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def _documents():
    """Invented texts: chains of edited copies, exact copies, and unrelated ones."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(150)]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            base = list(base)
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(150)] = word()
            texts.append(" ".join(base))
    return [*texts, "one two", "one two", "", "", None, None, "three"]


def _slow_groups(texts):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = texts[i] is not None and texts[i] == texts[j]
            if same or sets[i] and sets[j] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_brute_force(spark):
    texts = _documents()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, group_id int")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates(docs).collect()}
    assert found == dict(enumerate(_slow_groups(texts)))
    assert sorted(r["doc_id"] for r in keep_one_per_group(docs).collect()) == sorted(set(found.values()))


def test_no_link_is_lost_among_distant_copies_of_one_text(spark):
    """Invented texts: many are too far from the common origin, yet near to one other text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))

    def edited(words, times):
        words = list(words)
        for _ in range(times):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = [word() for _ in range(rng.randint(0, 2))]
        return words

    origin = [word() for _ in range(120)]
    texts = [origin]
    for _ in range(60):
        far = edited(origin, rng.randint(2, 9))
        texts += [far, edited(far, rng.randint(0, 3))]
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates(docs).collect()}
    assert found == dict(enumerate(_slow_groups(texts)))


def test_twice_the_copies_make_about_twice_the_pairs(spark, monkeypatch):
    """Invented texts: copies of one origin, most of them too far from it and from each other."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    origin = [word() for _ in range(120)]

    def copy():
        words = list(origin)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = [word() for _ in range(rng.randint(0, 2))]
        return " ".join(words)

    compared = []
    check = darts._checked
    monkeypatch.setattr(darts, "_checked", lambda pairs, *rest: compared.append(pairs.count()) or check(pairs, *rest))
    texts = [copy() for _ in range(800)]
    totals = []
    for n in (400, 800):
        compared.clear()
        near_duplicates(spark.createDataFrame(list(enumerate(texts[:n])), "doc_id long, text string")).count()
        totals.append(sum(compared))
    assert totals[1] <= 3 * totals[0] and totals[1] <= 12 * 800
