"""Repetition rules, weak labels and language models on small invented texts."""

import random

import numpy as np

from lumenvec.llm.language_mix import BUCKETS, detect_languages, identify_languages, mixtures
from lumenvec.llm.repetition import measure_repetition, repetition_rules
from lumenvec.llm.weak_labels import FEATURES, _score, keep_good, posteriors, score_quality


def _slow_counts(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_a_plain_loop():
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", " x a b"] + ["".join(rng.choice(["a", "b", "#", " ", " ", "\n", "é\r"]) for _ in range(rng.randint(1, 150))) for _ in range(200)]
    got = measure_repetition(texts)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(got[n].tolist() for n in names), strict=True)) == [_slow_counts(t) for t in texts]


def test_repeated_passage_fails_and_plain_text_stays(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = words(40)
    docs = spark.createDataFrame([(1, words(200), 0), (2, f"{words(120)} {passage} {passage}", 0), (3, None, 0), (3, "short", 0)], "doc_id long, text string, kept int")
    kept = {(r["doc_id"], r["n_words"]): r["kept"] for r in repetition_rules(docs).collect()}
    assert kept == {(1, 200): True, (2, 200): False, (3, 0): False, (3, 1): False}
    assert repetition_rules(docs.limit(0)).count() == 0


def test_label_model_finds_the_reliable_voters():
    rng = np.random.default_rng(4)
    truth = rng.random(20_000) < 0.8
    votes = np.where(rng.random((9, 20_000)) < 0.85, truth, ~truth) + 1
    patterns, inverse, counts = np.unique((votes.T * 3 ** np.arange(9)).sum(axis=1), return_inverse=True, return_counts=True)
    assert ((posteriors(patterns, counts)[inverse] > 0.5) == truth).mean() > 0.97


def test_quality_separates_prose_from_junk(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeiourstnl", k=rng.randint(3, 8)))
    prose = lambda: " ".join(" ".join([word().title(), *(word() for _ in range(9))]) + "." for _ in range(8))
    rows = [(i, prose()) for i in range(150)] + [(1000 + i, " ".join([word().upper() + "!!$$$"] * 60)) for i in range(30)] + [(5000, None), (5001, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"] for r in score_quality(docs).where("kept").collect()}
    assert kept == set(range(150))
    assert {r["doc_id"] for r in keep_good(docs).collect()} == kept
    assert score_quality(docs.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.where("lang = lang_pred").count(), found.count()
    assert total > 200 and right >= 0.97 * total


def test_texts_without_letters_or_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 !"), (3, "abc")], "doc_id long, text string")
    assert [r["lang_pred"] for r in detect_languages(docs, [], np.zeros((0, 0))).collect()] == ["und"] * 3
    chances = np.zeros((1 << 15, 1), np.float32)
    assert [(r["lang_pred"], r["score"]) for r in detect_languages(docs, ["xx"], chances).orderBy("doc_id").collect()] == [("und", 0.0), ("und", 0.0), ("xx", 1.0)]


def test_texts_are_judged_alone_whatever_their_batch():
    rng = random.Random(12)
    rand = np.random.default_rng(12)
    texts = ["la", "", None, "a", "!!", *("".join(rng.choices("abcé .!#\nXY1", k=rng.randint(1, 400))) for _ in range(120))]
    weights = rand.normal(size=FEATURES)
    chances = np.log(rand.dirichlet(np.full(BUCKETS, 0.1), 4).T + 1e-9).astype(np.float32)
    scores, (shares, letters) = _score(texts, weights, 0.1), mixtures(texts, chances)
    for i, text in enumerate(texts):
        assert _score([text], weights, 0.1)[0] == scores[i]
        share, letter = mixtures([text], chances)
        assert (share[0] == shares[i]).all() and letter[0] == letters[i]
