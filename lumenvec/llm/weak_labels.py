"""A quality classifier learned from weak labels, without hand-labelled documents.

1. Nine simple heuristics look at every document and vote good, bad or not at all.
2. Their votes are counted by pattern over the whole table.  Expectation-maximisation on these
   counts (at most 3**9) estimates how often each heuristic votes what on good and on bad
   documents, and from that how likely a document with a given pattern is good.
3. A logistic regression on hashed character-class features learns these posterior labels from
   a bounded sample.  It sees the text itself, not the votes, so it also judges documents on
   which the heuristics abstain.
4. The linear scorer rates every document; those below the threshold are rejected.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.llm.arrow import keep_where, list_array, map_texts, sampled
from lumenvec.llm.textscan import TextScan, mix
from lumenvec.sources.tables import table_path

#: Buckets of the hashed features.
FEATURES = 1024
#: Expected number of documents that the linear scorer is trained on, whatever the table's size.
TRAINING_DOCS = 4000
THRESHOLD = 0.5

ABSTAIN, BAD, GOOD = 0, 1, 2
_LETTER, _UPPER, _DIGIT, _GAP, _LINE = 1, 2, 3, 4, 5


def _character_classes() -> np.ndarray:
    """Class of every code point below 65,536; ASCII punctuation stands for itself."""
    out = np.full(65_536, _LETTER, np.uint8)
    for code in range(65_536):
        char = chr(code)
        if char.isupper():
            out[code] = _UPPER
        elif char.isdigit():
            out[code] = _DIGIT
        elif char.isspace():
            out[code] = _GAP
        elif code < 128 and not char.isalpha():
            out[code] = code
    out[10] = _LINE
    return out


class _Classes:
    table: np.ndarray | None = None

    @classmethod
    def of(cls, codes: np.ndarray) -> np.ndarray:
        if cls.table is None:
            cls.table = _character_classes()
        return cls.table[np.minimum(codes, 65_535)]


def _word_repeats(scan: TextScan) -> tuple[np.ndarray, np.ndarray]:
    """Per document, the words equal to the word before, and the distinct words."""
    words = scan.word_hash()
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (scan.word_doc[1:] == scan.word_doc[:-1])
    tagged = np.unique(mix(words ^ mix(scan.word_doc.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    return np.bincount(scan.word_doc[same], minlength=scan.n_docs), np.bincount(scan.word_doc[tagged], minlength=scan.n_docs)


def vote(texts: list[str | None]) -> dict[str, np.ndarray]:
    """One number per text that holds the votes of all heuristics as digits to base 3."""
    scan = TextScan(texts)
    kinds = _Classes.of(scan.codes)
    per = scan.per_doc
    words = np.maximum(scan.n_words, 1)
    upper, letters = per(kinds == _UPPER), per((kinds == _UPPER) | (kinds == _LETTER))
    is_mark = np.isin(kinds, np.frombuffer(b"#$%&*<>|=~^_{}[]@\\", np.uint8))
    marks = per(is_mark)
    doubled = per(is_mark & np.append(False, kinds[1:] == kinds[:-1]))
    sums = np.concatenate(([0], np.cumsum(is_mark)))
    marked = np.bincount(scan.word_doc[sums[scan.word_end] > sums[scan.word_start]], minlength=scan.n_docs)
    loud = per(np.isin(kinds, np.frombuffer(b"!?", np.uint8)))
    stops = per(np.isin(kinds, np.frombuffer(b".,;:", np.uint8)))
    again, distinct = _word_repeats(scan)
    length = letters / words
    # Each rule: where it finds a document bad, where good; elsewhere it abstains.
    rules = [
        (upper > 0.5 * letters, (upper < 0.15 * letters) & (upper > 0)),
        (marks > 0.08 * words, marks == 0),
        (marked > 0.08 * words, marked <= 0.01 * words),
        (doubled > 0.05 * words, doubled == 0),
        (loud > 0.2 * words, loud < 0.02 * words),
        (again > 0.15 * words, again <= 0.02 * words),
        (distinct < 0.3 * np.minimum(words, 500), distinct > 0.5 * np.minimum(words, 500)),
        ((stops == 0) & (words > 30), (stops > 0.02 * words) & (stops < 0.5 * words)),
        ((length < 2) | (length > 15), (length > 3) & (length < 9)),
    ]
    pattern = np.zeros(scan.n_docs, np.int64)
    for bad, good in rules:
        pattern = pattern * 3 + np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))
    return {"votes": np.where(scan.n_words > 0, pattern, -1)}


N_RULES = 9
#: What is assumed of every heuristic before its votes are seen: how often it abstains, votes bad
#: and votes good on good and on bad documents.  It weighs like this share of all documents.
ASSUMED = {"good": (0.10, 0.01, 0.89), "bad": (0.15, 0.35, 0.50)}
ASSUMED_WEIGHT = 0.2


def posteriors(patterns: np.ndarray, counts: np.ndarray, n_rules: int = N_RULES, rounds: int = 200) -> np.ndarray:
    """Chance that a document with each vote pattern is good, by expectation-maximisation.

    Heuristics count as independent given the true label.  Each has its own chance of voting
    good, bad or not at all on good and on bad documents; the share of bad documents is
    estimated too.  The start is the majority of the votes, which also fixes what good means.
    """
    votes = np.stack([patterns // 3**j % 3 for j in range(n_rules)][::-1], axis=1)
    lead = (votes == GOOD).sum(axis=1) - 2 * (votes == BAD).sum(axis=1)
    good = 1 / (1 + np.exp(-np.clip(lead, -20, 20).astype(float)))
    one_hot = (votes[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        scores = []
        for label, assumed in ((good, ASSUMED["good"]), (1 - good, ASSUMED["bad"])):
            weight = counts * label
            seen = np.einsum("p,prv->rv", weight, one_hot) + ASSUMED_WEIGHT * counts.sum() * np.array(assumed)
            chance = seen / seen.sum(axis=1, keepdims=True)
            scores.append(np.log(weight.sum() + 1.0) + np.einsum("prv,rv->p", one_hot, np.log(chance)))
        renewed = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -50, 50)))
        moved, good = np.abs(renewed - good).max(initial=0), renewed
        if moved < 1e-6:
            break
    return good


def hashed_features(texts: list[str | None]) -> np.ndarray:
    """Shares of hashed runs of one to four character classes, and of repeated words."""
    scan = TextScan(texts)
    kinds = _Classes.of(scan.codes).astype(np.uint32)
    doc = np.repeat(np.arange(scan.n_docs), scan.doc_end - scan.doc_start)
    out = np.zeros(scan.n_docs * FEATURES)
    grams = np.zeros(len(kinds), np.uint32)
    for n in range(1, 5):
        last = len(kinds) - n + 1
        if last <= 0:
            break
        grams = (grams[:last] << np.uint32(7)) | kinds[n - 1 :]
        inside = doc[:last] == doc[n - 1 :]
        bucket = (grams * np.uint32(0x9E3779B1) + np.uint32(n * 0x1000193)) * np.uint32(0x27D4EB2F) >> np.uint32(22)
        out += np.bincount((doc[:last] * FEATURES + bucket)[inside], minlength=len(out))
    out = out.reshape(scan.n_docs, FEATURES) / np.maximum(scan.doc_end - scan.doc_start, 1)[:, None]
    again, distinct = _word_repeats(scan)
    words = np.maximum(scan.n_words, 1)
    out[:, 0], out[:, 1] = again / words, 1 - np.minimum(distinct / np.minimum(words, 500), 1)
    return np.sqrt(out)


def train_scorer(docs: DataFrame, key: str, text: str, training_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, float]:
    """Weights and intercept of the linear scorer, learned from the weak labels of ``docs``."""
    voted = map_texts(docs, [F.col(key).alias("id")], F.col(text), vote, "votes long")
    counts = voted.where("votes >= 0").groupBy("votes").agg(F.count("*").alias("n")).toPandas()
    total = int(counts["n"].sum())
    if total == 0:
        return np.zeros(FEATURES), 0.0
    good = dict(zip(counts["votes"].tolist(), posteriors(counts["votes"].to_numpy(), counts["n"].to_numpy()).tolist(), strict=True))

    def examples(texts: list[str | None]) -> dict[str, object]:
        return {"good": np.array([good.get(v, -1.0) for v in vote(texts)["votes"].tolist()]), "features": list_array(hashed_features(texts))}

    chosen = docs.where(sampled([key, text], training_docs / total, 17))
    rows = map_texts(chosen, [], F.col(text), examples, "good double, features array<double>").where("good >= 0")
    labels = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    soft = rows.select(array_to_vector("features").alias("features"), labels.alias("x")).select("features", "x.*").where("weight > 0.001")
    if soft.isEmpty():
        return np.zeros(FEATURES), 0.0
    model = LogisticRegression(weightCol="weight", regParam=1e-6, maxIter=100, standardization=False).fit(soft)
    return model.coefficients.toArray(), float(model.intercept)


def _score(texts: list[str | None], weights: np.ndarray, intercept: float) -> np.ndarray:
    # Summed row by row: a matrix product may round differently in another batch.
    rated = 1 / (1 + np.exp(-np.clip((hashed_features(texts) * weights).sum(axis=1) + intercept, -50, 50)))
    return np.where(TextScan(texts).n_words > 0, rated, 0.0)


def score_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``key``, ``score`` (0 to 1, high is good) and ``kept`` of every row.

    Defined results: a NULL text and one without a word score 0 and are rejected; equal texts
    get equal scores; repeated rows and rows without key are scored like any other; an empty
    table gives an empty result; extra columns are ignored.
    """
    scorer = train_scorer(docs, key, text)
    scored = map_texts(docs, [F.col(key)], F.col(text), lambda texts: {"score": _score(texts, *scorer)}, "score double")
    return scored.withColumn("kept", (F.col("score") >= threshold) & (F.col("score") > 0))


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that ``score_quality`` keeps, with all their columns."""
    scorer = train_scorer(docs, key, text)
    return keep_where(docs, text, lambda texts: _score(texts, *scorer) >= max(threshold, 1e-9))


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every row of the whole ``documents`` table."""
    return score_quality(spark.read.parquet(table_path(folder, "documents")))
