"""Language identification by mixture inference.

Every language has a model of hashed three-character sequences, counted on labelled documents.
A text is cut into stretches of 48 characters.  Expectation-maximisation estimates in which
proportions the languages produced these stretches.  Every language in use costs a fixed part
of the likelihood, so that one with too little support drops out; what remains is the
document's language set, and the largest proportion names its main language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.llm.arrow import keep_where, map_texts
from lumenvec.llm.textscan import TextScan
from lumenvec.sources.tables import table_path

#: Buckets of the hashed sequences.
BUCKETS = 1 << 15
STRETCH = 48
#: Expected number of labelled documents that each language's model is counted on.
TRAINING_DOCS = 1500
#: Most values of the language column that a model is learned for, the most frequent ones.
MAX_LANGUAGES = 500
#: Stretches that a language must explain before it enters the set.
PENALTY = 1.0
UNDETERMINED = "und"


class _Folded:
    """Lower-case letters of all code points below 65,536; 32 for what is no letter."""

    table: np.ndarray | None = None

    @classmethod
    def of(cls, codes: np.ndarray) -> np.ndarray:
        if cls.table is None:
            low = [chr(c).lower() if chr(c).isalpha() else " " for c in range(65_536)]
            cls.table = np.array([ord(x[0]) for x in low], np.uint32)
        out = cls.table[np.minimum(codes, 65_535)]
        far = np.flatnonzero(codes > 65_535)
        out[far] = [c if chr(c).isalpha() else 32 for c in codes[far].tolist()]
        return out


def _sequences(scan: TextScan) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three characters that end at each position, and which of them count."""
    letters = _Folded.of(scan.codes)
    before, first = np.full_like(letters, 32), np.full_like(letters, 32)
    before[1:], first[2:] = letters[:-1], letters[:-2]
    first[scan.doc_start] = 32  # the last letter of the text before it
    hashed = (first * np.uint32(0x9E3779B1)) ^ (before * np.uint32(0x85EBCA6B)) ^ (letters * np.uint32(0xC2B2AE35))
    hashed *= np.uint32(0x27D4EB2F)
    return hashed >> np.uint32(17), (before != 32) | (letters != 32)


def train_languages(labelled: DataFrame, key: str, text: str, lang: str, training_docs: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Language names and a matrix of log chances, one row per bucket, one column per language.

    ``training_docs`` bounds the expected number of documents used for each language.  The
    result has one column for each distinct value of ``lang``, of the ``MAX_LANGUAGES`` most
    frequent ones.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counted = labelled.groupBy(F.col(lang).alias("l")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "l")
    sizes = counted.limit(MAX_LANGUAGES).collect()
    names = sorted(r["l"] for r in sizes)
    if not names:
        return [], np.zeros((BUCKETS, 0), np.float32)
    learned = F.broadcast(labelled.sparkSession.createDataFrame(sizes, "l string, n long"))
    ticket = F.pmod(F.xxhash64(key, text, F.lit(29)), F.lit(1_000_000))
    chosen = labelled.join(learned, F.col(lang) == F.col("l")).where(ticket * F.col("n") < F.lit(1_000_000 * training_docs))

    def count(texts: list[str | None]) -> dict[str, object]:
        scan = TextScan(texts)
        bucket, counts = _sequences(scan)
        doc = np.repeat(np.arange(scan.n_docs), scan.doc_end - scan.doc_start)
        pairs, n = np.unique(doc[counts] * BUCKETS + bucket[counts], return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(scan.n_docs + 1) * BUCKETS).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array((pairs % BUCKETS).astype(np.int32)), pa.array(n)], ["bucket", "n"])
        return {"found": pa.ListArray.from_arrays(pa.array(offsets), rows)}

    rows = map_texts(chosen, [F.col("l")], F.col(text), count, "found array<struct<bucket:int,n:long>>")
    sums = rows.select("l", F.explode("found").alias("x")).groupBy("l", "x.bucket").agg(F.sum("x.n").alias("n")).toPandas()
    table = np.full((BUCKETS, len(names)), 0.1)
    table[sums["bucket"], sums["l"].map({x: i for i, x in enumerate(names)})] += sums["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixtures(texts: list[str | None], chances: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of every text, and whether it has a letter.

    A proportion is 0 for languages outside the selected set.
    """
    scan = TextScan(texts)
    bucket, counts = _sequences(scan)
    letters = scan.per_doc(_Folded.of(scan.codes) != 32) > 0
    size = scan.doc_end - scan.doc_start
    pieces = (size + STRETCH - 1) // STRETCH
    doc = np.repeat(np.arange(scan.n_docs), pieces)
    starts = scan.doc_start[doc] + STRETCH * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    score = np.add.reduceat(chances[bucket] * counts[:, None], starts, axis=0).astype(np.float64)
    used = np.add.reduceat(counts, starts, dtype=np.int64) > 0
    doc, score = doc[used], score[used]
    like = np.exp(score - score.max(axis=1, keepdims=True))
    n_lang = chances.shape[1]
    share = np.full((scan.n_docs, n_lang), 1.0 / n_lang)
    totals = lambda x: np.stack([np.bincount(doc, x[:, j], scan.n_docs) for j in range(n_lang)], axis=1)
    settled = np.zeros(scan.n_docs, bool)
    for step in range(rounds):
        part = like * share[doc]
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-300)
        support = totals(part)
        # The best language always stays; others lose the cost of one more language in use.
        cost = PENALTY * (1 - (support == support.max(axis=1, keepdims=True))) if step >= 5 else 0.0
        support = np.maximum(support - cost, 0)
        renewed = support / np.maximum(support.sum(axis=1, keepdims=True), 1e-300)
        renewed[settled] = share[settled]
        if step > 5:
            settled |= np.abs(renewed - share).max(axis=1, initial=0) < 1e-3
        share = renewed
        if settled.all():
            break
    return share, letters


def detect_languages(docs: DataFrame, names: list[str], chances: np.ndarray, key: str = "doc_id", text: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``lang_pred``, ``score`` (its proportion) and ``languages`` (the set) of every row.

    Defined results: a NULL text and one without a letter get ``und`` with score 0 and an
    empty set, as does every text when no language was learned; of languages with equal
    proportions the first by name wins; repeated rows stay; an empty table gives an empty
    result; extra columns are ignored.
    """
    labels = np.array([*names, UNDETERMINED], dtype=object)

    def detect(texts: list[str | None]) -> dict[str, object]:
        if not names:
            share, letters = np.zeros((len(texts), 1)), np.zeros(len(texts), bool)
        else:
            share, letters = mixtures(texts, chances)
        best = np.where(letters, share.argmax(axis=1), len(names))
        score = np.where(letters, share.max(axis=1), 0.0)
        sets = [[labels[j] for j in np.flatnonzero(row)] if ok else [] for row, ok in zip(share, letters, strict=True)]
        return {"lang_pred": pa.array(labels[best].tolist(), pa.string()), "score": np.minimum(score, 1.0), "languages": pa.array(sets, pa.list_(pa.string()))}

    return map_texts(docs, [F.col(key), *(keep or [])], F.col(text), detect, "lang_pred string, score double, languages array<string>")


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, chosen by their key, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then judge every document."""
    names, chances = train_languages(docs.where(~held_out()), "doc_id", "text", "lang")
    found = detect_languages(docs, names, chances, keep=[held_out().alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def keep_identified(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents in which a language is found, with all their columns.

    Models are learned from the labelled documents among them.  Without any label nothing can
    be told apart, and every text with a letter stays.
    """
    names, chances = train_languages(docs.where(~held_out(key)), key, text, lang)

    def identified(texts: list[str | None]) -> np.ndarray:
        share, letters = mixtures(texts, chances if names else np.zeros((BUCKETS, 1), np.float32))
        return letters & (share.max(axis=1) > 0)

    return keep_where(docs, text, identified)


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of the whole ``documents`` table."""
    return identify_languages(spark.read.parquet(table_path(folder, "documents")))
