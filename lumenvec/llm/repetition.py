"""Quality rules on repetition: how much of a text lies in repeated lines and word n-grams.

Rolling 64-bit hashes of 3 and of 5 to 10 words are built one word at a time, and only for
windows whose shorter window already occurs twice, so long texts stay cheap.  The rules
measure characters: the share of a text's word characters inside n-grams, and inside lines,
that occurred earlier in the same text.

Defined results: a NULL, empty or blank text has no words and fails; a text of one word, or
with every line repeated, is measured like any other; every row of a repeated ``doc_id`` is
judged by itself; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.llm.arrow import map_texts
from lumenvec.llm.textscan import TextScan, extend_grams, mix
from lumenvec.sources.tables import table_path

#: Largest share of word characters inside n-grams of so many words that occurred earlier.
MAX_GRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters in lines that repeat an earlier line.
MAX_LINE_CHAR_SHARE = 0.20
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier = np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    anywhere = earlier.copy()
    anywhere[order[:-1]] |= same
    return anywhere, earlier


def _covered(at: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that starts at one of ``at``."""
    steps = np.bincount(at, minlength=n_words + 1) - np.bincount(at + length, minlength=n_words + 1)
    return np.cumsum(steps[:n_words]) > 0


def measure_repetition(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Counts and repeated shares of every text; see ``repetition_rules`` for the columns."""
    scan = TextScan(texts)
    docs, total = scan.n_docs, len(scan.word_start)
    size = (scan.word_end - scan.word_start).astype(np.int64)
    count = lambda where, weights=None: np.bincount(scan.word_doc[where], weights, docs).astype(np.int64)
    out = {"n_words": scan.n_words.astype(np.int64), "word_chars": count(slice(None), size)}
    out["n_symbols"] = scan.per_doc(np.isin(scan.codes, np.frombuffer(SYMBOLS.encode("utf-32-le"), np.uint32)))
    chars = np.maximum(out["word_chars"], 1)

    start, end, line_doc = scan.lines()
    in_line = np.searchsorted(scan.word_start, end) - np.searchsorted(scan.word_start, start)
    start, end, line_doc = (x[in_line > 0] for x in (start, end, line_doc))
    _, again = _repeats(mix(scan.span_hash(start, end) ^ mix(line_doc.astype(np.uint64))))
    out["n_dup_lines"] = np.bincount(line_doc[again], minlength=docs).astype(np.int64)
    word_sums = np.concatenate(([0], np.cumsum(size)))
    line_chars = word_sums[np.searchsorted(scan.word_start, end)] - word_sums[np.searchsorted(scan.word_start, start)]
    out["dup_line_char_share"] = np.bincount(line_doc[again], line_chars[again], docs) / chars

    words = scan.word_hash()
    salt = mix(scan.word_doc.astype(np.uint64) + np.uint64(1))
    at, grams = np.arange(total), words
    for n in range(2, max(MAX_GRAM_SHARE) + 1):
        last = at + (n - 1)
        fits = last < total
        fits[fits] = scan.word_doc[at[fits]] == scan.word_doc[last[fits]]
        at = at[fits]
        grams = extend_grams(grams[fits], words[at + (n - 1)])
        if n < 3:
            continue
        anywhere, earlier = _repeats(mix(grams ^ salt[at]))
        if n == 3:
            out["n_repeat_words"] = count(_covered(at[anywhere], n, total))
        elif n in MAX_GRAM_SHARE:
            inside = _covered(at[earlier], n, total)
            out[f"dup_{n}_gram_share"] = count(inside, size[inside]) / chars
        at, grams = at[anywhere], grams[anywhere]
    return out


def repetition_rules(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's counts, repeated shares and verdict.

    ``base_failed``: fewer than 50 words, or more than half of the words in 3-word windows
    that occur twice or more.  ``kept``: the base passes and no repeated share of line or
    n-gram characters exceeds its limit.
    """
    shares = [f"dup_{n}_gram_share" for n in MAX_GRAM_SHARE]
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "dup_line_char_share double, n_repeat_words long, " + ", ".join(f"{s} double" for s in shares)
    )
    found = map_texts(docs, [F.col(key)], F.col(text), measure_repetition, schema)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~base_failed & (F.col("dup_line_char_share") <= MAX_LINE_CHAR_SHARE)
    for share, limit in zip(shares, MAX_GRAM_SHARE.values(), strict=True):
        kept &= F.col(share) <= limit
    return found.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), kept.alias("kept"), "dup_line_char_share", *shares,
    )


def judge_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition rules over the whole ``documents`` table."""
    return repetition_rules(spark.read.parquet(table_path(folder, "documents")))
