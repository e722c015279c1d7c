"""Periodic runs of words: passages that repeat themselves at least three times in a row.

A run is a stretch of words with smallest period q, at least three times as long as q and at least
24 words long, that no neighbouring word extends.  The search works on an enhanced suffix array:

1. Ranks of all windows of 1, 2, 4, 8, ... words give the suffix array, and compare any two
   positions forwards or backwards in a few steps.
2. Two neighbouring suffixes that share d words span an interval of suffixes that share d words.
   If i and i + d lie on different sides of its middle, d words stand twice in a row at i and do
   not go on.  Only the smaller side is looked at, each member with i + d and i - d.
3. Such a square is rotated to the left as long as words agree, which gives the whole run.

Only texts with a repeated window of 16 words, which every run of this length has, are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.llm.arrow import map_texts
from lumenvec.llm.textscan import TextScan, extend_grams, mix, spans

MIN_LENGTH = 24
MIN_EXPONENT = 3


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


class SuffixOrder:
    """Suffix array of a sequence, with the ranks of all windows of 1, 2, 4, ... items."""

    def __init__(self, items: np.ndarray):
        self.ranks = [_dense(items)]
        n = len(items)
        while self.ranks[-1].max(initial=-1) < n - 1:
            last, width = self.ranks[-1], 1 << (len(self.ranks) - 1)
            after = np.zeros(n, np.int64)
            after[: n - width] = last[width:] + 1
            self.ranks.append(_dense(last * (n + 1) + after))
        self.place = self.ranks[-1]
        self.suffix = np.argsort(self.place)

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many items agree from ``a`` and ``b`` on, or just before them."""
        n, found = len(self.place), np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, width = self.ranks[level], 1 << level
            x, y = (a - found - width, b - found - width) if back else (a + found, b + found)
            inside = (x >= 0) & (y >= 0) if back else (x < n) & (y < n)
            same = np.zeros(len(a), bool)
            same[inside] = rank[x[inside]] == rank[y[inside]]
            found[same] += width
        return found


def _reach(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, how many before it are larger, and how many from it on are not smaller."""
    n = len(shared)
    lows = [shared]
    while 2 << (len(lows) - 1) <= n:
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    begin, end = np.arange(n), np.arange(n)
    for level in range(len(lows) - 1, -1, -1):
        low, width = lows[level], 1 << level
        at = np.flatnonzero(begin >= width)
        at = at[low[begin[at] - width] > shared[at]]
        begin[at] -= width
        at = np.flatnonzero(end + width <= n)
        at = at[low[end[at]] >= shared[at]]
        end[at] += width
    return np.arange(n) - begin, end - np.arange(n)


def runs_of(items: np.ndarray, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> np.ndarray:
    """Start, length and smallest period of all runs in a sequence, in order, one a row."""
    if len(items) < 2:
        return np.zeros((0, 3), np.int64)
    order = SuffixOrder(items)
    shared = order.common(order.suffix[:-1], order.suffix[1:])
    left, right = _reach(shared)
    node = np.flatnonzero(shared > 0)
    # Entry k parts the suffixes at places k and k + 1: so many lie on either side.
    begin, middle, end = node - left[node], node + 1, node + 1 + right[node]
    few_left = middle - begin <= end - middle
    first, size = np.where(few_left, begin, middle), np.minimum(middle - begin, end - middle)
    other, other_end = np.where(few_left, middle, begin), np.where(few_left, end, middle)
    owner = np.repeat(np.arange(len(node)), size)
    at, period = order.suffix[spans(first, size)], shared[node][owner]
    squares = []
    for partner, start in ((at + period, at), (at - period, at - period)):
        ok = np.flatnonzero((partner >= 0) & (partner < len(items)))
        place = order.place[partner[ok]]
        ok = ok[(place >= other[owner[ok]]) & (place < other_end[owner[ok]])]
        squares.append(np.stack([start[ok], period[ok]], axis=1))
    start, period = np.concatenate(squares).T
    end = start + 2 * period
    start = start - order.common(start, start + period, back=True)
    long = end - start >= np.maximum(min_length, min_exponent * period)
    start, end, period = start[long], end[long], period[long]
    # Multiples of a period give the same stretch again; the smallest comes first.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    by = np.lexsort((period, start))
    return np.stack([start, end - start, period], axis=1)[by]


def _repeating(words: np.ndarray, doc: np.ndarray, window: int, n_docs: int) -> np.ndarray:
    """Which documents hold a window of so many words twice."""
    last = max(0, len(words) - window + 1)
    grams = words[:last]
    for j in range(1, window):
        grams = extend_grams(grams, words[j : last + j])
    grams = mix(grams)
    order = np.argsort(grams)
    again = grams[order[1:]] == grams[order[:-1]]
    out = np.zeros(n_docs, bool)
    out[doc[order[1:][again]]] = True
    return out


def collapse(texts: list[str | None], min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> dict[str, object]:
    """The runs of every text, and its words without the repetitions in them."""
    scan = TextScan(texts)
    # Words of different texts never count as equal.
    words = mix(scan.word_hash() ^ mix(scan.word_doc.astype(np.uint64) + np.uint64(1)))
    window = min_length - min_length // min_exponent
    chosen = np.flatnonzero(_repeating(words, scan.word_doc, window, scan.n_docs)[scan.word_doc])
    found = runs_of(words[chosen], min_length, min_exponent)
    start, length, period = chosen[found[:, 0]], found[:, 1], found[:, 2]

    steps = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    kept = np.cumsum(steps[: len(words)]) == 0
    begin, size = scan.word_start[kept], (scan.word_end - scan.word_start)[kept] + 1
    codes = scan.codes[spans(begin, size)]
    codes[np.cumsum(size) - 1] = 32  # what followed each word
    text = codes.tobytes().decode("utf-32-le")
    ends = np.cumsum(np.bincount(scan.word_doc[kept], size, scan.n_docs).astype(np.int64)).tolist()
    collapsed = [text[a : max(a, b - 1)] for a, b in zip([0, *ends], ends, strict=False)]

    doc = scan.word_doc[start]
    offsets = np.searchsorted(doc, np.arange(scan.n_docs + 1)).astype(np.int32)
    first_word = np.searchsorted(scan.word_doc, doc)
    rows = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - first_word, length, period)], ["start", "length", "period"])
    return {"runs": pa.ListArray.from_arrays(pa.array(offsets), rows), "collapsed": pa.array(collapsed, pa.string())}


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``key``, ``runs`` (start, length, period; in order) and ``collapsed`` of every row.

    ``collapsed`` joins the words by one space and leaves out those that lie in a run after its
    first period.  Defined results: a NULL, empty or blank text has no runs and collapses to the
    empty text; repeated rows and rows without key are treated like any other; an empty table
    gives an empty result; extra columns are ignored.
    """
    measure = lambda texts: collapse(texts, min_length, min_exponent)
    return map_texts(docs, [F.col(key)], F.col(text), measure, "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def describe_runs(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the most repetitive run, and digests of runs and text, of every row.

    The run with the greatest length / period stands for its document; ties go to the smallest
    start, then to the smallest period.  A document without runs has NULLs there.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"]))
    top = F.array_min(ranked)
    rows = collapsed.select(key, F.size("runs").cast("long").alias("n_runs"), top.alias("top"), F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select(
        key, "n_runs", "top.start", "top.length", "top.period", F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
