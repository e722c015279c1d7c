"""Whole texts as flat NumPy arrays: words, lines and their hashes.

Tasks that read text in Arrow batches use this instead of Python string objects per word.  A
word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  NULL counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

#: Characters scanned at once; a longer text is scanned alone.
PORTION_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as they were needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PORTION_CHARS + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class TextScan:
    """Code points, word spans and document offsets of several texts.

    ``fold`` may replace code points first, for example to ignore case.
    """

    def __init__(self, texts: Sequence[str | None], fold: Callable[[np.ndarray], np.ndarray] | None = None):
        texts = [t or "" for t in texts]
        self.n_docs = len(texts)
        #: Every text is followed by one line feed, so no word or line crosses documents.
        self.codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32) if texts else np.zeros(0, np.uint32)
        if fold is not None:
            self.codes = fold(self.codes)
        self.doc_end = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        self.doc_start = self.doc_end - np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        gap = (self.codes == 32) | ((self.codes - np.uint32(9)) <= 4)
        before = np.empty_like(gap)
        before[:1] = True
        before[1:] = gap[:-1]
        self.word_start = np.flatnonzero(~gap & before)
        self.word_end = np.flatnonzero(gap & ~before)
        self.word_doc = np.searchsorted(self.doc_end, self.word_start, "right")
        self.n_words = np.bincount(self.word_doc, minlength=self.n_docs)
        self._sums: np.ndarray | None = None

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Number of characters of each document for which ``flags`` is true."""
        return np.add.reduceat(flags, self.doc_start, dtype=np.int64) if self.n_docs else np.zeros(0, np.int64)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the character spans from ``start`` up to ``end``."""
        up, down = _Powers.reach(len(self.codes) + 1)
        if self._sums is None:
            symbols = (self.codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)
            symbols ^= symbols >> np.uint64(31)
            self._sums = np.zeros(len(self.codes) + 1, np.uint64)
            np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start])

    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.word_start, self.word_end)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every line, split at line feeds only."""
        end = np.flatnonzero(self.codes == 10)
        start = np.concatenate(([0], end[:-1] + 1)) if len(end) else end
        return start, end, np.searchsorted(self.doc_end, start, "right")


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the spans that begin at ``start`` and hold ``size`` items, in turn."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - size), size)


def extend_grams(grams: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Rolling hashes of n-grams, made one element longer."""
    return grams * _GRAM_BASE + following


def word_grams(scan: TextScan, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and documents of all windows of ``n`` words that lie in one document."""
    words = scan.word_hash()
    last = max(0, len(words) - n + 1)
    grams = words[:last]
    for j in range(1, n):
        grams = extend_grams(grams, words[j : last + j])
    whole = scan.word_doc[:last] == scan.word_doc[n - 1 :][:last]
    return mix(grams[whole]), scan.word_doc[:last][whole]


def portions(texts: Sequence[str | None], limit: int = PORTION_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` that hold about ``limit`` characters each."""
    begin = size = 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if i > begin and size + length > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += length
    if begin < len(texts):
        yield slice(begin, len(texts))
