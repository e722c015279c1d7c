"""Phrase mining: frequent word sequences whose words attract each other, from FM-indexes.

Texts are cut into shards.  Each shard gets an FM-index over word ids in both directions: the words
before all suffixes in sorted order, and the same of the reversed text.  A phrase is an interval in
each; adding a word to its left or right end gives the intervals of all longer phrases at once, with
their counts.  Suffixes are sorted by their first words only, as many as the longest phrase has.

A phrase is frequent in the whole corpus only if its words and neighbouring pairs are.  So the
stored indexes are asked several times, and counts are summed across shards each time: for words,
for pairs of frequent words, for triples of frequent pairs, and for phrases made of frequent
triples.  What is frequent is told to the shards by bit sets of fixed size.  These may let infrequent
phrases pass, which the final exact counts then drop; they never hide a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenvec.llm.arrow import stored
from lumenvec.llm.textscan import TextScan, extend_grams, mix, portions, spans
from lumenvec.session import ship_library
from lumenvec.sources.tables import table_path

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
NO_LANGUAGE = "und"
#: Words in one index, about.
SHARD_WORDS = 1_000_000
#: Bit sets have 2**27 bits: 16 MB, whatever the corpus holds.
_SLOT, _BIT = 43, 37
_BREAKS = np.frombuffer(b".,;:!?", np.uint8)


def _fold(codes: np.ndarray) -> np.ndarray:
    """A to Z in lower case; characters that end a piece of text as line feeds."""
    codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
    codes[np.isin(codes, _BREAKS)] = 10
    return codes


# -- the index of a shard -----------------------------------------------------------------
def _words_before(words: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix, with suffixes sorted by their first ``depth`` words.

    The sequence counts as a ring.
    """
    key, limit, base = words.astype(np.int64), int(words.max(initial=0)) + 1, int(words.max(initial=0)) + 1
    for width in range(1, depth):
        if limit * base >= 1 << 63:  # replace keys by their ranks before they overflow
            key = np.unique(key, return_inverse=True)[1].astype(np.int64)
            limit = len(key)
        key, limit = key * base + np.roll(words, -width), limit * base
    return np.roll(words, 1)[np.argsort(key)]


def _steps(before: np.ndarray) -> np.ndarray:
    """Where each suffix stands after the word before it was added."""
    out = np.empty(len(before), np.int64)
    out[np.argsort(before, kind="stable")] = np.arange(len(before))
    return out


class PhraseIndex:
    """Intervals of phrases in a text and in its reverse.  Word 0 parts pieces of text."""

    def __init__(self, forward: np.ndarray, backward: np.ndarray):
        self.before, self._steps = (forward, backward), [None, None]
        self.counts = np.bincount(forward)
        self.first = np.cumsum(self.counts) - self.counts

    def steps(self, side: int) -> np.ndarray:
        if self._steps[side] is None:
            self._steps[side] = _steps(self.before[side])
        return self._steps[side]

    def grow(self, phrases: np.ndarray, low: tuple[np.ndarray, np.ndarray], size: np.ndarray, left: bool, allowed: Callable[[np.ndarray], np.ndarray], last: bool) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
        """All ``allowed`` phrases that are one word longer on the chosen side: words, intervals
        (unless it is the ``last`` step) and counts."""
        near, far = (0, 1) if left else (1, 0)
        at = spans(low[near], size)
        owner = np.repeat(np.arange(len(size)), size)
        word = self.before[near][at]
        order = np.argsort(owner * len(self.counts) + word, kind="stable")
        owner, word = owner[order], word[order]
        new = np.ones(len(order), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])
        begin = np.flatnonzero(new)
        found = np.diff(np.append(begin, len(order)))
        owner, word = owner[begin], word[begin]
        # In the other direction, an interval's parts stand in the order of the added word.
        in_far = low[far][owner] + begin - (np.cumsum(size) - size)[owner]
        keep = np.flatnonzero(word > 0)
        longer = np.column_stack((word[keep], phrases[owner[keep]]) if left else (phrases[owner[keep]], word[keep]))
        good = allowed(longer)
        keep, longer = keep[good], longer[good]
        both = low if last else (self.steps(near)[at[order[begin[keep]]]], in_far[keep])
        return longer, both if left else both[::-1], found[keep]

    def phrases(self, words: np.ndarray, depth: int, allowed: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases of 2 up to ``depth`` words that start from ``words``, and their counts."""
        phrases, low, size = words[:, None], (self.first[words],) * 2, self.counts[words]
        for n in range(2, depth + 1):
            phrases, low, size = self.grow(phrases, low, size, n % 2 == 1, allowed, n == depth)
            yield phrases, size


def _language_hash(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


class _Shard:
    """Collects the words of texts until they fill an index."""

    def __init__(self):
        self.ids: dict[int, int] = {}
        self.words, self.langs, self.parts, self.size = [], [], [], 0

    def add(self, texts: list[str | None], langs: list[str]) -> None:
        scan = TextScan(texts, _fold)
        if not len(scan.word_start):
            return
        names = sorted(set(langs))
        tags = np.array([_language_hash(x) for x in names], np.uint64)
        lang = np.array([names.index(x) for x in langs])[scan.word_doc]
        keys, first, word = np.unique(mix(scan.word_hash() ^ tags[lang]), return_index=True, return_inverse=True)
        known = np.array([self.ids.get(k, 0) for k in keys.tolist()], np.int32)
        new = np.flatnonzero(known == 0)
        text = scan.codes.tobytes().decode("utf-32-le")
        self.words += [text[a:b] for a, b in zip(scan.word_start[first[new]].tolist(), scan.word_end[first[new]].tolist(), strict=True)]
        self.langs += [names[i] for i in lang[first[new]].tolist()]
        known[new] = np.arange(len(self.ids) + 1, len(self.ids) + 1 + len(new))
        self.ids.update(zip(keys[new].tolist(), known[new].tolist(), strict=True))
        piece = np.cumsum((scan.codes - np.uint32(10)) <= 3)[scan.word_start]
        ends = np.append(np.flatnonzero(piece[1:] != piece[:-1]) + 1, len(piece))
        self.parts.append(np.insert(known[word], ends, 0))
        self.size += len(piece)

    def row(self) -> pa.RecordBatch:
        words = np.concatenate(self.parts)
        forward, backward = _words_before(words, MAX_WORDS), _words_before(words[::-1], MAX_WORDS)
        counts = np.bincount(words, minlength=len(self.words) + 1)[1:]
        keys = np.fromiter(self.ids, np.uint64, len(self.ids)).view(np.int64)
        one = lambda values, kind: pa.array([values], kind)
        lists = {"words": one(self.words, pa.list_(pa.string())), "langs": one(self.langs, pa.list_(pa.string())), "keys": one(keys, pa.list_(pa.int64())), "counts": one(counts, pa.list_(pa.int64()))}
        return pa.RecordBatch.from_pydict(lists | {"forward": one(forward.astype("<i4").tobytes(), pa.binary()), "backward": one(backward.astype("<i4").tobytes(), pa.binary())})


def build_indexes(docs: DataFrame, text: str = "text", lang: str = "lang", shard_words: int = SHARD_WORDS) -> DataFrame:
    """One stored row per shard: its words with language, key and count, and its FM-index."""
    ship_library(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            texts, langs = (batch.column(i).to_pylist() for i in range(2))
            for part in portions(texts):
                shard.add(texts[part], langs[part])
                if shard.size >= shard_words:
                    yield shard.row()
                    shard = _Shard()
        if shard.size:
            yield shard.row()

    source = docs.select(F.col(text).cast("string"), F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)))
    schema = "words array<string>, langs array<string>, keys array<long>, counts array<long>, forward binary, backward binary"
    # A file each, so that a task reads only as many indexes as fit into a split.
    return stored(source.mapInArrow(build, schema), maxRecordsPerFile=1)


# -- the whole corpus ---------------------------------------------------------------------
def _bit_set(keys: DataFrame) -> np.ndarray:
    """A bit for each ``key``, in as many words as the set has slots, at most 2**21."""
    slot, bit = F.shiftrightunsigned("key", _SLOT), F.shiftrightunsigned("key", _BIT).bitwiseAND(63).cast("int")
    rows = keys.select(slot.alias("slot"), bit.alias("bit")).selectExpr("slot", "shiftleft(1L, bit) AS bits")
    found = rows.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(1 << (64 - _SLOT), np.int64)
    out[found["slot"]] = found["bits"]
    return out.view(np.uint64)


def _in_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bits[(keys >> np.uint64(_SLOT)).astype(np.int64)] >> ((keys >> np.uint64(_BIT)) & np.uint64(63))) & np.uint64(1) == 1


def _phrase_keys(words: np.ndarray) -> np.ndarray:
    """One key for the words in each row; a single word keeps its own."""
    out = words[:, 0]
    for j in range(1, words.shape[1]):
        out = mix(extend_grams(out, words[:, j]))
    return out


def _ask(indexes: DataFrame, columns: list[str], answer: Callable[[dict[str, object]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``answer`` yields for every stored index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from answer({c: batch.column(c)[i] for c in columns})

    return indexes.select(*columns).mapInArrow(run, schema)


def _opened(row: dict[str, object], words: np.ndarray) -> tuple[PhraseIndex, np.ndarray, np.ndarray]:
    """The index, the keys of its words, and the ids of those that are frequent."""
    index = PhraseIndex(*(np.frombuffer(row[c].as_buffer(), "<i4") for c in ("forward", "backward")))
    keys = np.concatenate(([0], row["keys"].values.to_numpy())).astype(np.int64).view(np.uint64)
    return index, keys, np.flatnonzero(_in_set(words, keys) & (np.arange(len(keys)) > 0))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, f`` of all phrases of up to five words that occur so often, and
    ``lang, n`` with the number of all words.  Words of a phrase are joined by one space."""
    spark = docs.sparkSession
    indexes = build_indexes(docs, text, lang, shard_words)
    each = indexes.select(F.explode(F.arrays_zip("langs", "words", "keys", "counts")).alias("w")).select("w.*")
    words = stored(each.groupBy(F.col("langs").alias("lang"), F.col("words").alias("phrase")).agg(F.sum("counts").alias("f"), F.first("keys").alias("key")))
    totals = stored(words.groupBy("lang").agg(F.sum("f").alias("n")))
    often = words.where(F.col("f") >= min_count)
    frequent = spark.sparkContext.broadcast(_bit_set(often))
    sets = [frequent]

    def allowed(keys: np.ndarray, shorter: list) -> Callable[[np.ndarray], np.ndarray]:
        """Whether a phrase's first and last words, as many as a set in ``shorter`` holds, are frequent."""

        def check(found: np.ndarray) -> np.ndarray:
            n = min(found.shape[1] - (len(shorter) < found.shape[1]), len(shorter))
            bits = shorter[n - 1].value
            return _in_set(bits, _phrase_keys(keys[found[:, :n]])) & _in_set(bits, _phrase_keys(keys[found[:, -n:]]))

        return check

    for size in (2, 3):

        def count(row: dict[str, object], size: int = size, shorter: list = list(sets)) -> Iterator[pa.RecordBatch]:
            index, keys, seeds = _opened(row, shorter[0].value)
            *_, (found, counts) = index.phrases(seeds, size, allowed(keys, shorter))
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_keys(keys[found]).view(np.int64)), pa.array(counts)], names=["key", "n"])

        counted = _ask(indexes, ["keys", "forward", "backward"], count, "key long, n long").groupBy("key").agg(F.sum("n").alias("f"))
        sets.append(spark.sparkContext.broadcast(_bit_set(counted.where(F.col("f") >= min_count))))

    def longer(row: dict[str, object]) -> Iterator[pa.RecordBatch]:
        index, keys, seeds = _opened(row, frequent.value)
        names = np.array([None, *row["words"].as_py()], object)
        langs = np.array([None, *row["langs"].as_py()], object)
        for found, counts in index.phrases(seeds, MAX_WORDS, allowed(keys, sets)):
            phrases = [" ".join(x) for x in names[found].tolist()]
            kind = np.full(len(found), found.shape[1], np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(langs[found[:, 0]], pa.string()), pa.array(phrases, pa.string()), pa.array(kind), pa.array(counts)], names=["lang", "phrase", "words", "n"])

    many = _ask(indexes, ["words", "langs", "keys", "forward", "backward"], longer, "lang string, phrase string, words int, n long")
    many = many.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    return stored(often.select("lang", "phrase", F.lit(1).alias("words"), "f").unionByName(many)), totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The phrases of 2 to 5 words of each language whose words attract each other most.

    A phrase that occurs ``a`` times is cut in two; with ``l`` and ``r`` occurrences of the parts
    and ``n`` words in all, the cut scores ``floor(1000 * a * n / (l * r))``.  The lowest score
    counts, ties go to the shortest first part.  Phrases that only occur inside one longer
    frequent phrase are left out.  Returns the ``top`` phrases of each language: ``lang, rank,
    phrase, a, l, r, n, score``.

    Defined results: a NULL text has no words; a NULL language is called ``und``; equal scores
    are ordered by ``a``, then by phrase; repeated rows count each time; an empty table gives an
    empty result; extra columns are ignored.
    """
    found, totals = frequent_phrases(docs, text, lang, min_count, shard_words)
    part = lambda begin, size: F.array_join(F.slice(F.split("phrase", " "), begin, size), " ")
    candidates = found.where("words > 1")

    # A longer phrase holds one that is a word shorter at either end, and that one at least as often.
    inside = candidates.where("words > 2").select("lang", "f", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    open_ = candidates.join(inside.distinct(), ["lang", "phrase", "f"], "left_anti")

    cuts = open_.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    of = lambda side, name: found.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    cuts = cuts.withColumn("over", 1000 * wide("a") * wide("n")).withColumn("under", wide("l") * wide("r")).withColumn("score", F.expr("over div under"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the whole ``documents`` table."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
