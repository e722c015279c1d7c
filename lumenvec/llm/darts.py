"""Near copies by DartMinHash: weighted signatures, banded joining and exact checks.

A document is the set of its windows of five words, each with a weight (one by default, or its
number of occurrences).  Every element owns a region as wide as its weight.  Hashed darts fall
on these regions at times that depend on the element alone; a signature keeps the earliest dart
of each coordinate.  Two signatures then agree in a coordinate with a probability equal to the
weighted Jaccard similarity, and a document costs about as many darts as it has elements or the
signature has coordinates, not their product.

Documents that share a band of coordinates are compared exactly, each with the busiest member
of the band first, its hub, so a group of n copies costs about n comparisons.  Members that this
leaves in another group than the hub are compared with the rest where it can matter: sets are
described by what sets them apart from the hub, and two sets can only be similar enough if these
differences overlap (see ``distant_pairs``).  No candidate link between two groups is lost.  Groups are
the connected sets of documents whose similarity is at least the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.llm.arrow import list_array, map_texts, stored
from lumenvec.llm.textscan import TextScan, mix, word_grams
from lumenvec.operators.components import connected_components
from lumenvec.session import shared_dir
from lumenvec.sources.tables import table_path

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: A pair at the threshold shares a band with probability 1 - (1 - 0.8**5)**25, over 0.9999.
BANDS = 25
BAND_WIDTH = 5

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Chances of at most 0, 1, 2, ... darts in a cell that gets one dart on average.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(20)])


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_owners: int, size: int) -> np.ndarray:
    """A matrix of ``size`` coordinates for each owner of weighted elements.

    ``owner``, ``element`` and ``weight`` name one element a row; an owner's elements differ.
    Owners without positive weight keep the largest unsigned value in every coordinate.
    """
    out = np.full(n_owners * size, _NONE)
    keep = weight > 0
    owner, element, weight = owner[keep], element[keep], weight[keep].astype(np.float64)
    mass = np.bincount(owner, weight, n_owners)
    begin = np.zeros(n_owners, np.int64)
    #: So many darts leave a coordinate empty once in about e**4 / size signatures.
    until = np.ceil(size * (math.log(size + 1) + 4) / np.maximum(mass, 1e-12)).astype(np.int64)
    open_ = mass > 0
    while open_.any():
        row = np.flatnonzero(open_[owner])
        width = np.ceil(weight[row]).astype(np.int64)
        cells = width * (until - begin)[owner[row]]
        row_of = np.repeat(np.arange(len(row)), cells)
        number = np.arange(len(row_of)) - np.repeat(np.cumsum(cells) - cells, cells)
        across, time = number % width[row_of], number // width[row_of] + begin[owner[row]][row_of]
        cell = mix(element[row][row_of] ^ mix((time.astype(np.uint64) << np.uint64(24)) + across.astype(np.uint64)))
        darts = np.searchsorted(_POISSON, _unit(cell), "right")
        at = np.repeat(np.arange(len(cell)), darts)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cell[at] + np.uint64(0x632BE59BD9B4E019) * (nth.astype(np.uint64) + np.uint64(1)))
        hit = across[at] + _unit(mix(dart)) < weight[row][row_of[at]]
        at, dart = at[hit], dart[hit]
        coordinate = (dart % np.uint64(size)).astype(np.int64)
        moment = (time[at].astype(np.uint64) << np.uint64(44)) | (mix(~dart) >> np.uint64(20))
        np.minimum.at(out, owner[row][row_of[at]] * size + coordinate, moment)
        open_ &= (out.reshape(n_owners, size) == _NONE).any(axis=1)
        begin, until = until, until * 2
    return out.reshape(n_owners, size)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and number of occurrences of every text's distinct windows of five words.

    A text of one to four words has one window that holds them all.
    """
    scan = TextScan(texts)
    grams, owner = word_grams(scan, SHINGLE_WORDS)
    short = np.flatnonzero((scan.n_words > 0) & (scan.n_words < SHINGLE_WORDS))
    if len(short):
        first = np.searchsorted(scan.word_doc, short)
        last = first + scan.n_words[short] - 1
        grams = np.concatenate((grams, scan.span_hash(scan.word_start[first], scan.word_end[last])))
        owner = np.concatenate((owner, short))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], grams[first], np.diff(np.append(first, len(grams)))


def _bands(by_count: bool):
    def measure(texts: list[str | None]) -> dict[str, object]:
        owner, element, times = shingles(texts)
        signature = signatures(owner, element, times if by_count else np.ones(len(times)), len(texts), BANDS * BAND_WIDTH)
        keys = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for j in range(BAND_WIDTH):
            keys = mix(keys + signature[:, j::BAND_WIDTH])
        keys[np.bincount(owner, minlength=len(texts)) == 0] = 0
        return {"bands": list_array(keys.view(np.int64))}

    return measure


def _sets(texts: list[str | None]) -> dict[str, object]:
    owner, element, _ = shingles(texts)
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return {"shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(element.view(np.int64)))}


def _checked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose sets are at least so similar."""
    of = lambda side: sets.select(F.col("text_key").alias(side), F.col("shingles").alias(f"of_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(common / (F.size("of_a") + F.size("of_b") - common) >= threshold).select("a", "b")


def _hub_links(shared: DataFrame, sets: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links of band members to hubs, and all pairs of a member and the first hub of its band.

    The busiest member of a band is its hub.  Members too far from it choose a new hub among
    themselves, as long as such rounds find links for at least a tenth of the texts they compare.
    """
    rest, spokes, links = shared, None, None
    while True:
        hubs = rest.groupBy("band").agg(F.max(F.struct("busy", "text_key"))["text_key"].alias("b"))
        rest = stored(rest.join(hubs, "band").where("text_key != b").withColumnRenamed("text_key", "a"))
        pairs = stored(rest.select("a", "b").distinct())
        found = stored(_checked(pairs, sets, threshold))
        spokes = pairs if spokes is None else spokes
        links = found if links is None else links.unionByName(found)
        if found.count() * 10 <= pairs.count():
            return links, spokes
        rest = stored(rest.join(found, ["a", "b"], "left_anti").select("band", F.col("a").alias("text_key"), "busy"))


def distant_pairs(spokes: DataFrame, sets: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of one hub and different groups that may still reach the threshold.

    ``spokes`` pairs texts (``a``) with hubs (``b``).  A text's difference D is what only one of
    it and its hub H has.  Two sets X and Y reach the threshold t if at most c * (|X| + |Y|)
    elements are not common, with c = (1 - t) / (1 + t); D(X) and D(Y) then have at least
    (|D(X)| + |D(Y)| - c * (|X| + |Y|)) / 2 elements in common.  At least one of the two is a
    stray, in another group than the hub, so its difference is above c times its own size and
    the hub's.  Both facts bound the common elements from one side alone:

    - by (|D(X)| + c * (|H| - |X|)) / 2 if the other text is a stray;
    - by (|D(X)| - c * (|H| + |X|)) / 2 if X is a stray and the other text is not.

    Elements that a single group holds cannot be common and are dropped.  The others are put in
    order from the rarest on, and only so many first ones are joined as could miss each other.
    """
    c = (1 - threshold) / (1 + threshold)
    groups = connected_components(links, "a", "b")
    of = lambda side: groups.select(F.col("id").alias(side), F.col("component").alias(f"grp_{side}"))
    named = spokes.join(of("a"), "a", "left").join(of("b"), "b", "left")
    named = named.select("a", "b", F.coalesce("grp_a", "a").alias("grp"), (F.coalesce("grp_a", "a") != F.coalesce("grp_b", "b")).alias("stray"))
    named = stored(named)
    named = named.join(named.where("stray").select("b").distinct(), "b")
    shingles_of = lambda side: sets.select(F.col("text_key").alias(side), F.col("shingles").alias(f"of_{side}"))
    both = named.join(shingles_of("a"), "a").join(shingles_of("b"), "b")
    apart = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    both = both.select("a", F.col("b").alias("hub"), "grp", "stray", apart.alias("apart"), F.size("of_a").alias("n"), F.size("of_b").alias("n_hub"))
    single = stored(both.select("*", F.size("apart").alias("d"), F.explode("apart").alias("element")).drop("apart"))
    held = single.groupBy("hub", "element").agg(F.count("*").alias("times"), F.min("grp").alias("low"), F.max("grp").alias("high"))
    kept = single.join(held.where("low != high").drop("low", "high"), ["hub", "element"])
    kept = kept.groupBy("hub", "a").agg(
        *(F.first(x).alias(x) for x in ("grp", "stray", "n", "n_hub", "d")), F.array_sort(F.collect_list(F.struct("times", "element"))).alias("common")
    ).withColumn("s", F.size("common"))

    def first_ones(rows: DataFrame, least: Column, names: dict[str, str]) -> DataFrame:
        """The elements of each text up to the last that can be the first common one."""
        rows = rows.withColumn("last", F.col("s") - F.greatest(F.lit(1), F.floor(least - 1e-9) + 1) + 1).where("last > 0")
        rows = rows.select("*", F.posexplode(F.slice("common", F.lit(1), F.col("last").cast("int"))).alias("at", "x"))
        return rows.select("hub", F.col("x.element").alias("element"), *(F.col(x).alias(y) for x, y in names.items()))

    kept = stored(kept)
    left = first_ones(kept.where("stray"), (F.col("d") - c * (F.col("n_hub") + F.col("n"))) / 2, {"a": "a", "grp": "grp_a", "n": "n_a", "d": "d_a", "s": "s_a", "at": "at_a"})
    right = first_ones(kept, (F.col("d") + c * (F.col("n_hub") - F.col("n"))) / 2, {"a": "b", "grp": "grp_b", "stray": "stray_b", "n": "n_b", "d": "d_b", "s": "s_b", "at": "at_b"})
    least = F.ceil((F.col("d_a") + F.col("d_b") - c * (F.col("n_a") + F.col("n_b"))) / 2 - 1e-9)
    may_link = (
        (F.col("grp_a") != F.col("grp_b"))
        & (~F.col("stray_b") | (F.col("a") < F.col("b")))
        & (F.least(F.col("s_a") - F.col("at_a"), F.col("s_b") - F.col("at_b")) >= least)
    )
    same = (left["hub"] == right["hub"]) & (left["element"] == right["element"])
    return left.join(right, same & may_link).select("a", "b").distinct()


def _text_key(key: str, text: str) -> Column:
    """A digest of the text; a row without text has one of its own, made of its key."""
    none = F.concat(F.lit(b"\0"), F.unhex(F.md5(F.coalesce(F.col(key).cast("string"), F.lit("")))))
    return F.coalesce(F.unhex(F.md5(F.col(text).cast("string"))), none)


def _grouped(docs: DataFrame, key: str, text: str, threshold: float, by_count: bool) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``text_key`` of every row; ``text_key``, ``first`` (id, text_key) of every text."""
    spark = docs.sparkSession
    shared_dir(spark)
    text_key = _text_key(key, text)
    marks = stored(map_texts(docs, [F.col(key).alias("id"), text_key.alias("text_key")], F.col(text), _bands(by_count), "bands array<long>"))
    texts = marks.groupBy("text_key").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"))

    members = texts.where("id is not null").select("text_key", "id", F.explode("bands").alias("band")).where("band != 0")
    crowds = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(crowds, "band"))
    busy = shared.groupBy("text_key").agg(F.sum("n").alias("busy"), F.min("id").alias("id"))
    shared = stored(shared.select("band", "text_key").join(busy.drop("id"), "text_key"))
    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), text_key.alias("text_key")).join(busy.select("id", "text_key"), ["id", "text_key"])
    sets = stored(map_texts(chosen, [F.col("text_key")], F.col("text"), _sets, "shingles array<long>").dropDuplicates(["text_key"]))

    links, spokes = _hub_links(shared, sets, threshold)
    apart = stored(distant_pairs(spokes, sets, links, threshold))
    links = stored(links.unionByName(_checked(apart, sets, threshold)))

    groups = connected_components(links, "a", "b").withColumnRenamed("id", "text_key")
    named = texts.select("text_key", "id").join(groups, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    row = F.struct("id", "text_key")
    first = F.coalesce(F.min(F.when(F.col("id").isNotNull(), row)), F.min(row))
    firsts = named.groupBy("component").agg(first.alias("first"))
    return marks.select("id", "text_key"), named.join(firsts, "component").select("text_key", "first")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, by_count: bool = False
) -> DataFrame:
    """``key`` of every row with ``group_id``, the smallest key of its group of near copies.

    ``by_count`` weighs a shingle by its occurrences when candidates are sought; the exact
    check always compares the sets of shingles.

    Defined results: rows with equal texts are one group, also when the text is empty or has
    no word; a row whose text is NULL is a group of its own; a row without key joins groups of
    equal texts only; repeated rows stay, with the same group; an empty table gives an empty
    result; extra columns are ignored.
    """
    rows, texts = _grouped(docs, key, text, threshold, by_count)
    return rows.join(texts, "text_key").select(F.col("id").alias(key), F.col("first.id").alias("group_id"))


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One document of each group of near copies, that with the smallest key, with all columns."""
    _, texts = _grouped(docs, key, text, threshold, False)
    kept = texts.where("first.text_key = text_key").select(F.col("first.id").alias("__id"), F.col("text_key").alias("__text"))
    named = docs.withColumn("__key", _text_key(key, text))
    same = F.col(key).eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__text"))
    return named.join(kept, same, "left_semi").dropDuplicates([key, "__key"]).drop("__key")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every row of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
