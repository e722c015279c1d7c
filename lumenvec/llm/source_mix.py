"""Mix sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equally many words.  Blocks go to sources by highest quotients
target / (2 * seats + 1), and a source's blocks go to its shards, each about a million words,
in the same way.  Within a shard, documents stand in seeded random order; the shard's blocks are
the first ones of that order, and start again from the first when the quota exceeds the shard.

Every step is a DataFrame operation.  Only one row per source, or per shard of one source, meets
in a window; the quotients that are sure to win are counted, not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenvec.llm.arrow import stored
from lumenvec.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source or document gives more than so many times its words.
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARD_WORDS = 1_000_000


def apportion(units: DataFrame, group: list[str], unit: str, share: str, seats: str) -> DataFrame:
    """Add ``quota``: how many of a group's ``seats`` each unit gets by its ``share``.

    Highest quotients of share / 1, share / 3, share / 5 and so on win; ties go to the unit that
    comes first.  A group of n units lists only its about 2 n undecided quotients.
    """
    whole = Window.partitionBy(*group)
    units = units.withColumn("__sum", F.sum(share).over(whole)).withColumn("__n", F.count("*").over(whole))

    def rounded(total: Column) -> Column:
        """Seats with a quotient above the one at which shares would round to ``total`` seats."""
        exact = F.when(F.col("__sum") > 0, F.greatest(total, F.lit(0)) * F.col(share) / F.col("__sum")).otherwise(0.0)
        return F.floor(exact + 0.5).cast("long")

    # Rounding n shares adds or loses at most n / 2 seats; one more guards against rounding errors.
    sure = F.greatest(rounded(F.col(seats) - F.col("__n") / 2 - 1), F.lit(0))
    most = rounded(F.col(seats) + F.col("__n") / 2 + 1)
    units = units.withColumn("__sure", sure).withColumn("__most", F.greatest(most, sure)).withColumn("__left", F.col(seats) - F.sum("__sure").over(whole))
    open_ = units.where("__most > __sure").select(*group, unit, share, "__left", F.explode(F.expr("sequence(__sure, __most - 1)")).alias("__seat"))
    order = Window.partitionBy(*group).orderBy(F.desc(F.col(share) / (2 * F.col("__seat") + 1)), F.col(unit).asc_nulls_last(), "__seat")
    won = open_.withColumn("__rank", F.row_number().over(order)).where("__rank <= __left").groupBy(*group, unit).agg(F.count("*").alias("__won"))
    won = won.select(*(F.col(c).alias(f"__{i}") for i, c in enumerate([*group, unit])), "__won")
    same = [F.col(c).eqNullSafe(F.col(f"__{i}")) for i, c in enumerate([*group, unit])]
    joined = units.join(won, same, "left").withColumn("quota", F.col("__sure") + F.coalesce("__won", F.lit(0)))
    return joined.drop("__sum", "__n", "__sure", "__most", "__left", "__won", *(f"__{i}" for i in range(len(same))))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources share the sum of all sizes by weight; one that would exceed ``max_repeats`` times its
    size stops there, and the others share the rest.  In order of the share at which a source
    stops, it stops if what earlier ones leave still gives it too much.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).withColumn("__cap", max_repeats * F.col("source_size"))
    by_cap = everything.orderBy(F.col("__cap") / F.col("weight"), F.col("source").asc_nulls_last())
    after, before = by_cap.rowsBetween(0, Window.unboundedFollowing), by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(before), F.lit(0))
    ranked = ranked.withColumn("__level", rest / F.sum("weight").over(after))
    stops = F.col("__level") * F.col("weight") >= F.col("__cap")
    level = F.max(F.when(~stops, F.col("__level"))).over(everything)
    return ranked.withColumn("target", F.when(stops, F.col("__cap").cast("double")).otherwise(level * F.col("weight"))).drop("__cap", "__level", "weight")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 11) -> DataFrame:
    """``size``, ``source_size``, ``target`` and ``taken`` (all in words) of every row.

    Defined results: a NULL, empty or blank text has size 0 and gives nothing; a NULL source is a
    source of its own and comes last; rows with the same key and size stand next to each other
    in the random order and each count; an empty table gives an empty result; extra columns are
    ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), size.alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    blocks = F.ceil(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS)
    sources = apportion(targets.withColumn("all", F.lit(0)).withColumn("seats", blocks), ["all"], "source", "target", "seats")
    sources = stored(sources.select("source", "source_size", "target", F.col("quota").alias("source_quota")))

    named = sources.withColumnRenamed("source", "__source")
    placed = sized.join(named, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    shards = F.ceil((F.col("source_size") + 1) / SHARD_WORDS)
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed)), shards))
    shard_sizes = placed.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shard_sizes, ["source"], "shard", "shard_size", "source_quota")
    quotas = stored(quotas.select(F.col("source").alias("__source"), F.col("shard").alias("__shard"), "shard_size", "quota"))

    # Rows without words take nothing; dealt out by their keys, they never fill a shard's window.
    blank = F.when(F.col("size") == 0, F.xxhash64("id"))
    order = Window.partitionBy("source", "shard", blank).orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("begin", F.coalesce(F.sum("size").over(order), F.lit(0)))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("__source")) & (F.col("shard") == F.col("__shard")))
    words = F.least(F.col("quota") * BLOCK_WORDS, MAX_REPEATS * F.col("shard_size"))
    times = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    part = F.least(F.greatest(words - times * F.col("shard_size") - F.col("begin"), F.lit(0)), F.col("size"))
    return placed.select(F.col("id").alias(key), "source", "size", "source_size", "target", (times * F.col("size") + part).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 11) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Only whole documents are returned: one of which at least half a turn is taken counts as
    taken.  Rows with the same key are repeated equally often.
    """
    taken = mix_sources(docs, key, text, source, seed).where("taken > 0")
    times = taken.groupBy(F.col(key).alias("__id")).agg(F.max(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int").alias("__times"))
    chosen = docs.join(times.where("__times > 0"), F.col(key).eqNullSafe(F.col("__id")))
    return chosen.withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*docs.columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every row of the whole ``documents`` table the mix takes."""
    mixed = mix_sources(spark.read.parquet(table_path(folder, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
