"""Place rows on shards through a lookup table filled by permutations.

Every shard has its own preference order over the slots of a table of prime size: a start and a
step, both hashed from its name.  Shards take turns, each claiming the first free slot of its
order, until the table is full.  All shards get equally many slots, give or take one, and when a
shard joins or leaves, few other slots change hands.  A row's key is hashed to a slot; a join with
the broadcast table, whose size is fixed, finds its shard in constant time without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.sources.tables import table_path

#: A prime, and the largest table that is built.  With 64 shards, slots differ by under 0.1 %.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the owning shard for each of ``size`` slots; ``size`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= size <= TABLE_SIZE:
        raise ValueError(f"shards need distinct names, and the table 1 to {TABLE_SIZE} slots and no fewer than shards")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime, so that every order reaches all slots")
    hashed = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest()) for name in shards]
    at = [h % size for h in hashed]
    step = [(h >> 64) % (size - 1) + 1 for h in hashed]
    table, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
    return table


def place(rows: DataFrame, key: str, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``; columns of these names are replaced.

    Defined results: equal keys share a shard; a NULL key has a slot like any other value;
    repeated rows stay; an empty table gives an empty result.
    """
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    table = rows.sparkSession.range(size).select(
        F.col("id").alias("slot"), F.element_at(names, F.element_at(owners, F.col("id").cast("int") + 1).cast("int") + 1).alias("shard")
    )
    slots = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)))
    return slots.join(F.broadcast(table), "slot").select(*slots.columns, "shard")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every row of the whole ``documents`` table."""
    return place(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source"), "doc_id").select("doc_id", "shard", "slot", "source")
