"""Upsert vectors: replace rows whose key is new, insert new keys, keep the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``old`` rows whose key is not in ``new``, plus every row of ``new``.

    ``new`` must hold each key once.  Both sides are shuffled on the key at most once; the
    anti join only needs the new keys.
    """
    new_keys = new.select(key)
    kept = old.join(new_keys, key, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def upsert_within(old: DataFrame, new: DataFrame, key: str, part: str) -> DataFrame:
    """As :func:`upsert`, for rows that are to lie together by ``part``, which follows from the key.

    All rows are shuffled once, by ``part``.
    """
    return _marked(old, new.select(*old.columns), key, part).where("__new = __changed").drop("__new", "__changed")


def delete_within(old: DataFrame, gone: DataFrame, key: str, part: str) -> DataFrame:
    """``old`` rows whose key is not in ``gone`` (``key, part``), shuffled once, by ``part``."""
    return _marked(old, gone.select(key, part), key, part).where("NOT __changed").drop("__new", "__changed")


def _marked(old: DataFrame, new: DataFrame, key: str, part: str) -> DataFrame:
    """The rows of both, with ``__new`` for those of ``new`` and ``__changed`` where ``new`` holds the key."""
    both = old.withColumn("__new", F.lit(False)).unionByName(new.withColumn("__new", F.lit(True)), allowMissingColumns=True)
    return both.repartition(part).withColumn("__changed", F.max("__new").over(Window.partitionBy(part, key)))


def latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` columns, compared left to right.

    Written as ``max(struct(order..., payload...))`` so that the choice is a partial
    aggregation: a key with a huge number of rows is reduced inside each map task instead
    of being sorted in one task, as a window would.
    """
    best = df.groupBy(key).agg(F.max(F.struct(*order, *payload)).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in order + payload])

