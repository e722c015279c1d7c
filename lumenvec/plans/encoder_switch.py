"""Move a store to another encoder while searches go on.

All rows are encoded beside the current vectors, in buckets that a restart does not repeat.  Then
the new vectors of all entities, their flags and the encoder's name become visible with one commit,
so no search ever meets vectors of two encoders.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.plans.encode_once import ENCODER_TABLE, embed_once, encoder_name, named
from lumenvec.plans.presets import ENTITIES, EntitySpec
from lumenvec.plans.refresh import ROWS_PER_BUCKET
from lumenvec.plans.search import batch_search
from lumenvec.sources.store import TableStore


def _encoded(store: TableStore, spec: EntitySpec, encoder, run: str, rows_per_bucket: int, options: dict) -> DataFrame:
    """``id, text, embedding`` of all rows of an entity, as they were when the run began."""
    name = f"{run}/texts-{spec.name}"
    if not store.committed(name):
        rows = store.read(spec.name)
        buckets = max(1, math.ceil(rows.count() / rows_per_bucket))
        texts = spec.texts(store.read, rows=rows).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
        store.write(name, texts, partition_by="bucket")
    texts = store.read(name)
    parts = []
    for bucket in range((texts.agg(F.max("bucket")).first()[0] or 0) + 1):
        part = f"{run}/{spec.name}-{bucket:05d}"
        if not store.committed(part):
            due = texts.where(F.col("bucket") == bucket).select("id", "text")
            store.write(part, embed_once(store, due, encoder, part.removeprefix("_runs/"), **options).select("id", "embedding"))
        parts.append(part)
    return texts.select("id", "text").join(store.read_together(parts), "id")


def switch_encoder(store: TableStore, encoder, run_time: dt.datetime, rows_per_bucket: int = ROWS_PER_BUCKET, **options) -> DataFrame:
    """Replace all vectors by those of ``encoder``; returns ``entity, item_id, encoder, embedding, created_at``.

    A row that could not be encoded has no vector afterwards and stays pending, and so does one whose
    text changed while the run was under way; all other flags are false.  ``switch_report`` holds
    the rows found and stored per entity.  Started again with the same ``run_time``, a stopped run
    goes on where it was.  ``options`` go to :func:`lumenvec.operators.encode.embed`.
    """
    run = f"_runs/switch-{run_time.strftime('%Y%m%dT%H%M%S%f')}"
    if not store.tagged(ENCODER_TABLE, run):
        new, counts = {ENCODER_TABLE: named(store, encoder)}, []
        for spec in ENTITIES:
            rows = _encoded(store, spec, encoder, run, rows_per_bucket, options)
            good = rows.where(F.col("embedding").isNotNull())
            new[spec.vector_table] = good.select(F.col("id").alias(spec.vector_key), "embedding", F.lit(run_time).cast("timestamp").alias("created_at"))
            new[spec.name] = _with_flags(store, spec, good.select("id", "text"))
            counts.append(rows.agg(F.lit(spec.name).alias("entity"), F.count("*").alias("found"), F.count("embedding").alias("stored")))
        new["switch_report"] = reduce(DataFrame.unionByName, counts)
        store.write_together(new, tag=run)
    return reduce(DataFrame.unionByName, [
        store.read(s.vector_table).select(
            F.lit(s.name).alias("entity"), F.col(s.vector_key).alias("item_id"), F.lit(encoder.cache_key()).alias("encoder"), "embedding", "created_at"
        )
        for s in ENTITIES
    ])


def _with_flags(store: TableStore, spec: EntitySpec, encoded: DataFrame) -> DataFrame:
    """The entity's rows, pending unless their text is the one in ``encoded``."""
    rows = store.read(spec.name)
    done = spec.texts(store.read, rows=rows).join(encoded, ["id", "text"], "left_semi")
    done = done.select(F.col("id").alias(spec.key), F.lit(False).alias("__pending")).distinct()
    columns = [c for c in rows.columns if c != spec.flag]
    return rows.join(done, spec.key, "left").select(*columns, F.coalesce("__pending", F.lit(True)).alias(spec.flag))


def search_store(store: TableStore, requests: DataFrame, encoder) -> DataFrame:
    """Answer search requests from a store's vectors; fails if another encoder made them."""
    found = encoder_name(store)
    if found is not None and found != encoder.cache_key():
        raise ValueError(f"the stored vectors come from {found}, not from {encoder.cache_key()}")
    return batch_search(store.read, requests, encoder)
