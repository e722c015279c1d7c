"""Incremental refresh: embed pending rows, upsert their vectors, clear their flags.

One refresh of one entity, for run time ``T``:

1. **Snapshot.**  The pending rows are rendered to text once and written, split into key
   buckets (``pmod(xxhash64(id), n)``).  With nothing pending the run ends here and writes
   nothing.
2. **Encode.**  The distinct texts of each bucket that no earlier run has encoded are encoded
   (:mod:`lumenvec.plans.encode_once`), and the bucket's output is written as its own table.  A
   restart skips buckets already written, so finished work is never repeated.
3. **Upsert.**  Successfully encoded rows replace or add vectors (``created_at = T``); only the
   key ranges that hold them are written again.
4. **Flags.**  Only then are the stored rows' flags set to false, as a patch beside the entity
   table, and only if the row still has the text that was encoded: one that was edited in the
   meantime stays pending.  A stop between 3 and 4 repeats step 4 on restart and loses nothing.

All intermediate tables live in the run's folder of the :class:`TableStore`, named after the
entity and ``T``, and the two table writes carry the run as their commit tag; restarting
with the same ``T`` resumes.  Rows whose encoding fails keep
their flag and any old vector.  Only counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenvec.operators.flags import ensure_flag, mark_all, pending
from lumenvec.plans.encode_once import ENCODER_TABLE, embed_once, named, require_encoder
from lumenvec.plans.presets import BY_NAME, ENTITIES, EntitySpec
from lumenvec.sources.store import TableStore

#: Rows per encode bucket; each bucket is one durable unit of progress.
ROWS_PER_BUCKET = 2_000_000

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("found", T.LongType()),
        T.StructField("processed", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _run_id(spec: EntitySpec, run_time: dt.datetime) -> str:
    return f"_runs/{spec.name}-{run_time.strftime('%Y%m%dT%H%M%S%f')}"


def refresh_entity(
    store: TableStore,
    spec: EntitySpec,
    encoder,
    run_time: dt.datetime,
    batch_size: int = 32,
    max_attempts: int = 3,
    retry_delay: float = 5.0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    rows: DataFrame | None = None,
    run_name: str | None = None,
) -> tuple[int, int]:
    """Refresh one entity; returns (rows found pending, rows stored).

    ``rows`` limits the run to these entity rows (for example one micro-batch of a stream);
    by default all pending rows of the stored table are taken.  ``run_name`` names the
    run's intermediate tables; by default it is derived from the entity and ``run_time``.
    """
    run = f"_runs/{spec.name}-{run_name}" if run_name else _run_id(spec, run_time)
    snapshots = store.names(f"{run}/texts-")
    if snapshots:
        texts_name = snapshots[0]
        found = None
    else:
        source = store.read(spec.name) if rows is None else rows
        found = pending(source, spec.flag).count()
        if found == 0:
            return 0, 0
        buckets = max(1, math.ceil(found / rows_per_bucket))
        texts_name = f"{run}/texts-{buckets:05d}"
        snapshot = spec.texts(store.read, rows=pending(source, spec.flag)).withColumn(
            "bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
        )
        store.write(texts_name, snapshot, partition_by="bucket")
    require_encoder(store, encoder)
    texts = store.read(texts_name)
    buckets = int(texts_name.rsplit("-", 1)[1])

    encoded_names = []
    for b in range(buckets):
        name = f"{run}/encoded-{b:05d}"
        encoded_names.append(name)
        if store.committed(name):
            continue
        part = texts.where(F.col("bucket") == b).select("id", "text")
        store.write(name, embed_once(
            store, part, encoder, name.removeprefix("_runs/"),
            batch_size=batch_size, max_attempts=max_attempts, retry_delay=retry_delay,
        ))

    encoded = store.read(encoded_names[0])
    for name in encoded_names[1:]:
        encoded = encoded.unionByName(store.read(name))
    counts = encoded.agg(
        F.count(F.lit(1)).alias("found"), F.count("embedding").alias("processed")
    ).collect()[0]
    found, processed = int(counts["found"]), int(counts["processed"])
    if processed == 0:
        return found, 0
    stored = encoded.where(F.col("embedding").isNotNull())

    if not store.tagged(spec.vector_table, run):
        new = stored.select(
            F.col("id").alias(spec.vector_key),
            "embedding",
            F.lit(run_time).cast("timestamp").alias("created_at"),
        )
        store.upsert(spec.vector_table, new, spec.vector_key, tag=run)

    if not store.tagged(spec.name, run):
        store.refresh()
        clear_flags(store, spec, texts.join(stored, "id", "left_semi"), tag=run)
    return found, processed


def clear_flags(store: TableStore, spec: EntitySpec, encoded: DataFrame, tag: str | None = None) -> None:
    """Set the flags of rows to false whose text still is the one in ``encoded`` (``id, text``)."""
    keys = encoded.select(F.col("id").alias(spec.key))
    now = spec.texts(store.read, rows=store.read(spec.name).join(keys, spec.key, "left_semi"))
    done = now.join(encoded.select("id", "text"), ["id", "text"], "left_semi")
    store.patch(spec.name, done.select(F.col("id").alias(spec.key), F.lit(False).alias(spec.flag)), spec.key, spec.flag, tag=tag)


def add_missing_flags(store: TableStore, specs: Iterable[EntitySpec] = ENTITIES) -> None:
    """Store each entity table that lacks the flag with the flag added (true)."""
    for spec in specs:
        df = store.read(spec.name)
        if spec.flag not in df.columns:
            store.write(spec.name, ensure_flag(df, spec.flag))


def refresh_selected(
    store: TableStore,
    encoder,
    run_time: dt.datetime,
    only: Iterable[str] | None = None,
    report=None,
    **options,
) -> DataFrame:
    """Refresh the chosen entities (all four if none) in order; one result row each + total.

    A failing entity is reported with its error and counts of 0; the others still run.  When
    anything was stored, ``report(store)`` runs afterwards (the search check).
    """
    chosen = set(only or [])
    unknown = chosen - set(BY_NAME)
    if unknown:
        raise ValueError(f"unknown entities: {sorted(unknown)}")
    rows = []
    for spec in ENTITIES:
        if chosen and spec.name not in chosen:
            continue
        try:
            add_missing_flags(store, [spec])
            found, processed = refresh_entity(store, spec, encoder, run_time, **options)
            rows.append((spec.name, found, processed, None))
        except Exception as exc:  # reported in the result; the next entity still runs
            rows.append((spec.name, 0, 0, f"{type(exc).__name__}: {exc}"))
    total_found = sum(r[1] for r in rows)
    total_processed = sum(r[2] for r in rows)
    rows.append(("total", total_found, total_processed, None))
    if total_processed > 0 and report is not None:
        try:
            report(store)
        except Exception as exc:  # what was stored stays stored, and its counts are returned
            rows[-1] = (*rows[-1][:3], f"report: {type(exc).__name__}: {exc}")
    return store.spark.createDataFrame(rows, RESULT_SCHEMA)


def flag_everything(store: TableStore, specs: Iterable[EntitySpec] = ENTITIES) -> None:
    """Store every entity table with the flag true on every row (column added if missing)."""
    for spec in specs:
        store.write(spec.name, mark_all(store.read(spec.name), spec.flag))


def rebuild(
    store: TableStore,
    encoder,
    run_time: dt.datetime,
    only: Iterable[str] | None = None,
    report=None,
    **options,
) -> DataFrame:
    """Flag every row of all four tables (stored first), then refresh the chosen entities.

    No vector is deleted.  After a change of the encoder, old and new vectors stand side by side
    until all rows are done; :mod:`lumenvec.plans.encoder_switch` avoids that.
    """
    tag = f"_runs/rebuild-{run_time.strftime('%Y%m%dT%H%M%S%f')}"
    for spec in ENTITIES:
        if not store.tagged(spec.name, tag):
            store.write(spec.name, mark_all(store.read(spec.name), spec.flag), tag=tag)
    store.write(ENCODER_TABLE, named(store, encoder))
    return refresh_selected(store, encoder, run_time, only=only, report=report, **options)
