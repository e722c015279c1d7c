"""Take in vectors that an outside service made from exported texts.

The reply names the text of each vector.  A row that was deleted, embedded or edited since the
export keeps its state; edits are found by comparing the reply's text with today's, so a changed
linked row counts when the text shows it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.vectors import DEFAULT_DIM, storable
from lumenvec.operators.flags import is_pending
from lumenvec.plans.presets import ENTITIES
from lumenvec.plans.refresh import clear_flags
from lumenvec.sources.store import TableStore


def import_vectors(store: TableStore, reply: DataFrame, run_time: dt.datetime, dim: int = DEFAULT_DIM) -> DataFrame:
    """Store the vectors of ``reply`` (``entity, item_id, text, embedding``) that still apply.

    Returns ``entity, item_id, outcome`` of each reply row and the ``embedding`` stored for it now.
    ``outcome`` is the first that applies: ``deleted``, ``not_pending``, ``edited``,
    ``quarantined`` (the vector does not have ``dim`` finite values), else ``stored``.
    Quarantined rows are kept in the store's ``import_quarantine``.  Stored rows are no longer
    pending, so importing the same reply again stores nothing.
    """
    run = f"_imports/{run_time.strftime('%Y%m%dT%H%M%S%f')}"
    results, bad = [], []
    for spec in ENTITIES:
        part = reply.where(F.col("entity") == spec.name).drop("entity").withColumnRenamed("item_id", "id")
        if not store.committed(f"{run}/{spec.name}"):
            rows = store.read(spec.name).join(part.select(F.col("id").alias(spec.key)), spec.key, "left_semi")
            now = spec.texts(store.read, rows=rows, keep=(spec.flag,))
            now = now.select("id", F.col("text").alias("today"), is_pending(spec.flag).alias("pending"))
            outcome = (
                F.when(F.col("today").isNull(), "deleted").when(~F.col("pending"), "not_pending")
                .when(~F.col("text").eqNullSafe(F.col("today")), "edited")
                .when(~storable("embedding", dim), "quarantined").otherwise("stored")
            )
            # Written first: what follows changes the flags that the outcome depends on.
            store.write(f"{run}/{spec.name}", part.join(now, "id", "left").withColumn("outcome", outcome).drop("today", "pending"))
        judged = store.read(f"{run}/{spec.name}")
        new = judged.where("outcome = 'stored'").dropDuplicates(["id"])
        vectors = new.select(F.col("id").alias(spec.vector_key), "embedding", F.lit(run_time).cast("timestamp").alias("created_at"))
        if not store.tagged(spec.vector_table, run):
            store.upsert(spec.vector_table, vectors, spec.vector_key, tag=run)
        if not store.tagged(spec.name, run):
            clear_flags(store, spec, new, tag=run)
        bad.append(judged.where("outcome = 'quarantined'").select(F.lit(spec.name).alias("entity"), "id", "text", "embedding"))
        kept = store.read(spec.vector_table).select(F.col(spec.vector_key).alias("id"), "embedding")
        results.append(judged.drop("embedding").join(kept, "id", "left").select(F.lit(spec.name).alias("entity"), F.col("id").alias("item_id"), "outcome", "embedding"))
    store.write("import_quarantine", reduce(DataFrame.unionByName, bad))
    return reduce(DataFrame.unionByName, results)
