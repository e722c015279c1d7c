"""Encode each distinct text once, also across entities, runs and restarts.

The store keeps every vector that an encoder made, under the encoder's name and the text's SHA-256
digest.  A run encodes only texts whose digest is not there yet.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.operators.encode import embed
from lumenvec.sources.store import TableStore


def embed_once(store: TableStore, texts: DataFrame, encoder, run: str, **options) -> DataFrame:
    """``id, embedding, attempts, error`` of ``texts`` (``id, text``), as :func:`embed` gives them.

    ``run`` names this set of texts: called again, it encodes nothing.  ``options`` go to
    :func:`embed`.  A text that failed is tried again by the next run that holds it.
    """
    folder = "_vectors/" + re.sub(r"[^\w.-]+", "_", encoder.cache_key())
    own = f"{folder}/{run}"
    keyed = texts.select("id", "text", F.sha2("text", 256).alias("digest"))
    earlier = [n for n in store.names(f"{folder}/") if n != own]
    known = store.read_together(earlier).where(F.col("embedding").isNotNull()) if earlier else None
    if not store.committed(own):
        due = keyed.groupBy("digest").agg(F.any_value("text").alias("text"))
        if known is not None:
            due = due.join(known.select("digest"), "digest", "left_anti")
        store.write(own, embed(due, encoder, key="digest", text="text", **options))
    made = store.read(own)
    made = made if known is None else made.unionByName(known)
    return keyed.join(made, "digest").select("id", "embedding", "attempts", "error")


#: One row with the name of the encoder whose vectors a store holds.
ENCODER_TABLE = "vector_encoder"


def encoder_name(store: TableStore) -> str | None:
    """The encoder of the store's vectors, or None if none was recorded yet."""
    return store.read_whole(ENCODER_TABLE).first()["encoder"] if store.committed(ENCODER_TABLE) else None


def named(store: TableStore, encoder) -> DataFrame:
    return store.spark.createDataFrame([(encoder.cache_key(),)], "encoder string")


def require_encoder(store: TableStore, encoder) -> None:
    """Fail if the store's vectors come from another encoder; record the first one that is used."""
    found = encoder_name(store)
    if found is None:
        store.write(ENCODER_TABLE, named(store, encoder))
    elif found != encoder.cache_key():
        raise ValueError(f"the stored vectors come from {found}, not from {encoder.cache_key()}; switch the store's encoder first")
