"""A table stored in key ranges, so that a change rewrites only the ranges it touches.

Every write of some ranges is a new layer: ``<root>/<name>/ranges/layer=<id>/range_start=<n>``.
A small table, committed through the :class:`TableStore`, names the current layer of each range
and the last change merged.  Readers join with it, which prunes all other folders; a change
becomes visible as a whole with that one commit, and files of untouched ranges stay as they are.

Removed keys may also wait in a narrow table, which readers take into account and the next change
works in; so rows that are removed just before others change cost no rewrite of their own.
"""

from __future__ import annotations

import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.operators.upsert import delete_within, latest_per_key, upsert_within

if TYPE_CHECKING:
    from lumenvec.sources.store import TableStore

WIDTH = 4096

#: Removed keys that wait for the next change; readers broadcast them.
MAX_WAITING = 1_000_000


class RangeTable:
    """Rows of ``name`` with a unique integer ``key``, stored in ranges of ``width`` keys."""

    def __init__(self, store: TableStore, name: str, key: str = "id", width: int = WIDTH):
        self.store, self.name, self.key, self.width = store, name, key, width
        self.folder = f"{store.root}/{name}/ranges"
        self.layers = f"{name}_layers"
        self.removed = f"{name}_removed"

    def _ranged(self, df: DataFrame) -> DataFrame:
        key = F.col(self.key)
        return df.withColumn("range_start", key - F.pmod(key, F.lit(self.width)))

    def _write_layer(self, df: DataFrame) -> str:
        layer = f"m{uuid.uuid4().hex}"
        df.write.partitionBy("range_start").parquet(f"{self.folder}/layer={layer}")
        return layer

    def _layer_of(self, tag: str | None, df: DataFrame) -> str:
        """Write the layer of the change ``tag``, or find it if the change stopped after that was done.

        A layer made from an earlier state of the table is not used.
        """
        if tag is None:
            return self._write_layer(df)
        record = f"{tag}/layer-{self.name}"
        state = " ".join(self.store.version(n) or "-" for n in (self.name, self.layers, self.removed))
        if self.store.committed(record):
            done = self.store.read_whole(record).first()
            if done["state"] == state:
                return done["layer"]
        layer = self._write_layer(df)
        self.store.write(record, self.store.spark.createDataFrame([(layer, state)], "layer string, state string"))
        return layer

    def create(self, df: DataFrame) -> None:
        """Store ``df`` as the whole table."""
        ranged = self._ranged(df)
        layer = self._write_layer(ranged.repartition("range_start"))
        current = ranged.select("range_start").distinct()
        self.store.write(self.layers, current.select(
            "range_start", F.lit(layer).alias("layer"), F.lit(None).cast("bigint").alias("merged_to")
        ))

    def waiting(self) -> DataFrame | None:
        """Keys removed since the last change of the table, or None."""
        follows = self.store._follows
        if follows(self.removed, self.name) and follows(self.removed, self.layers):
            return self.store.read_whole(self.removed)
        return None

    def without_removed(self, rows: DataFrame) -> DataFrame:
        removed = self.waiting()
        if removed is None:
            return rows
        same = F.col(removed.columns[0]).eqNullSafe(F.col("__removed"))
        return rows.join(F.broadcast(removed.toDF("__removed")), same, "left_anti")

    def remove(self, keys: DataFrame, tag: str | None = None) -> None:
        """Remove the rows of all ``keys``; no other row is written, unless over ``MAX_WAITING`` keys wait by now."""
        keys, earlier = keys.select(self.key), self.waiting()
        self.store.write(self.removed, (keys if earlier is None else keys.unionByName(earlier)).distinct(), tag=tag)
        if self.waiting().count() > MAX_WAITING:
            self.change(None, gone=self.waiting(), tag=tag)

    def read(self) -> DataFrame:
        """The current rows, with ``range_start`` and the ``layer`` that holds them."""
        current = self.store.read_whole(self.layers).select("range_start", "layer")
        live = [f"{self.folder}/layer={r[0]}" for r in current.select("layer").distinct().collect()]
        if not live:
            return self.store.read_whole(self.name).withColumns({"range_start": F.lit(0).cast("bigint"), "layer": F.lit("")}).limit(0)
        rows = self.store.spark.read.option("basePath", self.folder).parquet(*live)
        rows = rows.withColumn("range_start", F.col("range_start").cast("bigint")).join(current, ["range_start", "layer"])
        return self.without_removed(rows)

    def change(self, new: DataFrame | None, gone: DataFrame | None = None, tag: str | None = None, merged_to: int | None = None) -> str:
        """Replace or add the rows ``new`` and remove the keys ``gone``; returns the new layer.

        A ``tag`` names this change: stopped and started again, it does not write its rows twice.
        """
        first = not self.store._follows(self.layers, self.name)
        changes = self._ranged(gone.select(self.key) if new is None else new)
        touched = changes.select("range_start").distinct()
        if first:  # every range is written anyway, so the change goes in with it
            old = self._ranged(self.without_removed(self.store.read_whole(self.name)))
            touched = old.select("range_start").distinct().unionByName(touched).distinct()
        else:
            if (removed := self.waiting()) is not None:
                touched = touched.unionByName(self._ranged(removed).select("range_start")).distinct()
            old = self.read().drop("layer").join(touched, "range_start", "left_semi")
        merged = delete_within if new is None else upsert_within
        layer = self._layer_of(tag, merged(old, changes, self.key, "range_start"))
        if first:
            self.store.write(self.layers, touched.select(
                "range_start", F.lit(layer).alias("layer"), F.lit(merged_to).cast("bigint").alias("merged_to")
            ), tag=tag)
            return layer
        layers = self.store.read_whole(self.layers)
        kept = layers.join(touched, "range_start", "left_anti").unionByName(touched.withColumn("layer", F.lit(layer)), allowMissingColumns=True)
        done = layers.agg(F.max("merged_to")).collect()[0][0] if merged_to is None else merged_to
        self.store.write(self.layers, kept.withColumn("merged_to", F.lit(done).cast("bigint")), tag=tag)
        return layer

    def merge(self, changes: DataFrame, order: str) -> str | None:
        """Merge ``changes`` and return the new layer, or None if all were merged before.

        Per key the row with the highest ``order`` wins.  ``order`` rises in write order, so
        rows up to the highest one merged so far are skipped.
        """
        layers = self.store.read(self.layers)
        done = layers.agg(F.max("merged_to")).collect()[0][0]
        fresh = changes if done is None else changes.where(F.col(order) > F.lit(done))
        upto = fresh.agg(F.max(order)).collect()[0][0]
        if upto is None:
            return None
        payload = [c for c in changes.columns if c not in (self.key, order)]
        return self.change(latest_per_key(fresh, self.key, [order], payload).drop(order), merged_to=upto)
