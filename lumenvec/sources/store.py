"""Versioned Parquet tables with an append-only commit log.

Parquet has no ``UPDATE`` or ``MERGE``, and overwriting a folder that the same plan reads
destroys it.  So every write of a table goes to a new version folder, and only after the
folder is complete is one commit record appended to ``<root>/_commits``.  Readers take the
newest committed version of each table.  A job that dies while writing leaves the previous
version untouched; a half-written folder is never read.

Small changes need no new version of the whole table.  ``upsert`` rewrites only the key ranges it
touches (:mod:`lumenvec.sources.ranges`), ``delete`` stores the removed keys, and ``patch`` new values
of one column, as narrow rows beside the table.  ``read`` puts all of this together.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenvec.operators.upsert import upsert
from lumenvec.sources.ranges import RangeTable

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)


#: Patched rows kept beside a table; more are written into it.  Readers broadcast the patches.
MAX_PATCHED = 1_000_000


class TableStore:
    """Tables under ``root``; tables never written here fall back to ``source``.

    ``source(name)`` returns the original ``DataFrame`` of a table, for instance one read by
    :func:`lumenvec.sources.tables.read_table`.
    """

    def __init__(self, spark: SparkSession, root: str, source=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._source = source
        self._latest: dict[str, str] | None = None
        self._tags: set[tuple[str, str]] = set()

    # -- commit log -------------------------------------------------------------------
    def _load(self) -> dict[str, str]:
        if self._latest is None:
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
                rows = (
                    log.groupBy("table_name")
                    .agg(
                        F.max_by("version", "seq").alias("version"),
                        F.collect_set("tag").alias("tags"),
                    )
                    .collect()
                )
            except Exception as err:  # no commit yet: the folder does not exist
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows = []
            self._latest = {r["table_name"]: r["version"] for r in rows}
            self._tags = {(r["table_name"], t) for r in rows for t in r["tags"]}
        return self._latest

    def refresh(self) -> None:
        """Forget cached commits, so that writes by another process become visible."""
        self._latest = None

    def committed(self, name: str) -> bool:
        return name in self._load()

    def tagged(self, name: str, tag: str) -> bool:
        """True when some version of ``name``, or some change to it, was committed with ``tag``."""
        self._load()
        return any(t == tag and (n == name or n.startswith(f"{name}_")) for n, t in self._tags)

    def names(self, prefix: str) -> list[str]:
        """Committed table names that start with ``prefix``."""
        return sorted(n for n in self._load() if n.startswith(prefix))

    def version(self, name: str) -> str | None:
        """The last whole version of a table that was committed here."""
        return self._load().get(name)

    def path(self, name: str) -> str | None:
        version = self.version(name)
        return None if version is None else f"{self.root}/{name}/{version}"

    # -- read and write ---------------------------------------------------------------
    def _follows(self, change: str, name: str) -> bool:
        """True when ``change`` was committed after the last whole version of ``name``."""
        latest = self._load()
        return latest.get(change, "") > latest.get(name, "")

    def read(self, name: str) -> DataFrame:
        """The table as it is now, with all changes since its last whole version."""
        ranges = RangeTable(self, name)
        rows = ranges.read().drop("range_start", "layer") if self._follows(ranges.layers, name) else ranges.without_removed(self.read_whole(name))
        for patches in self.names(f"{name}_patch_"):
            if self._follows(patches, name):
                rows = self._patched(rows, patches, patches.removeprefix(f"{name}_patch_"))
        return rows

    def _patched(self, rows: DataFrame, patches: str, column: str) -> DataFrame:
        new = self.read_whole(patches).withColumnRenamed(column, "__new").withColumn("__is_new", F.lit(True))
        key = next(c for c in new.columns if not c.startswith("__"))
        value = F.when(F.col("__is_new"), F.col("__new")).otherwise(F.col(column))
        return rows.join(F.broadcast(new), key, "left").withColumn(column, value).select(*rows.columns)

    def read_whole(self, name: str) -> DataFrame:
        """The last whole version of a table, or its source, without later changes."""
        path = self.path(name)
        if path is not None:
            return self.spark.read.parquet(path)
        if self._source is None:
            raise KeyError(f"table {name} has no committed version")
        return self._source(name)

    def read_together(self, names: list[str]) -> DataFrame:
        """The rows of several whole tables with the same columns."""
        return self.spark.read.parquet(*(self.path(n) for n in names))

    def patch(self, name: str, changes: DataFrame, key: str, column: str, tag: str | None = None) -> None:
        """Give ``column`` new values: ``changes`` holds each changed ``key`` once with its value.

        No other column is written, unless over ``MAX_PATCHED`` rows have been patched by now.
        """
        patches = f"{name}_patch_{column}"
        changes = changes.select(key, column)
        if self._follows(patches, name):
            changes = upsert(self.read_whole(patches), changes, key)
        self.write(patches, changes, tag=tag)
        if self.read_whole(patches).count() > MAX_PATCHED:
            self.write(name, self.read(name), tag=tag)

    def upsert(self, name: str, rows: DataFrame, key: str, tag: str | None = None) -> None:
        """Replace or add ``rows``, which hold each integer ``key`` once."""
        RangeTable(self, name, key).change(rows, tag=tag)

    def delete(self, name: str, keys: DataFrame, key: str, tag: str | None = None) -> None:
        """Remove the rows of all ``keys``.  The table itself is written again with its next change."""
        RangeTable(self, name, key).remove(keys, tag=tag)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None, tag: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name``, commit it, and return it read back.

        ``tag`` is kept with the commit, so that a resumed job can tell which of its steps
        already reached the table.
        """
        self.write_together({name: df}, partition_by, tag)
        return self.spark.read.parquet(self.path(name))

    def write_together(self, tables: dict[str, DataFrame], partition_by: str | None = None, tag: str | None = None) -> None:
        """Write new versions of several tables, which all become visible with one commit."""
        records = []
        for name, df in tables.items():
            seq = time.time_ns()
            version = f"v{seq:020d}-{uuid.uuid4().hex[:8]}"
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(f"{self.root}/{name}/{version}")
            records.append((name, version, seq, tag))
        # One file, so that a reader sees all records or none.
        self.spark.createDataFrame(records, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        for name, version, _, _ in records:
            self._load()[name] = version
            if tag is not None:
                self._tags.add((name, tag))
