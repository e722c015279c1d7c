"""Keep the stored vectors in line with tables that change.

An instructor's text lists courses and a course's text lists instructors, so a changed row or
link makes texts of other rows out of date.  The tables as the last refresh saw them are kept
beside today's, under their names with ``_before`` added; comparing the two texts of a row finds
every case.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.vectors import DEFAULT_DIM, usable
from lumenvec.plans import refresh
from lumenvec.plans.presets import COURSES, ENTITIES, INSTRUCTORS, EntitySpec
from lumenvec.sources.store import TableStore

#: Entities whose text shows linked rows, and the tables those texts are made of.
LINKED = (INSTRUCTORS, COURSES)
LINKED_TABLES = ("instructors", "courses", "course_instructors")


def outdated(table, spec: EntitySpec) -> DataFrame:
    """``id`` of the rows of ``spec`` whose text differs from the earlier one, or that are new."""
    now = spec.texts(table, rows=table(spec.name))
    before = spec.texts(lambda name: table(f"{name}_before"), rows=table(f"{spec.name}_before"))
    return now.join(before, ["id", "text"], "left_anti").select("id").distinct()


def raise_flags(store: TableStore, spec: EntitySpec, due: DataFrame, tag: str | None = None) -> None:
    """Turn a stored false into true where the key is in ``due`` (``id``, distinct)."""
    keys = due.select(F.col("id").alias(spec.key))
    done = store.read(spec.name).where(F.col(spec.flag) == F.lit(False)).select(spec.key)
    store.patch(spec.name, done.join(keys, spec.key, "left_semi").withColumn(spec.flag, F.lit(True)), spec.key, spec.flag, tag=tag)


def cascade_reflag(store: TableStore, tag: str | None = None) -> DataFrame:
    """Flag instructors and courses again whose text changed; returns all their flags.

    With ``tag``, entities whose flags were raised under that tag before are left alone.
    """
    for spec in LINKED:
        if tag is None or not store.tagged(spec.name, tag):
            raise_flags(store, spec, outdated(store.read, spec), tag)
    flags = [store.read(s.name).select(F.lit(s.name).alias("entity"), "id", s.flag) for s in LINKED]
    return flags[0].unionByName(flags[1])


def sync(store: TableStore, encoder, run_time: dt.datetime, dim: int = DEFAULT_DIM, **options) -> DataFrame:
    """Renew missing, unusable and outdated vectors and delete those of deleted rows.

    Afterwards the store also holds today's linked tables as the next run's earlier state, and
    ``sync_report`` with the rows found and stored per entity.  ``options`` go to
    :func:`lumenvec.plans.refresh.refresh_entity`.  Returns all stored vectors.

    Every step that changes flags or vectors is tagged with the run.  Stopped at any point and
    started again with the same ``run_time``, the run skips them and ends as if never stopped.
    """
    run = f"_runs/sync-{run_time.strftime('%Y%m%dT%H%M%S%f')}"
    refresh.add_missing_flags(store)
    cascade_reflag(store, f"{run}/outdated")
    for spec in ENTITIES:
        if not store.tagged(spec.name, f"{run}/lacking"):
            good = store.read(spec.vector_table).where(usable("embedding", dim)).select(F.col(spec.vector_key).alias("id"))
            rows = store.read(spec.name).select(F.col(spec.key).alias("id"))
            raise_flags(store, spec, rows.join(good, "id", "left_anti").distinct(), f"{run}/lacking")
        if not store.tagged(spec.vector_table, f"{run}/orphans"):
            ids = store.read(spec.name).select(F.col(spec.key).alias(spec.vector_key))
            orphans = store.read(spec.vector_table).select(spec.vector_key).join(ids, spec.vector_key, "left_anti")
            store.delete(spec.vector_table, orphans, spec.vector_key, tag=f"{run}/orphans")
    report = refresh.refresh_selected(store, encoder, run_time, **options)
    store.write("sync_report", report)
    for name in LINKED_TABLES:
        today = store.read(name)
        store.write(f"{name}_before", today.drop(INSTRUCTORS.flag))
    return reduce(DataFrame.unionByName, [
        store.read(s.vector_table).select(
            F.lit(s.name).alias("entity"), F.col(s.vector_key).alias("item_id"), "embedding", "created_at"
        )
        for s in ENTITIES
    ])
