"""Audits of the work queue and the vector tables.

Each function takes a ``table(name) -> DataFrame`` getter and the entity specs, and returns
one small report.  Reports over several entities are unions of per-entity aggregates, so
every entity is scanned once and only counts are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.vectors import DEFAULT_DIM, problem
from lumenvec.operators.flags import is_pending


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def pending_backlog(table, specs) -> DataFrame:
    """Per entity: total rows and rows by flag state; NULL counts as pending."""
    frames = []
    for spec in specs:
        flag = F.col(spec.flag)
        frames.append(
            table(spec.name).agg(
                F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                _count(flag == F.lit(True)).alias("flag_true"),
                _count(flag.isNull()).alias("flag_null"),
                _count(flag == F.lit(False)).alias("flag_false"),
            ).select(F.lit(spec.name).alias("entity"), "*")
        )
    return _union(frames).withColumn("pending", F.col("flag_true") + F.col("flag_null"))


def embedding_counts(table, specs) -> DataFrame:
    """Rows of each vector table, orphans and bad vectors included."""
    return _union(
        [
            table(s.vector_table).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .select(F.lit(s.vector_table).alias("table_name"), "n")
            for s in specs
        ]
    )


def _matched(table, spec) -> DataFrame:
    """Full outer match of entity keys and vector keys, one row per key (keys are unique)."""
    ent = table(spec.name).select(
        F.col(spec.key).alias("__k"), F.lit(True).alias("__e"), F.col(spec.flag).alias("__flag")
    )
    vec = table(spec.vector_table).select(
        F.col(spec.vector_key).alias("__k"), F.lit(True).alias("__v"), F.col("created_at").alias("__created")
    )
    return ent.join(vec, "__k", "full_outer")


def orphan_embeddings(table, specs) -> DataFrame:
    """Vector rows whose key has no row in their own entity table."""
    frames = []
    for s in specs:
        ids = table(s.name).select(F.col(s.key).alias(s.vector_key))
        vec = table(s.vector_table).select(s.vector_key, "created_at")
        frames.append(
            vec.join(ids, s.vector_key, "left_anti").select(
                F.lit(s.name).alias("entity"), F.col(s.vector_key).alias("key"), "created_at"
            )
        )
    return _union(frames)


def stale_embeddings(table, specs) -> DataFrame:
    """Vector rows whose entity row exists and is pending."""
    frames = []
    for s in specs:
        ent = table(s.name).where(is_pending(s.flag)).select(F.col(s.key).alias(s.vector_key), s.flag)
        vec = table(s.vector_table).select(s.vector_key, "created_at")
        frames.append(
            vec.join(ent, s.vector_key).select(
                F.lit(s.name).alias("entity"), F.col(s.vector_key).alias("key"),
                F.col(s.flag).alias("embedding_needed"), "created_at",
            )
        )
    return _union(frames)


def missing_embeddings(table, specs) -> DataFrame:
    """Entity rows marked embedded (flag false) without any vector row."""
    frames = []
    for s in specs:
        done = table(s.name).where(F.col(s.flag) == F.lit(False)).select(F.col(s.key).alias("__k"))
        vec = table(s.vector_table).select(F.col(s.vector_key).alias("__k"))
        frames.append(
            done.join(vec, "__k", "left_anti").select(F.lit(s.name).alias("entity"), F.col("__k").alias("id"))
        )
    return _union(frames)


def embedding_coverage(table, specs) -> DataFrame:
    """Per entity: how entity rows and vector rows line up."""
    frames = []
    for s in specs:
        m = _matched(table, s)
        e, v = F.col("__e").isNotNull(), F.col("__v").isNotNull()
        pend = e & (F.col("__flag").isNull() | F.col("__flag"))
        frames.append(
            m.agg(
                _count(e).alias("entity_rows"),
                _count(e & v).alias("with_vector"),
                _count(pend).alias("pending"),
                _count(pend & v).alias("stale"),
                _count(e & (F.col("__flag") == F.lit(False)) & ~v).alias("missing"),
                _count(v).alias("vector_rows"),
                _count(v & ~e).alias("orphans"),
            ).select(F.lit(s.name).alias("entity"), "*")
        )
    return _union(frames)


def validate_embeddings(table, specs, dim: int = DEFAULT_DIM) -> DataFrame:
    """Vector rows that cannot be searched or compared, or lack their write time."""
    frames = []
    for s in specs:
        reason = F.coalesce(
            problem("embedding", dim), F.when(F.col("created_at").isNull(), F.lit("no_created_at"))
        )
        frames.append(
            table(s.vector_table)
            .select(F.lit(s.name).alias("entity"), F.col(s.vector_key).alias("key"), reason.alias("reason"))
            .where(F.col("reason").isNotNull())
        )
    return _union(frames)


def instructors_with_pending_courses(table) -> DataFrame:
    """Embedded instructors linked to at least one existing pending course."""
    done = table("instructors").where(F.col("embedding_needed") == F.lit(False)).select("id")
    pending_courses = table("courses").where(is_pending()).select(F.col("id").alias("course_id"))
    links = table("course_instructors").select("instructor_id", "course_id").join(pending_courses, "course_id")
    per = links.groupBy("instructor_id").agg(F.countDistinct("course_id").cast("bigint").alias("pending_courses"))
    return done.join(per, done["id"] == per["instructor_id"]).select("id", "pending_courses")


def scan_report(table) -> DataFrame:
    """Per survey table: rows, NULL keys, repeated keys, broken references, NULL references.

    Each table is grouped by its key (or key pair) once, with the per-row reference checks
    summed inside the same aggregation, then reduced to one row.
    """
    def ref_ids(name: str, alias: str) -> DataFrame:
        return (
            table(name).select(F.col("id").alias(alias)).where(F.col(alias).isNotNull())
            .distinct().withColumn(alias + "_hit", F.lit(True))
        )

    def summarise(per_key: DataFrame, name: str, key_null) -> DataFrame:
        return per_key.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(key_null, F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(~key_null & (F.col("__n") > 1), F.col("__n"))), F.lit(0))
            .cast("bigint").alias("repeated_key_rows"),
            F.coalesce(F.sum("__d"), F.lit(0)).cast("bigint").alias("dangling_refs"),
            F.coalesce(F.sum("__nr"), F.lit(0)).cast("bigint").alias("null_refs"),
        ).select(F.lit(name).alias("table_name"), "*")

    frames = []
    for name in ("comments", "ratings", "instructors", "courses"):
        df = table(name)
        if name in ("comments", "ratings"):
            known = ref_ids("courses", "__c")
            df = df.join(known, df["course_ref"] == known["__c"], "left")
            dangling = F.col("course_ref").isNotNull() & F.col("__c_hit").isNull()
            nullref = F.col("course_ref").isNull()
        else:
            dangling = nullref = F.lit(False)
        per = df.groupBy("id").agg(
            F.count(F.lit(1)).alias("__n"), _count(dangling).alias("__d"), _count(nullref).alias("__nr")
        )
        frames.append(summarise(per, name, F.col("id").isNull()))

    bridge = table("course_instructors")
    ins, crs = ref_ids("instructors", "__i"), ref_ids("courses", "__c")
    b = bridge.join(ins, bridge["instructor_id"] == ins["__i"], "left").join(
        crs, bridge["course_id"] == crs["__c"], "left"
    )
    bad = (F.col("instructor_id").isNotNull() & F.col("__i_hit").isNull()) | (
        F.col("course_id").isNotNull() & F.col("__c_hit").isNull()
    )
    per = b.groupBy("instructor_id", "course_id").agg(
        F.count(F.lit(1)).alias("__n"), _count(bad).alias("__d"), F.lit(0).alias("__nr")
    )
    frames.append(
        summarise(per, "course_instructors", F.col("instructor_id").isNull() | F.col("course_id").isNull())
    )
    return _union(frames)
