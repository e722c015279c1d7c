"""The encoder workers' log: validate it, pick the newest good vector, find failures.

A log row is good when its ``error`` is NULL and its vector holds exactly ``dim`` finite
values.  Exact copies of a row (a batch written twice) count once.  For each key the chosen
row is the good one with the latest ``encoded_at``, then the highest ``attempt``, then the
highest ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.vectors import DEFAULT_DIM, all_finite, cosine, storable
from lumenvec.operators.upsert import latest_per_key

ORDER = ["encoded_at", "attempt", "batch_id"]


def is_good(dim: int = DEFAULT_DIM):
    return F.col("error").isNull() & storable("embedding", dim)


def log_problem(dim: int = DEFAULT_DIM):
    """The first reason a log row cannot be stored, or NULL for a good row."""
    v = F.col("embedding")
    return (
        F.when(F.col("error").isNotNull(), F.lit("failed"))
        .when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .when(~all_finite(v), F.lit("non_finite"))
    )


def classify(log: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Distinct log rows with a ``reason`` column (NULL for good rows)."""
    return log.distinct().withColumn("reason", log_problem(dim))


def split(log: DataFrame, dim: int = DEFAULT_DIM) -> tuple[DataFrame, DataFrame]:
    """(good rows once each, bad rows with their reason)."""
    rows = classify(log, dim)
    good = rows.where(F.col("reason").isNull()).drop("reason")
    bad = rows.where(F.col("reason").isNotNull())
    return good, bad


def chosen(log: DataFrame, key: str = "comment_id", dim: int = DEFAULT_DIM) -> DataFrame:
    """Per key, the newest good row: ``key, encoded_at, attempt, batch_id, embedding``."""
    good = log.where(is_good(dim))
    return latest_per_key(good, key, ORDER, ["embedding"])


def failed(log: DataFrame, key: str = "comment_id", dim: int = DEFAULT_DIM) -> DataFrame:
    """Keys whose logged attempts all failed or gave unusable vectors."""
    rows = log.distinct().withColumn("__good", is_good(dim))
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.max(F.struct(*ORDER, "error")).alias("__last"),
        F.max("attempt").alias("max_attempt"),
        F.max(F.col("__good").cast("int")).alias("__any_good"),
    )
    return per_key.where(F.col("__any_good") == 0).select(
        key,
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        F.coalesce(F.col("__last.error"), F.lit("invalid vector")).alias("last_error"),
        F.col("__last.encoded_at").alias("last_at"),
        F.col("max_attempt").cast("int").alias("max_attempt"),
    )


def drift(stored: DataFrame, log: DataFrame, key: str = "comment_id", dim: int = DEFAULT_DIM) -> DataFrame:
    """How far each newly encoded vector moved from the stored one."""
    pick = chosen(log, key, dim).select(key, F.col("embedding").alias("__new"), "encoded_at")
    old = stored.select(key, F.col("embedding").alias("__old"), F.col("created_at").alias("old_created_at"))
    both = old.join(pick, key)
    comparable = F.col("__old").isNotNull() & (F.size("__old") == dim)
    return both.select(
        key,
        F.when(comparable, cosine("__old", "__new")).alias("similarity"),
        "old_created_at",
        "encoded_at",
    )
