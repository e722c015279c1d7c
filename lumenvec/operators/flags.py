"""The work queue: a nullable boolean flag per entity row.

True or NULL means the row needs a (new) vector; false means its vector is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.schemas import FLAG


def is_pending(flag: str = FLAG):
    """True for a pending row.  Reaches the Parquet scan as ``IsNull OR EqualTo(true)``."""
    return F.col(flag).isNull() | F.col(flag)


def pending(df: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows whose flag is true or NULL."""
    return df.where(is_pending(flag))


def ensure_flag(df: DataFrame, flag: str = FLAG) -> DataFrame:
    """Add the flag as true on every row if the table lacks it; otherwise change nothing."""
    if flag in df.columns:
        return df
    return df.withColumn(flag, F.lit(True))


def mark_all(df: DataFrame, flag: str = FLAG) -> DataFrame:
    """Set the flag to true on every row, adding the column if needed."""
    return df.withColumn(flag, F.lit(True))


def mark_processed(
    df: DataFrame, done: DataFrame, key: str = "id", done_key: str | None = None, flag: str = FLAG
) -> DataFrame:
    """Set the flag to false on rows whose key is in ``done``; keep every other flag.

    Only the distinct done keys are joined, so repeated keys cannot duplicate rows.
    """
    done_key = done_key or key
    keys = done.select(F.col(done_key).alias("__done")).where(F.col("__done").isNotNull()).distinct()
    joined = df.join(keys, df[key] == keys["__done"], "left")
    cols = [
        F.when(F.col("__done").isNotNull(), F.lit(False)).otherwise(F.col(flag)).alias(flag)
        if c == flag
        else F.col(c)
        for c in df.columns
    ]
    return joined.select(*cols)
