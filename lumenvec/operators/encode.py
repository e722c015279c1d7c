"""Distributed text encoding with bounded retries and per-row failure isolation.

``embed`` runs the encoder inside ``mapInArrow``: each Python worker loads the model once,
receives Arrow batches of ``(key, text)`` and feeds the encoder ``batch_size`` texts per call.
A failing multi-row call counts as the first attempt of each of its rows; they are then encoded
one by one, until each has had ``max_attempts`` calls in total.  With ``max_attempts`` 1, every
text has a call of its own, so that a bad one cannot fail others.  All rows of a batch that still
fail wait ``retry_delay`` seconds together before their next attempt.  A
row that still fails comes out with a NULL vector and its error message, so the caller can
keep it pending.  An encoder that cannot be loaded fails the job.
"""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.operators.encoders import loaded
from lumenvec.session import default_parallelism, ship_library


class EncodeError(RuntimeError):
    pass


def _check(matrix, rows: int, dim: int) -> np.ndarray:
    arr = np.asarray(matrix, dtype=np.float32)
    if arr.shape != (rows, dim):
        raise EncodeError(f"encoder returned shape {arr.shape}, expected {(rows, dim)}")
    if not np.isfinite(arr).all():
        raise EncodeError("encoder returned a non-finite value")
    return arr


def encode_with_retry(fn, texts: list[str], dim: int, max_attempts: int, retry_delay: float):
    """Encode ``texts``; returns (vectors or None per row, attempts, errors)."""
    n = len(texts)
    vectors, attempts, errors = [None] * n, [0] * n, [None] * n
    if n > 1 and max_attempts > 1:
        try:
            return list(_check(fn(texts), n, dim)), [1] * n, errors
        except Exception as exc:  # isolate the failing rows below
            attempts, errors = [1] * n, [f"{type(exc).__name__}: {exc}"] * n
    waiting = list(range(n))
    for attempt in range(max(attempts, default=0) + 1, max_attempts + 1):
        failed = []
        for i in waiting:
            attempts[i] = attempt
            try:
                vectors[i], errors[i] = _check(fn([texts[i]]), 1, dim)[0], None
            except Exception as exc:
                errors[i] = f"{type(exc).__name__}: {exc}"
                failed.append(i)
        waiting = failed
        if not waiting:
            break
        if attempt < max_attempts and retry_delay > 0:
            time.sleep(retry_delay)
    return vectors, attempts, errors


def _vector_array(vectors: list, dim: int) -> pa.Array:
    present = np.array([v is not None for v in vectors], dtype=bool)
    lengths = np.where(present, dim, 0)
    offsets = np.zeros(len(vectors) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    good = [v for v in vectors if v is not None]
    values = np.concatenate(good).astype(np.float32) if good else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(
        pa.array(offsets), pa.array(values, pa.float32()), mask=pa.array(~present)
    )


def embed(
    df: DataFrame,
    encoder,
    key: str = "id",
    text: str = "text",
    batch_size: int = 32,
    max_attempts: int = 3,
    retry_delay: float = 5.0,
    partitions: int | None = None,
) -> DataFrame:
    """Encode ``df[text]``; returns ``key, embedding array<float>, attempts int, error string``.

    ``embedding`` is NULL and ``error`` set for rows whose encoding failed.  The output does
    not depend on partitioning or batch size.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    dim = encoder.dim
    ship_library(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    spark = df.sparkSession
    target = partitions or default_parallelism(spark)
    source = df.select(F.col(key), F.col(text).cast("string").alias(text))
    source = source.repartition(target, F.col(key))

    out_schema = pa.schema(
        [
            pa.field(key, pa.int64() if key_type == "bigint" else pa.string()),
            pa.field("embedding", pa.list_(pa.float32())),
            pa.field("attempts", pa.int32()),
            pa.field("error", pa.string()),
        ]
    )

    def run(batches):
        fn = loaded(encoder)
        for rb in batches:
            keys = rb.column(0)
            texts = rb.column(1).to_pylist()
            vectors, attempts, errors = [], [], []
            for start in range(0, len(texts), batch_size):
                chunk = texts[start : start + batch_size]
                v, a, e = encode_with_retry(fn, chunk, dim, max_attempts, retry_delay)
                vectors += v
                attempts += a
                errors += e
            yield pa.RecordBatch.from_arrays(
                [
                    keys.cast(out_schema.field(0).type),
                    _vector_array(vectors, dim),
                    pa.array(attempts, pa.int32()),
                    pa.array(errors, pa.string()),
                ],
                schema=out_schema,
            )

    ddl = f"{key} {key_type}, embedding array<float>, attempts int, error string"
    return source.mapInArrow(run, ddl)
