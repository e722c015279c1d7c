"""Column functions over dense vectors stored as ``array<float>``.

Cosine similarity is ``dot(a, b) / sqrt(dot(a, a) * dot(b, b))`` in double, NULL when either
vector is all zeros or NULL.  Spark has no cosine function; ``<=>`` in Spark SQL is null-safe
equality.  ``zip_with`` pads the shorter array with NULLs, so lengths are checked and a
mismatch fails the job instead of scoring NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DIM = 384


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double; fails on unequal lengths, NULL when either side is NULL."""
    a, b = _c(a), _c(b)
    raw = F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(F.size(a) == F.size(b), raw)
        .otherwise(F.raise_error(F.lit("vectors of different lengths cannot be compared")))
    )


def squared_norm(a: Column | str) -> Column:
    a = _c(a)
    return F.aggregate(
        F.transform(a, lambda x: x.cast("double") * x.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity in double; NULL for a zero or NULL vector."""
    a, b = _c(a), _c(b)
    aa, bb = squared_norm(a), squared_norm(b)
    return F.when((aa == 0) | (bb == 0), F.lit(None).cast("double")).otherwise(
        dot(a, b) / F.sqrt(aa * bb)
    )


def all_finite(v: Column | str) -> Column:
    """True when no element is NULL, NaN or infinite.

    Only the extremes are compared, which is much faster than a test of each element: NaN is the
    greatest value, and looking for a value that is not there gives NULL if an element is NULL.
    """
    v, infinity = _c(v), F.lit(float("inf")).cast("float")
    no_null = F.array_contains(v, infinity).isNotNull()
    return F.when(v.isNotNull(), (F.size(v) == 0) | (no_null & (F.array_max(v) < infinity) & (F.array_min(v) > -infinity)))


def any_nonzero(v: Column | str) -> Column:
    v = _c(v)
    return (F.array_max(v) != 0) | (F.array_min(v) != 0)


def storable(v: Column | str, dim: int = DEFAULT_DIM) -> Column:
    """A vector that may be stored: non-NULL, exactly ``dim`` values, all finite."""
    v = _c(v)
    return F.coalesce(v.isNotNull() & (F.size(v) == dim) & all_finite(v), F.lit(False))


def usable(v: Column | str, dim: int = DEFAULT_DIM) -> Column:
    """A vector that can be searched: storable and not all zeros."""
    v = _c(v)
    return storable(v, dim) & F.coalesce(any_nonzero(v), F.lit(False))


def problem(v: Column | str, dim: int = DEFAULT_DIM) -> Column:
    """The first problem of a stored vector, or NULL when it has none."""
    v = _c(v)
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .when(~all_finite(v), F.lit("non_finite"))
        .when(~any_nonzero(v), F.lit("zero_vector"))
    )


def unit(v: Column | str) -> Column:
    """The vector divided by its length, in double; the length is computed once per row."""
    v = _c(v)
    return F.aggregate(
        v,
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda acc: F.transform(v, lambda x: x.cast("double") / F.sqrt(acc)),
    )


def to_vector(c: Column | str, dim: int = DEFAULT_DIM) -> Column:
    """Cast a list of numbers to ``array<float>`` and check its length and values."""
    return checked_vector(_c(c).cast("array<float>"), dim)


def checked_vector(c: Column, dim: int = DEFAULT_DIM) -> Column:
    """Fail the job on a vector of the wrong length or with a non-finite value."""
    return F.when(c.isNull(), c).when(
        (F.size(c) == dim) & all_finite(c), c
    ).otherwise(F.raise_error(F.lit(f"a vector must hold {dim} finite values")))


def parse_vector(text: Column | str, dim: int = DEFAULT_DIM) -> Column:
    """Parse the text form a database returns for a vector column, then check it."""
    return checked_vector(F.from_json(_c(text), "array<float>"), dim)
