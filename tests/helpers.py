"""Small helpers shared by the tests."""

from __future__ import annotations

import numpy as np

from lumenvec import schemas


def frame(spark, name, rows):
    """A DataFrame of table ``name`` with its declared schema."""
    return spark.createDataFrame(rows, schemas.TABLES[name])


def getter(frames: dict):
    return lambda name: frames[name]


def cosine(a, b):
    a, b = np.asarray(a, dtype=np.float64), np.asarray(b, dtype=np.float64)
    aa, bb = a @ a, b @ b
    if aa == 0 or bb == 0:
        return None
    return float(a @ b / np.sqrt(aa * bb))


def brute_top_k(items: dict, query, k: int, exclude=None):
    """[(key, sim)] ordered by similarity desc (NULL last), then key."""
    scored = [(key, cosine(vec, query)) for key, vec in items.items() if key != exclude]
    scored.sort(key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0]))
    return scored[:k]
