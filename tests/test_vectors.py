"""Checks of stored vectors on odd values."""

import pytest
from pyspark.sql import functions as F

from lumenvec.functions.vectors import problem, usable


@pytest.mark.parametrize("dtype", ["float", "double"])
def test_vectors_with_odd_values_are_told_apart(spark, dtype):
    inf, nan = float("inf"), float("nan")
    want = {None: [None], "wrong_length": [[], [1.0]], "non_finite": [[1.0, None], [None, None], [nan, 1.0], [1.0, inf], [-inf, 1.0]], "zero_vector": [[0.0, 0.0], [-0.0, 0.0]]}
    rows = [("null_vector" if v is None else kind, v) for kind, vectors in want.items() for v in vectors]
    rows += [("fine", [1.0, 0.0]), ("fine", [-1.0, 0.0])]
    df = spark.createDataFrame(rows, f"kind string, v array<{dtype}>")
    for r in df.select("kind", F.coalesce(problem("v", 2), F.lit("fine")).alias("found"), usable("v", 2).alias("usable")).collect():
        assert r.found == r.kind and r.usable == (r.kind == "fine")
