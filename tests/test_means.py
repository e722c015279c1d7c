"""Means of vectors per group."""

import numpy as np
import pyarrow as pa
from lumenvec.operators.vector_stats import _batch_sums, mean_vectors


def test_means_of_groups_of_any_size(spark):
    rng = np.random.default_rng(6)
    rows = [(None if i % 7 == 0 else i % 7 if i < 600 else 1, rng.normal(size=5).tolist()) for i in range(900)]
    rows.append((50, [1.0, 2.0]))
    df = spark.createDataFrame(rows, "place bigint, v array<double>").repartition(5)
    means = mean_vectors(df, "place", "v")
    got = {r["place"]: (r["n"], r["mean"]) for r in means.collect()}
    assert got.keys() == {p for p, _ in rows}
    for place, (n, mean) in got.items():
        mine = [v for p, v in rows if p == place]
        assert n == len(mine) and np.allclose(mean, np.mean(mine, axis=0), rtol=1e-12)
    # Vectors are added up whole; a row for each of their values would multiply what is shuffled.
    assert "Generate" not in means._jdf.queryExecution().executedPlan().toString()


def test_single_vectors_are_passed_on_as_they_are():
    groups, vectors = pa.array([1, 2, 2, 3]), pa.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0], [7.0, 8.0]], pa.list_(pa.float32()))
    parts = [r for b in _batch_sums([pa.RecordBatch.from_arrays([groups, vectors], names=["g", "v"])]) for r in b.to_pylist()]
    assert sorted(parts, key=lambda r: r["group"]) == [
        {"group": 1, "n": 1, "vector": [1.0, 2.0], "sum": None},
        {"group": 2, "n": 2, "vector": None, "sum": [8.0, 10.0]},
        {"group": 3, "n": 1, "vector": [7.0, 8.0], "sum": None},
    ]
