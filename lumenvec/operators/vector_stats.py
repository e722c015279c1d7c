"""Element-wise means of vectors per group.

A mean is a sum divided by a count.  Each task adds up the vectors of a group within every batch it
reads, so a group holding a large share of all rows (one very large course) sends a few sums instead
of all its vectors; the sums of a group are then added up in one place.  A group with one vector in a
batch sends that vector as it is, so what is shuffled is never larger than the vectors themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lumenvec.session import ship_library


def _batch_sums(batches):
    """Per batch, group and vector length: the group, the number of its vectors and their sum.

    A single vector keeps its own type, in the column ``vector`` instead of ``sum``.
    """
    for batch in batches:
        groups = pc.dictionary_encode(batch.column(0), null_encoding="encode")
        codes, vectors = groups.indices.to_numpy(), batch.column(1)
        lengths = pc.list_value_length(vectors).to_numpy()
        for length in np.unique(lengths):
            mine = np.flatnonzero(lengths == length)
            order = mine[np.argsort(codes[mine], kind="stable")]
            present, starts, counts = np.unique(codes[order], return_index=True, return_counts=True)
            alone = counts == 1
            if alone.any():
                single = vectors.take(pa.array(order[starts[alone]]))
                yield _parts(groups.dictionary, present[alone], counts[alone], single, pa.nulls(len(single), pa.list_(pa.float64())))
            if not alone.all():
                values = vectors.take(pa.array(order[np.repeat(~alone, counts)])).flatten().to_numpy(zero_copy_only=False)
                n = counts[~alone]
                sums = np.add.reduceat(values.reshape(-1, length), np.cumsum(n) - n, axis=0, dtype=np.float64)
                offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * length)
                yield _parts(groups.dictionary, present[~alone], n, pa.nulls(len(n), vectors.type), pa.ListArray.from_arrays(offsets, pa.array(sums.reshape(-1))))


def _parts(names: pa.Array, codes: np.ndarray, counts: np.ndarray, vectors: pa.Array, sums: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(codes)), pa.array(counts.astype(np.int64)), vectors, sums], names=["group", "n", "vector", "sum"]
    )


def mean_vectors(df: DataFrame, group: str, vector: str = "embedding") -> DataFrame:
    """``group, n, mean`` with ``mean`` the element-wise mean in double.

    All vectors of a group must have the same length, at least 1.
    """
    ship_library(df.sparkSession)
    dtype = df.schema[group].dataType
    schema_type = to_arrow_type(dtype)
    schema = f"group {dtype.simpleString()}, n bigint, sum array<double>"

    def means(batches):
        totals: dict = {}
        for batch in batches:
            for column in (batch.column(2), batch.column(3)):
                present = column.is_valid()
                rows = column.filter(present)
                values, ends = rows.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.list_value_length(rows).to_numpy())
                keys, counts = batch.column(0).filter(present).to_pylist(), batch.column(1).filter(present).to_pylist()
                for key, n, start, end in zip(keys, counts, [0, *ends], ends):
                    if key in totals:
                        totals[key][0] += n
                        totals[key][1] += values[start:end]
                    else:
                        totals[key] = [n, values[start:end].astype(np.float64)]
        for key, (n, total) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], schema_type), pa.array([n], pa.int64()), pa.array([total / n], pa.list_(pa.float64()))], names=["group", "n", "sum"]
            )

    parts = df.where(F.col(vector).isNotNull()).select(group, vector).mapInArrow(
        _batch_sums, f"group {dtype.simpleString()}, n bigint, vector {df.schema[vector].dataType.simpleString()}, sum array<double>"
    )
    return parts.repartition("group").mapInArrow(means, schema).select(F.col("group").alias(group), "n", F.col("sum").alias("mean"))
