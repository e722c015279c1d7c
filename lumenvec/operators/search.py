"""Exact top-k cosine search over stored vectors.

The plan never pairs every query with every item as rows.  Query vectors are gathered in
blocks of bounded size (``max_block_bytes``) and broadcast; each partition of the item
vectors streams through ``mapInArrow``, where NumPy scores the block and keeps only the best
``k`` items per query.  Spark then ranks those few candidates per query with a window that
plans as ``WindowGroupLimit``.  Items are read once per query block and never shuffled.

Order: similarity descending with NaN first and NULL last (Spark's ``desc_nulls_last``),
then the ``tie`` columns ascending, then the item key ascending.  A zero vector on either
side scores NULL; vectors of different lengths fail the job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenvec.session import ship_library

#: Largest set of orphan keys that is broadcast to filter vectors without a shuffle.
MAX_BROADCAST_KEYS = 2_000_000

#: Query sets up to this size are gathered with one collect; larger ones are streamed.
MAX_COLLECT_QUERIES = 20_000


def keep_existing(
    vectors: DataFrame,
    key: str,
    entity: DataFrame,
    entity_key: str = "id",
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop vectors whose key has no entity row, without shuffling the vectors if possible.

    Only the keys are shuffled to find the orphans.  When the orphans are few (checked by
    counting them) they are broadcast and removed with an anti join on the unshuffled
    vectors; otherwise the vectors are semi-joined to the entity keys.
    """
    ids = entity.select(F.col(entity_key).alias(key)).where(F.col(key).isNotNull())
    orphans = vectors.select(key).join(ids, key, "left_anti").distinct()
    if orphans.count() <= max_broadcast_keys:
        return vectors.join(F.broadcast(orphans), key, "left_anti")
    return vectors.join(ids.distinct(), key, "left_semi")


def _matrix(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<float> column as a float64 matrix, and a mask of non-NULL rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    present = ~np.asarray(column.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    offsets = column.offsets.to_numpy()
    lengths = np.diff(offsets)
    if np.any(lengths[present] != dim):
        raise ValueError("vectors of different lengths cannot be compared")
    if present.all():  # the vectors lie side by side
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, dim), present
    values = column.values.to_numpy(zero_copy_only=False)
    mat = np.zeros((n, dim), dtype=np.float64)
    if present.any():
        idx = np.nonzero(present)[0]
        starts = offsets[idx]
        gather = starts[:, None] + np.arange(dim)[None, :]
        mat[idx] = values[gather]
    return mat, present


#: Vectors that a Python worker turns into one matrix.
MATRIX_ROWS = 2048


def sliced(batches, rows: int = MATRIX_ROWS):
    """The same rows in smaller batches, so that matrices made of them stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _rank_of(values: list) -> np.ndarray:
    """Integer ranks that order strings (or NULLs, first) like Spark's ascending sort."""
    labels = ["" if v is None else v for v in values]
    nulls = np.array([v is None for v in values])
    _, inverse = np.unique(np.array(labels, dtype=object), return_inverse=True)
    return np.where(nulls, -1, inverse)


def nearest(
    items: DataFrame,
    queries: DataFrame,
    k: int | str,
    key: str = "item_id",
    query_key: str = "query_id",
    vector: str = "embedding",
    group: str | None = None,
    tie: tuple[str, ...] = (),
    exclude_same_key: bool = False,
    max_block_bytes: int = 64 << 20,
) -> DataFrame:
    """Top-k items per query: ``query_key, rank, [group], [tie...], key, similarity``.

    ``k`` is a number or the name of a per-query column.  With ``group`` an item only
    competes for queries with the same value in that column.  With ``exclude_same_key`` an
    item never matches the query of the same key (a probe is not its own neighbour).
    Queries are gathered on the driver in blocks of at most ``max_block_bytes``; ``items``
    may be any size.
    """
    spark = items.sparkSession
    ship_library(spark)
    q_cols = [query_key, vector] + ([group] if group else []) + ([k] if isinstance(k, str) else [])
    q_type = queries.schema[query_key].dataType.simpleString()
    tie = tuple(t for t in tie if t != group)
    extra = ([group] if group else []) + list(tie)
    parts = []
    selected = queries.select(*q_cols)
    # Gather small query sets with one bounded collect; stream larger ones in blocks.
    first = selected.limit(MAX_COLLECT_QUERIES + 1).collect()
    source = first if len(first) <= MAX_COLLECT_QUERIES else selected.toLocalIterator()
    block: list = []
    dim = None
    rows_per_block = None
    for row in source:
        vec = row[vector]
        if vec is not None and dim is None:
            dim = len(vec)
            rows_per_block = max(1, max_block_bytes // (8 * dim))
        block.append(row)
        if rows_per_block and len(block) >= rows_per_block:
            parts.append(_score_block(items, block, k, key, query_key, q_type, vector, group, tie, extra, dim, exclude_same_key))
            block = []
    if block:
        if dim is None:  # no query has a vector: all items score NULL, whatever their length
            sizes = items.select(F.size(vector).alias("n")).where("n > 0").take(1)
            dim = sizes[0]["n"] if sizes else 1
        parts.append(_score_block(items, block, k, key, query_key, q_type, vector, group, tie, extra, dim, exclude_same_key))
    out_ddl = ", ".join(
        [f"{query_key} {q_type}", "k int"]
        + [f"{c} string" for c in extra]
        + [f"{key} bigint", "similarity double"]
    )
    if not parts:
        return spark.createDataFrame([], out_ddl).withColumn("rank", F.lit(1)).select(
            query_key, "rank", *extra, key, "similarity"
        )
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    order = [F.col("similarity").desc_nulls_last()] + [F.col(t).asc() for t in tie] + [F.col(key).asc()]
    w = Window.partitionBy(query_key).orderBy(*order)
    ranked = cands.withColumn("rank", F.row_number().over(w))
    limit = F.col("k") if isinstance(k, str) else F.lit(int(k))
    return ranked.where(F.col("rank") <= limit).select(
        query_key, "rank", *extra, key, "similarity"
    )


def _score_block(items, block, k, key, query_key, q_type, vector, group, tie, extra, dim, exclude):
    spark = items.sparkSession
    qids = [r[query_key] for r in block]
    ks = [int(r[k]) if isinstance(k, str) else int(k) for r in block]
    qgroups = [r[group] for r in block] if group else [None] * len(block)
    qmat = np.zeros((len(block), dim), dtype=np.float64)
    qnull = np.zeros(len(block), dtype=bool)
    for i, r in enumerate(block):
        v = r[vector]
        if v is None:
            qnull[i] = True
            continue
        if len(v) != dim:
            raise ValueError("vectors of different lengths cannot be compared")
        qmat[i] = np.asarray(v, dtype=np.float64)
    payload = spark.sparkContext.broadcast(
        {"ids": qids, "k": ks, "groups": qgroups, "q": qmat, "qnull": qnull}
    )
    kmax = max(ks) if ks else 0
    out_fields = (
        [pa.field(query_key, pa.int64() if q_type == "bigint" else pa.string()), pa.field("k", pa.int32())]
        + [pa.field(c, pa.string()) for c in extra]
        + [pa.field(key, pa.int64()), pa.field("similarity", pa.float64())]
    )
    out_schema = pa.schema(out_fields)
    cols = [key, vector] + extra

    def run(batches):
        data = payload.value
        q, qnull_, ids, kk, groups = data["q"], data["qnull"], data["ids"], data["k"], data["groups"]
        qq = (q * q).sum(axis=1)
        best: list[list] = [[] for _ in ids]
        for rb in sliced(batches):
            mat, present = _matrix(rb.column(1), dim)
            keys = rb.column(0).to_numpy(zero_copy_only=False)
            extras = [rb.column(2 + i).to_pylist() for i in range(len(extra))]
            tie_ranks = [_rank_of(extras[extra.index(t)]) for t in tie]
            vv = (mat * mat).sum(axis=1)
            if group:
                gvals = extras[0]
                by_group: dict = {}
                for i, g in enumerate(gvals):
                    by_group.setdefault(g, []).append(i)
            else:
                by_group = {None: list(range(rb.num_rows))}
            for g, rows in by_group.items():
                qsel = [j for j, qg in enumerate(groups) if qg == g]
                if not qsel:
                    continue
                rows = np.asarray(rows)
                dots = mat[rows] @ q[qsel].T
                denom = np.sqrt(vv[rows][:, None] * qq[qsel][None, :])
                ok = present[rows][:, None] & ~qnull_[qsel][None, :] & (denom > 0)
                with np.errstate(invalid="ignore", divide="ignore"):
                    sims = np.where(ok, dots / np.where(ok, denom, 1.0), np.nan)
                for col_i, j in enumerate(qsel):
                    s = sims[:, col_i]
                    null = ~ok[:, col_i]
                    nan = ok[:, col_i] & np.isnan(s)
                    p = np.where(null, -3.0, np.where(nan, 3.0, s))
                    kj = kk[j]
                    if kj <= 0:
                        continue
                    allowed = np.arange(len(rows))
                    if exclude:
                        allowed = allowed[keys[rows] != ids[j]]
                    m = len(allowed)
                    if m > kj:
                        pa_ = p[allowed]
                        kth = np.partition(pa_, m - kj)[m - kj]
                        cand = allowed[pa_ >= kth]
                    else:
                        cand = allowed
                    sort_keys = [keys[rows[cand]]] + [tr[rows[cand]] for tr in reversed(tie_ranks)] + [-p[cand]]
                    order = cand[np.lexsort(sort_keys)][:kj]
                    for c in order:
                        r = rows[c]
                        best[j].append(
                            (
                                -p[c],
                                tuple("" if extras[extra.index(t)][r] is None else extras[extra.index(t)][r] for t in tie),
                                int(keys[r]),
                                None if null[c] else float(s[c]),
                                [e[r] for e in extras],
                            )
                        )
                    if len(best[j]) > 4 * kj:
                        best[j].sort(key=lambda t: (t[0], t[1], t[2]))
                        del best[j][kj:]
        out = {f.name: [] for f in out_fields}
        for j, cands in enumerate(best):
            cands.sort(key=lambda t: (t[0], t[1], t[2]))
            for negp, _, item, sim, ex in cands[: kk[j]]:
                out[query_key].append(ids[j])
                out["k"].append(kk[j])
                for name, val in zip(extra, ex):
                    out[name].append(val)
                out[key].append(item)
                out["similarity"].append(sim)
        yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    ddl = ", ".join(
        [f"{query_key} {q_type}", "k int"]
        + [f"{c} string" for c in extra]
        + [f"{key} bigint", "similarity double"]
    )
    source = items.select(F.col(key).cast("bigint").alias(key), vector, *extra)
    if kmax <= 0:
        return spark.createDataFrame([], ddl)
    return source.mapInArrow(run, ddl)


def score_all(
    items: DataFrame,
    query: DataFrame,
    key: str = "item_id",
    vector: str = "embedding",
    keep: list[str] | None = None,
) -> DataFrame:
    """Cosine similarity of every item to one query vector: ``key, keep..., similarity``.

    ``query`` holds one row with an ``embedding``; it is broadcast, and the items stream
    through ``mapInArrow`` without a shuffle.  NULL for a zero or NULL vector.
    """
    keep = list(keep or [])
    rows = query.select(vector).limit(2).collect()
    if len(rows) != 1:
        raise ValueError("score_all needs exactly one query vector")
    qv = rows[0][vector]
    spark = items.sparkSession
    ship_library(items.sparkSession)
    schema = items.select(key, *keep).schema
    ddl = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in schema.fields] + ["similarity double"])
    if qv is None:
        return items.select(key, *keep, F.lit(None).cast("double").alias("similarity"))
    dim = len(qv)
    bq = spark.sparkContext.broadcast(np.asarray(qv, dtype=np.float64))

    def run(batches):
        q = bq.value
        qq = float(q @ q)
        for rb in batches:
            mat, present = _matrix(rb.column(vector), dim)
            vv = (mat * mat).sum(axis=1)
            denom = np.sqrt(vv * qq)
            ok = present & (denom > 0)
            with np.errstate(invalid="ignore", divide="ignore"):
                sims = (mat @ q) / np.where(ok, denom, 1.0)
            sim_arr = pa.array(sims, pa.float64(), mask=~ok)
            cols = [rb.column(c) for c in [key] + keep] + [sim_arr]
            names = [key] + keep + ["similarity"]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return items.select(key, *keep, vector).mapInArrow(run, ddl)
