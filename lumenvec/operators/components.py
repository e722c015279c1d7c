"""Connected components of an undirected graph given as an edge table.

Min-label propagation with shortcutting: every vertex starts with its own id as label.  Each
round a vertex first takes the smallest label among itself and its neighbours, then the
label of the vertex its label names (labels only point to lower ids of the same component,
so this jump is safe and halves long chains).  Rounds stop when no label changes; a chain of
n vertices then needs about log2(n) rounds instead of n.  Labels are checkpointed every
round, which cuts the lineage and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 1000) -> DataFrame:
    """``id, component`` for every vertex on an edge; ``component`` is the lowest id.

    Fails rather than return unfinished labels if ``max_rounds`` rounds do not converge.
    """
    shared_dir(edges.sparkSession)
    both = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    labels = (
        both.select(F.col("a").alias("id"))
        .distinct()
        .withColumn("component", F.col("id"))
        .checkpoint()
    )
    for _ in range(max_rounds):
        offers = both.join(labels, both["a"] == labels["id"]).select(
            F.col("b").alias("id"), F.col("component").alias("offer")
        )
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        hooked = labels.join(best, "id", "left").select(
            "id",
            F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("component"),
            F.coalesce(F.col("offer") < F.col("component"), F.lit(False)).alias("__changed"),
        )
        parents = hooked.select(F.col("id").alias("__parent"), F.col("component").alias("__jump"))
        updated = (
            hooked.join(parents, hooked["component"] == parents["__parent"], "left")
            .select(
                "id",
                F.least(F.col("component"), F.coalesce(F.col("__jump"), F.col("component"))).alias("component"),
                (F.col("__changed") | F.coalesce(F.col("__jump") < F.col("component"), F.lit(False))).alias("__changed"),
            )
            .checkpoint()
        )
        changed = updated.where(F.col("__changed")).limit(1).count()
        labels = updated.select("id", "component")
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
