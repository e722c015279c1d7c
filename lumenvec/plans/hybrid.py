"""Search by words and by meaning together: BM25 and cosine rankings, fused by reciprocal rank."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenvec.plans import search
from lumenvec.plans.presets import ENTITIES

#: Rows that each ranking contributes per request.
DEPTH = 100

#: Added to a rank before its reciprocal is taken, which evens out the first places.
RANK_OFFSET = 60


def _tokens(text: str):
    """Runs of letters and digits of the lower-cased text, as the token-hashing encoder takes them."""
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def word_ranks(table, requests: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``request_id, item_id, word_rank`` of the rows whose texts best match each request by BM25."""
    texts = reduce(DataFrame.unionByName, [
        s.texts(table, rows=table(s.name)).select(F.lit(s.name).alias("entity"), F.col("id").alias("item_id"), _tokens("text").alias("tokens"))
        for s in ENTITIES
    ]).withColumn("length", F.size("tokens"))
    totals = texts.groupBy("entity").agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length"))
    wanted = requests.select("request_id", "entity", F.explode(F.array_distinct(_tokens("query_text"))).alias("token"))
    # Only tokens that some request asks for are counted.
    counts = (
        texts.select("entity", "item_id", "length", F.explode("tokens").alias("token"))
        .join(wanted.select("entity", "token").distinct(), ["entity", "token"], "left_semi")
        .groupBy("entity", "token", "item_id", "length").agg(F.count(F.lit(1)).alias("f"))
    )
    spread = counts.groupBy("entity", "token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.col("texts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.col("mean_length"))
    scores = (
        counts.join(spread, ["entity", "token"]).join(totals, "entity")
        .select("entity", "token", "item_id", weight.alias("weight"))
        .join(wanted, ["entity", "token"])
        .groupBy("request_id", "item_id").agg(F.round(F.sum("weight"), 9).alias("score"))
        .where("score > 0")
    )
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), "item_id")
    return scores.withColumn("word_rank", F.row_number().over(w)).where(F.col("word_rank") <= depth).drop("score")


def hybrid_search(table, requests: DataFrame, encoder, depth: int = DEPTH) -> DataFrame:
    """The ``k`` best rows of every request by both rankings; a row may be in only one of them."""
    by_vector = search.batch_search(table, requests.withColumn("k", F.lit(depth)), encoder).where(
        F.col("similarity").isNotNull()
    ).select("request_id", "item_id", F.col("rank").cast("int").alias("vector_rank"))
    both = by_vector.join(word_ranks(table, requests, depth), ["request_id", "item_id"], "full")

    def part(rank: str):
        return F.coalesce(1 / (F.lit(RANK_OFFSET) + F.col(rank)), F.lit(0.0))

    fused = both.withColumn("score", part("vector_rank") + part("word_rank"))
    fused = fused.join(requests.select("request_id", "entity", "k"), "request_id")
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), "item_id")
    return fused.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k")).select(
        "request_id", "rank", "entity", "item_id", "score", "vector_rank", "word_rank"
    )
