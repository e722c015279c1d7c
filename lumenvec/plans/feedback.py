"""What comments say about courses over time: remarks that come back, and scores they lead to expect.

Every function takes a ``table(name) -> DataFrame`` getter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.vectors import DEFAULT_DIM, dot, usable
from lumenvec.operators.neighbors import top_k_in_lists
from lumenvec.plans.analytics import course_comment_centroids
from lumenvec.session import shared_dir, ship_library


# -- remarks that come back ---------------------------------------------------------------
def _dated_comments(table, dim: int) -> DataFrame:
    """``id, embedding, code, year`` of the comments that can be compared."""
    code = F.lower(F.regexp_replace("course_id", r"(?U)\s+", ""))
    courses = table("courses").select(F.col("id").alias("course_ref"), code.alias("code"), "year")
    courses = courses.where((F.col("code") != "") & F.col("year").isNotNull())
    comments = table("comments").where(F.col("comment_text").rlike(r"(?U)\S")).select("id", "course_ref")
    vectors = table("comment_embeddings").where(usable("embedding", dim)).select(F.col("comment_id").alias("id"), "embedding")
    return vectors.join(comments.join(courses, "course_ref"), "id").drop("course_ref")


def _first_of_chain(links: DataFrame) -> DataFrame:
    """``id, first`` for links from ``id`` to ``earlier``: where the chain of each row ends.

    Every round doubles how far a row looks back.
    """
    found = links.select("id", F.col("earlier").alias("first")).checkpoint()
    while True:
        further = found.select(F.col("id").alias("first"), F.col("first").alias("next"))
        joined = found.join(further, "first", "left").checkpoint()
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return found
        found = joined.select("id", F.coalesce("next", "first").alias("first"))


def recurring_feedback(table, threshold: float = 0.7, dim: int = DEFAULT_DIM) -> DataFrame:
    """Threads of similar comments about one course from different years.

    Sections whose printed codes match, ignoring case and white space, are one course.  A comment
    follows the most similar one of any earlier year, if their cosine reaches ``threshold``.
    Comments of one year are never compared with each other, and a course's comments are compared in
    blocks, so a course with a large share of them is no single task.
    """
    shared_dir(table("comments").sparkSession)
    dated = _dated_comments(table, dim).checkpoint()
    place = lambda year: F.concat_ws(" ", "code", year).alias("list")
    years = dated.select("code", F.col("year").alias("before")).distinct()
    queries = dated.join(F.broadcast(years) if years.count() < 1_000_000 else years, "code").where("before < year")
    # Both sides stem from one table, so the vectors of one side need an identity of their own.
    queries = queries.select(F.col("id").alias("later"), F.col("embedding").alias("embedding"), F.lit(1).alias("k"), place("before"))
    hits = top_k_in_lists(dated.select("id", "embedding", place("year")), queries, "id", "later", decimals=9)
    links = hits.where(F.col("similarity") >= threshold).select(F.col("later").alias("id"), F.col("id").alias("earlier"))

    followers = _first_of_chain(links)
    members = followers.unionByName(followers.select(F.col("first").alias("id"), "first").distinct())
    threads = members.join(dated.select("id", "year"), "id").groupBy(F.col("first").alias("thread_id")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("year").cast("int").alias("years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
    texts = table("comments").select(F.col("id").alias("thread_id"), "comment_text")
    return threads.join(texts, "thread_id").select("thread_id", "comment_text", "comments", "years", "first_year", "last_year")


# -- expected scores ----------------------------------------------------------------------
def _sums_of_products(rows: DataFrame, dim: int) -> DataFrame:
    """Per ``fold`` and place ``i``, the sum over its rows of ``v[i] * v``, with ``v = (1, x, y)``.

    A task adds up its own rows first, so what is shuffled depends on the number of tasks alone.
    """
    ship_library(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            folds, scores = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            x = batch.column(1).flatten().to_numpy().reshape(-1, dim)
            v = np.column_stack((np.ones(len(x)), x, scores))
            for fold in np.unique(folds).tolist():
                mine = v[folds == fold]
                sums[fold] = sums.get(fold, 0.0) + mine.T @ mine
        for fold, total in sums.items():
            width = len(total)
            values = pa.ListArray.from_arrays(np.arange(0, width * width + 1, width, dtype=np.int32), total.reshape(-1))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width, fold, np.int32)), pa.array(np.arange(width, dtype=np.int32)), values], names=["fold", "i", "products"])

    parts = rows.select("fold", "x", "y").mapInArrow(run, "fold int, i int, products array<double>")
    total = Summarizer.sum(array_to_vector("products"))
    return parts.groupBy("fold", "i").agg(vector_to_array(total).alias("products"))


def _ridge(products: np.ndarray) -> np.ndarray:
    """``b`` and ``w`` that minimise the squared errors of ``b + dot(w, x)`` plus ``dot(w, w)``."""
    penalty = np.eye(len(products) - 1)
    penalty[0, 0] = 0.0
    return np.linalg.solve(products[:-1, :-1] + penalty, products[:-1, -1])


def predict_course_scores(table, folds: int = 5, dim: int = DEFAULT_DIM) -> DataFrame:
    """Each course's mean score, and the one that its comments' mean vector leads to expect.

    A linear model is fitted for every group of courses (``course_id`` modulo ``folds``) on all other
    groups, so no course's own score takes part in its prediction.  The driver gets sums whose size
    depends on ``dim`` alone.
    """
    spark = table("courses").sparkSession
    shared_dir(spark)
    scores = table("ratings").groupBy(F.col("course_ref").alias("course_id")).agg(F.avg(F.col("course_mean").cast("double")).alias("actual_score"))
    courses = course_comment_centroids(table, dim).join(scores, "course_id", "left")
    courses = courses.withColumn("fold", F.pmod("course_id", F.lit(folds)).cast("int")).checkpoint()

    scored = courses.where(F.col("actual_score").isNotNull()).select("fold", F.col("centroid").alias("x"), F.col("actual_score").alias("y"))
    sums = np.zeros((folds, dim + 2, dim + 2))
    for row in _sums_of_products(scored, dim).collect():
        sums[row["fold"], row["i"]] = row["products"]
    models = []
    for fold in range(folds):
        others = sums.sum(axis=0) - sums[fold]
        if others[0, 0] > 0.5:  # the number of courses
            b, *w = _ridge(others).tolist()
            models.append((fold, b, w))
    fitted = spark.createDataFrame(models, "fold int, b double, w array<double>")
    return courses.join(F.broadcast(fitted), "fold", "left").select(
        "course_id", "comments_used", "actual_score", (F.col("b") + dot("w", "centroid")).alias("predicted_score")
    )
