"""Searches over stored vectors: by a stored comment, by free text, and in batches.

Every function takes a ``table(name) -> DataFrame`` getter.  Candidates are always the
vectors whose key has a row in their own entity table (orphans never take a place in the
top k); stale vectors of pending rows stay searchable.  Ranking: similarity descending,
NULL last, then key ascending.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.format import preview, score_text
from lumenvec.functions.vectors import usable
from lumenvec.operators.diverse import pick_diverse
from lumenvec.operators.encode import embed
from lumenvec.operators.search import keep_existing, nearest
from lumenvec.plans.presets import BY_NAME, ENTITIES

DEFAULT_INSTRUCTOR_QUERY = "Professor who teaches Computer Science"
DEFAULT_COURSE_QUERY = "Introduction to Computer Science"


def candidates(table, entity: str) -> DataFrame:
    """``item_id, embedding`` of the stored vectors of ``entity`` that have an entity row."""
    spec = BY_NAME[entity]
    vectors = table(spec.vector_table).select(F.col(spec.vector_key).alias("item_id"), "embedding")
    return keep_existing(vectors, "item_id", table(spec.name), spec.key)


def encode_queries(df: DataFrame, encoder, key: str = "query_id", text: str = "query_text") -> DataFrame:
    """Encode query texts exactly as given (no template, trimming or retry)."""
    out = embed(df.select(key, text), encoder, key=key, text=text, max_attempts=1, retry_delay=0.0)
    return out.select(key, "embedding")


def text_query(spark, text: str, encoder) -> DataFrame:
    """A one-row ``query_id, embedding`` frame for one free-text query."""
    q = spark.createDataFrame([(0, text)], "query_id bigint, query_text string")
    return encode_queries(q, encoder)


def probe(table) -> DataFrame:
    """The comment with the lowest key among stored vectors that have a comment row."""
    vectors = table("comment_embeddings").select(F.col("comment_id").alias("id"), "embedding")
    comments = table("comments").select("id", "question_text", "comment_text", "category")
    # Find the key with a key-only join, so no vector or text is shuffled; then fetch the
    # single row from each side by a broadcast of that one key.
    first = F.broadcast(
        vectors.select("id").join(comments.select("id"), "id").agg(F.min("id").alias("id"))
    )
    row = F.broadcast(comments.join(first, "id"))
    return vectors.join(first, "id").join(row, "id").select(
        "id", "question_text", "comment_text", "category", "embedding"
    )


def _probe_query(table, probe_id: int | None) -> DataFrame:
    if probe_id is None:
        p = probe(table)
    else:
        vectors = table("comment_embeddings").where(F.col("comment_id") == F.lit(probe_id))
        comments = table("comments").select("id").where(F.col("id") == F.lit(probe_id))
        p = vectors.join(comments, vectors["comment_id"] == comments["id"]).select("id", "embedding")
    return p.select(F.col("id").alias("query_id"), "embedding")


def similar_comments(table, probe_id: int | None = None, k: int = 3) -> DataFrame:
    """The k comments most similar to the probe's vector, the probe itself excluded."""
    query = _probe_query(table, probe_id)
    items = candidates(table, "comments")
    hits = nearest(items, query, k, key="item_id", query_key="query_id", exclude_same_key=True)
    comments = table("comments").select("id", "question_text", "comment_text", "category")
    return (
        F.broadcast(hits)
        .join(comments, hits["item_id"] == comments["id"])
        .select(F.col("rank").cast("int"), "id", "question_text", "comment_text", "category", "similarity")
    )


def similar_comments_same_course(table, probe_id: int | None = None, k: int = 3) -> DataFrame:
    """As :func:`similar_comments`, among comments about the probe's (non-NULL) course."""
    query = _probe_query(table, probe_id)
    comments = table("comments").select("id", "course_ref", "comment_text")
    probe_course = query.join(comments, query["query_id"] == comments["id"]).select(
        F.col("course_ref").alias("__course")
    ).where(F.col("__course").isNotNull())
    same = comments.join(F.broadcast(probe_course), comments["course_ref"] == probe_course["__course"]).select(
        F.col("id").alias("item_id")
    )
    vectors = table("comment_embeddings").select(F.col("comment_id").alias("item_id"), "embedding")
    items = vectors.join(same, "item_id")
    hits = nearest(items, query, k, key="item_id", query_key="query_id", exclude_same_key=True)
    return (
        F.broadcast(hits)
        .join(comments, hits["item_id"] == comments["id"])
        .select(F.col("rank").cast("int"), "id", "course_ref", "comment_text", "similarity")
    )


def _text_search(table, entity: str, query: DataFrame, k: int, columns: list[str]) -> DataFrame:
    hits = nearest(candidates(table, entity), query, k, key="item_id", query_key="query_id")
    rows = table(entity).select(*columns)
    return (
        F.broadcast(hits)
        .join(rows, hits["item_id"] == rows["id"])
        .select(F.col("rank").cast("int"), *columns, "similarity")
    )


def search_instructors(table, query: DataFrame, k: int = 3) -> DataFrame:
    return _text_search(table, "instructors", query, k, ["id", "name"])


def search_courses(table, query: DataFrame, k: int = 3) -> DataFrame:
    return _text_search(table, "courses", query, k, ["id", "course_id", "course_name", "subject"])


def search_comments(table, query: DataFrame, k: int = 3) -> DataFrame:
    return _text_search(table, "comments", query, k, ["id", "course_ref", "comment_text", "category"])


def all_candidates(table) -> DataFrame:
    """``entity, item_id, embedding`` over the four vector tables, orphans dropped."""
    frames = [
        candidates(table, spec.name).withColumn("entity", F.lit(spec.name)) for spec in ENTITIES
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def search_all_entities(table, query: DataFrame, k: int = 10) -> DataFrame:
    """The k best matches of any entity; ties by entity name, then key."""
    hits = nearest(all_candidates(table), query, k, key="item_id", query_key="query_id", tie=("entity",))
    return hits.select(F.col("rank").cast("int"), "entity", "item_id", "similarity")


def batch_search(table, requests: DataFrame, encoder) -> DataFrame:
    """Top-k items of the requested entity for every request."""
    queries = encode_queries(
        requests.select(F.col("request_id").alias("query_id"), "query_text"), encoder
    ).join(requests.select(F.col("request_id").alias("query_id"), "entity", "k"), "query_id")
    hits = nearest(
        all_candidates(table), queries, "k", key="item_id", query_key="query_id", group="entity"
    )
    return hits.select(
        F.col("query_id").alias("request_id"), F.col("rank").cast("int"), "entity", "item_id", "similarity"
    )


def answer_context(table, requests: DataFrame, encoder, weight: float = 0.7) -> DataFrame:
    """For every request, ``k`` stored texts of its entity that fit it without repeating each other."""
    queries = encode_queries(requests.select(F.col("request_id").alias("query_id"), "query_text"), encoder).join(
        requests.select(F.col("request_id").alias("query_id"), F.col("entity").alias("group"), F.col("k").cast("int").alias("k")), "query_id"
    )
    items = all_candidates(table).where(usable("embedding")).select(F.col("entity").alias("group"), "item_id", "embedding")
    picks = pick_diverse(items, queries, weight).select(
        F.col("query_id").alias("request_id"), "rank", F.col("group").alias("entity"), "item_id", "similarity"
    ).checkpoint()
    parts = []
    for spec in ENTITIES:
        mine = picks.where(F.col("entity") == spec.name)
        rows = table(spec.name).join(mine.select(F.col("item_id").alias(spec.key)).distinct(), spec.key, "left_semi")
        parts.append(mine.join(spec.texts(table, rows=rows).withColumnRenamed("id", "item_id"), "item_id"))
    return reduce(DataFrame.unionByName, parts).select("request_id", "rank", "entity", "item_id", "text", "similarity")


def instructors_by_comments(table, query: DataFrame, k: int = 3) -> DataFrame:
    """Instructors ranked by their best-matching student comment."""
    from lumenvec.operators.search import score_all

    vectors = table("comment_embeddings").select(F.col("comment_id").alias("id"), "embedding")
    comments = table("comments").select("id", "course_ref").where(F.col("course_ref").isNotNull())
    scored = score_all(vectors.join(comments, "id"), query, key="id", keep=["course_ref"])
    scored = scored.where(F.col("similarity").isNotNull())
    links = table("course_instructors").select("instructor_id", F.col("course_id").alias("course_ref")).distinct()
    # The best comment per course first (a partial aggregation, so a course with a large
    # share of all comments is reduced in every task); only one row per course meets the links.
    per_course = scored.groupBy("course_ref").agg(
        F.max(F.struct(F.col("similarity"), (-F.col("id")).alias("neg_id"))).alias("__best")
    )
    per = per_course.join(links, "course_ref").groupBy("instructor_id").agg(F.max("__best").alias("__best"))
    names = table("instructors").select("id", "name")
    ranked = per.join(names, per["instructor_id"] == names["id"]).select(
        "id", "name", F.col("__best.similarity").alias("score"), (-F.col("__best.neg_id")).alias("comment_id")
    )
    return (
        ranked.orderBy(F.col("score").desc(), F.col("id").asc())
        .limit(k)
        .withColumn("rank", F.row_number().over(_global_order()).cast("int"))
        .select("rank", "id", "name", "score", "comment_id")
    )


def _global_order():
    from pyspark.sql import Window

    return Window.orderBy(F.col("score").desc(), F.col("id").asc())


def report(table, encoder=None) -> DataFrame:
    """The search check: four counts, the probe and its hits, and two text searches."""
    from lumenvec.operators.quality import embedding_counts

    counts = embedding_counts(table, ENTITIES).select(
        F.lit("count").alias("section"), F.lit(None).cast("int").alias("rank"),
        F.col("table_name").alias("item"), F.lit(None).cast("bigint").alias("item_id"), "n",
        F.lit(None).cast("string").alias("preview"), F.lit(None).cast("string").alias("score"),
    )
    p = probe(table)
    probe_row = p.select(
        F.lit("probe").alias("section"), F.lit(0).alias("rank"), F.lit("comments").alias("item"),
        F.col("id").alias("item_id"), F.lit(None).cast("bigint").alias("n"),
        preview("comment_text", 50).alias("preview"), F.lit(None).cast("string").alias("score"),
    )
    similar = similar_comments(table).select(
        F.lit("similar_comments").alias("section"), "rank", F.lit("comments").alias("item"),
        F.col("id").alias("item_id"), F.lit(None).cast("bigint").alias("n"),
        preview("comment_text", 100).alias("preview"), score_text("similarity").alias("score"),
    )
    parts = [counts, probe_row, similar]
    if encoder is not None:
        spark = p.sparkSession
        ins = search_instructors(table, text_query(spark, DEFAULT_INSTRUCTOR_QUERY, encoder))
        crs = search_courses(table, text_query(spark, DEFAULT_COURSE_QUERY, encoder))
        parts.append(
            ins.select(
                F.lit("instructors").alias("section"), "rank", F.lit("instructors").alias("item"),
                F.col("id").alias("item_id"), F.lit(None).cast("bigint").alias("n"),
                F.col("name").alias("preview"), score_text("similarity").alias("score"),
            )
        )
        parts.append(
            crs.select(
                F.lit("courses").alias("section"), "rank", F.lit("courses").alias("item"),
                F.col("id").alias("item_id"), F.lit(None).cast("bigint").alias("n"),
                F.concat(F.col("course_id"), F.lit(" "), F.col("course_name")).alias("preview"),
                score_text("similarity").alias("score"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
