"""Declared schemas of the survey tables and the vector tables."""

from __future__ import annotations

from pyspark.sql import types as T

FLAG = "embedding_needed"

COMMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("course_ref", T.LongType()),
        T.StructField("question_text", T.StringType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField(FLAG, T.BooleanType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("course_ref", T.LongType()),
        T.StructField("question_text", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("course_mean", T.DecimalType(3, 2)),
        T.StructField(FLAG, T.BooleanType()),
    ]
)

INSTRUCTORS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField(FLAG, T.BooleanType()),
    ]
)

COURSES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("course_id", T.StringType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("catalog_section", T.StringType()),
        T.StructField("semester", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("enrollment", T.IntegerType()),
        T.StructField("responses", T.IntegerType()),
        T.StructField(FLAG, T.BooleanType()),
    ]
)

COURSE_INSTRUCTORS = T.StructType(
    [
        T.StructField("instructor_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
    ]
)

VECTOR = T.ArrayType(T.FloatType())


def embedding_schema(key: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(key, T.LongType()),
            T.StructField("embedding", VECTOR),
            T.StructField("created_at", T.TimestampType()),
        ]
    )


COMMENT_VECTOR_LOG = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("embedding", VECTOR),
        T.StructField("error", T.StringType()),
        T.StructField("encoded_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("k", T.IntegerType()),
    ]
)

#: Vectors appended by refreshes and not merged yet; the highest ``change_id`` of a key wins.
COMMENT_VECTOR_CHANGES = T.StructType(
    [T.StructField("change_id", T.LongType())] + embedding_schema("comment_id").fields
)


def _without_flag(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != FLAG])


#: Every table the library reads, by name.
TABLES: dict[str, T.StructType] = {
    "comments": COMMENTS,
    "ratings": RATINGS,
    "instructors": INSTRUCTORS,
    "courses": COURSES,
    "course_instructors": COURSE_INSTRUCTORS,
    "comment_embeddings": embedding_schema("comment_id"),
    "rating_embeddings": embedding_schema("rating_id"),
    "instructor_embeddings": embedding_schema("instructor_id"),
    "course_embeddings": embedding_schema("course_id"),
    "comment_vector_log": COMMENT_VECTOR_LOG,
    "comment_vector_changes": COMMENT_VECTOR_CHANGES,
    "instructors_before": _without_flag(INSTRUCTORS),
    "courses_before": _without_flag(COURSES),
    "course_instructors_before": COURSE_INSTRUCTORS,
    "search_requests": SEARCH_REQUESTS,
}

#: Columns a table may lack; the queue flag is added by ``ensure_flag``.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "comments": (FLAG,),
    "ratings": (FLAG,),
    "instructors": (FLAG,),
    "courses": (FLAG,),
}
