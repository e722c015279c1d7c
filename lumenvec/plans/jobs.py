"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads ``<tables_dir>/<name>.parquet`` with the declared schemas and returns a
``DataFrame``.  Jobs that change tables write them to a :class:`TableStore` and never touch the
input folder; their result is the table they wrote, read back.

Refresh and stream jobs take ``store_root``, the folder of a lasting store: vectors and flags stay
there, so the next run does only new work, and a stopped run resumes.  Without it, they start a
fresh store under the session's shared folder (``spark.checkpoint.dir``).  They also take the
``encoder`` (see :func:`default_encoder`) and the run time ``run_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.functions.vectors import usable
from lumenvec.operators import quality, rollup, vector_log
from lumenvec.operators.encode import embed
from lumenvec.operators.encoders import TokenHashEncoder, default_encoder
from lumenvec.operators.upsert import latest_per_key
from lumenvec.plans import analytics, feedback, hybrid, presets, refresh, search, sync
from lumenvec.plans.encoder_switch import switch_encoder as switch_store_encoder
from lumenvec.plans.lasting_index import LastingIndex
from lumenvec.plans.passages import embed_passages
from lumenvec.plans.presets import ENTITIES
from lumenvec.session import new_run_dir
from lumenvec.sources.ranges import RangeTable
from lumenvec.sources.store import TableStore
from lumenvec.sources.tables import read_table, table_path


def tables(spark: SparkSession, tables_dir: str):
    """A ``table(name) -> DataFrame`` getter over the folder, reading each table once."""
    cache: dict[str, DataFrame] = {}

    def table(name: str) -> DataFrame:
        if name not in cache:
            cache[name] = read_table(spark, tables_dir, name)
        return cache[name]

    return table


def store_for(spark: SparkSession, tables_dir: str, purpose: str, root: str | None = None) -> TableStore:
    """The store at ``root``, or a fresh one; its tables start as the folder's tables."""
    return TableStore(spark, root or new_run_dir(spark, purpose), source=tables(spark, tables_dir))


def run_time() -> dt.datetime:
    """The current time, with its zone, so that Spark stores the same instant in any session."""
    return dt.datetime.now(dt.timezone.utc)


# -- text --------------------------------------------------------------------------------
def comment_texts(spark, tables_dir):
    """The sentence each pending comment is embedded as."""
    return presets.COMMENTS.texts(tables(spark, tables_dir))


def rating_texts(spark, tables_dir):
    """The sentence each pending rating is embedded as, score included."""
    return presets.RATINGS.texts(tables(spark, tables_dir))


def instructor_texts(spark, tables_dir):
    """The sentence each pending instructor is embedded as, with their course labels."""
    return presets.INSTRUCTORS.texts(tables(spark, tables_dir))


def course_texts(spark, tables_dir):
    """The sentence each pending course section is embedded as, with its instructors."""
    return presets.COURSES.texts(tables(spark, tables_dir))


def instructor_course_list(spark, tables_dir):
    """Every instructor with the distinct labels of the sections they teach."""
    t = tables(spark, tables_dir)
    out = rollup.instructor_courses(t("instructors"), t("course_instructors"), t("courses"))
    return out.select("id", "name", "courses", "n_courses")


def course_instructor_list(spark, tables_dir):
    """Every course section with the distinct names of its instructors."""
    t = tables(spark, tables_dir)
    out = rollup.course_instructors(t("courses"), t("course_instructors"), t("instructors"))
    return out.select("id", "course_id", "instructors", "n_instructors")


def _all_pending_texts(t) -> DataFrame:
    frames = [spec.texts(t).select(F.lit(spec.name).alias("entity"), "id", "text") for spec in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_pending_texts(spark, tables_dir):
    """Write the pending texts of all four entities as one table, for an outside encoder."""
    t = tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "export-texts"), source=t)
    texts = _all_pending_texts(t).withColumn("chars", F.char_length("text").cast("int"))
    return store.write("pending_texts", texts)


def encode_workload(spark, tables_dir):
    """Per entity: pending rows, distinct texts and their total length, longest text."""
    texts = _all_pending_texts(tables(spark, tables_dir))
    per_text = texts.groupBy("entity", "text").agg(F.count(F.lit(1)).alias("n"))
    per_entity = per_text.groupBy("entity").agg(
        F.sum("n").cast("bigint").alias("pending_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_texts"),
        F.sum(F.char_length("text")).cast("bigint").alias("distinct_chars"),
        F.max(F.char_length("text")).cast("bigint").alias("max_chars"),
    )
    names = spark.createDataFrame([(s.name,) for s in ENTITIES], "entity string")
    zero = F.lit(0).cast("bigint")
    return names.join(per_entity, "entity", "left").select(
        "entity",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("pending_rows", "distinct_texts", "distinct_chars", "max_chars")],
    )


def distinct_pending_texts(spark, tables_dir):
    """Pending comments collapsed to distinct texts, so each is encoded once."""
    texts = presets.COMMENTS.texts(tables(spark, tables_dir))
    return texts.groupBy("text").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min("id").alias("first_id")
    )


def duplicate_comments(spark, tables_dir):
    """Groups of comments with byte-identical question and comment text."""
    c = tables(spark, tables_dir)("comments").where(F.col("comment_text").isNotNull())
    groups = c.groupBy("question_text", "comment_text").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return groups.where(F.col("n") >= 2).select("first_id", "question_text", "comment_text", "n", "ids")


# -- encoding ----------------------------------------------------------------------------
def embed_texts(spark, tables_dir):
    """Vectors of the pending comments' texts, with the token-hashing encoder."""
    texts = presets.COMMENTS.texts(tables(spark, tables_dir))
    return embed(texts, TokenHashEncoder(384), key="id", text="text").select("id", "embedding")


def embed_queries(spark, tables_dir):
    """Vectors of the stored search requests' texts, as given, with the token-hashing encoder."""
    req = tables(spark, tables_dir)("search_requests")
    out = embed(req.select("request_id", "query_text"), TokenHashEncoder(384), key="request_id",
                text="query_text", max_attempts=1, retry_delay=0.0)
    return out.select("request_id", "embedding")


def embed_with_model(spark, tables_dir):
    """Vectors of every pending text of all four entities with the configured encoder."""
    texts = _all_pending_texts(tables(spark, tables_dir))
    keyed = texts.select(F.concat_ws(":", "entity", F.col("id").cast("string")).alias("key"), "text")
    out = embed(keyed, default_encoder(spark), key="key", text="text")
    parts = F.split("key", ":")
    return out.select(parts[0].alias("entity"), parts[1].cast("bigint").alias("id"), "embedding", "attempts", "error")


def comment_passages(spark, tables_dir, store_root=None, encoder=None, run_at: dt.datetime | None = None, **options):
    """Long comments cut into overlapping passages, each stored with a vector."""
    store = store_for(spark, tables_dir, "passages", store_root)
    return embed_passages(store, encoder or TokenHashEncoder(384), (run_at or run_time()).strftime("%Y%m%dT%H%M%S%f"), **options)


# -- queue and audits --------------------------------------------------------------------
def pending_backlog(spark, tables_dir):
    """Rows waiting for a vector, per entity and flag state."""
    return quality.pending_backlog(tables(spark, tables_dir), ENTITIES)


def embedding_counts(spark, tables_dir):
    """Rows of each stored vector table."""
    return quality.embedding_counts(tables(spark, tables_dir), ENTITIES)


def orphan_embeddings(spark, tables_dir):
    """Stored vectors whose entity row no longer exists."""
    return quality.orphan_embeddings(tables(spark, tables_dir), ENTITIES)


def stale_embeddings(spark, tables_dir):
    """Stored vectors of rows that wait to be embedded again."""
    return quality.stale_embeddings(tables(spark, tables_dir), ENTITIES)


def missing_embeddings(spark, tables_dir):
    """Rows marked embedded that have no stored vector."""
    return quality.missing_embeddings(tables(spark, tables_dir), ENTITIES)


def embedding_coverage(spark, tables_dir):
    """How entity rows and stored vectors line up, per entity."""
    return quality.embedding_coverage(tables(spark, tables_dir), ENTITIES)


def validate_embeddings(spark, tables_dir):
    """Stored vectors that cannot be searched, and rows without a write time."""
    return quality.validate_embeddings(tables(spark, tables_dir), ENTITIES)


def scan_entities(spark, tables_dir):
    """Row counts, missing and repeated keys and broken references of the survey tables."""
    return quality.scan_report(tables(spark, tables_dir))


def instructors_with_pending_courses(spark, tables_dir):
    """Embedded instructors whose text may be out of date because a course is pending."""
    return quality.instructors_with_pending_courses(tables(spark, tables_dir))


# -- the workers' log --------------------------------------------------------------------
def validate_vector_log(spark, tables_dir):
    """Quarantine log rows that cannot be stored; pass the good rows on once each."""
    t = tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "vector-log"), source=t)
    good, bad = vector_log.split(t("comment_vector_log"))
    quarantined = store.write("comment_vector_log_quarantine", bad)
    store.write("comment_vector_log_good", good)
    return quarantined.select("comment_id", "batch_id", "attempt", "encoded_at", "reason")


def failed_encodings(spark, tables_dir):
    """Comments whose logged attempts all failed, to retry."""
    return vector_log.failed(tables(spark, tables_dir)("comment_vector_log"))


def vector_drift(spark, tables_dir):
    """How far each newly encoded comment vector moved from the stored one."""
    t = tables(spark, tables_dir)
    return vector_log.drift(t("comment_embeddings"), t("comment_vector_log"))


def upsert_embeddings(spark, tables_dir, run_at: dt.datetime | None = None):
    """Merge the newest good logged vector per comment into comment_embeddings."""
    t = tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "upsert"), source=t)
    return _merge_log(store, t("comment_vector_log"), run_at or run_time())


def _merge_log(store: TableStore, log: DataFrame, at: dt.datetime) -> DataFrame:
    new = vector_log.chosen(log).select(
        "comment_id", "embedding", F.lit(at).cast("timestamp").alias("created_at")
    )
    store.upsert("comment_embeddings", new, "comment_id")
    return store.read("comment_embeddings")


def mark_processed_from_log(spark, tables_dir, run_at: dt.datetime | None = None):
    """Store the log's vectors, then clear the flags of the comments they belong to."""
    t = tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "mark-processed"), source=t)
    log = t("comment_vector_log")
    _merge_log(store, log, run_at or run_time())
    done = vector_log.chosen(log).select(F.col("comment_id").alias("id"), F.lit(False).alias("embedding_needed"))
    store.patch("comments", done, "id", "embedding_needed")
    return store.read("comments").select("id", "embedding_needed")


def mark_all_job(spark, tables_dir):
    """Flag every row of the four entity tables; returns entity, id and the new flag."""
    store = store_for(spark, tables_dir, "mark-all")
    refresh.flag_everything(store)
    frames = [
        store.read(s.name).select(F.lit(s.name).alias("entity"), F.col("id"), F.col(s.flag).alias("embedding_needed"))
        for s in ENTITIES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- refresh -----------------------------------------------------------------------------
def _refresh_one(spark, tables_dir, entity: str, store_root=None, encoder=None, run_at=None, **options):
    store = store_for(spark, tables_dir, f"refresh-{entity}", store_root)
    only = [entity]
    at = run_at or run_time()
    result = refresh.refresh_selected(store, encoder or default_encoder(spark), at, only=only, **options)
    store.write("refresh_report", result.withColumn("run_time", F.lit(at).cast("timestamp")))
    failed = result.where(F.col("error").isNotNull()).collect()
    if failed:
        raise RuntimeError(failed[0]["error"])
    return store.read(presets.BY_NAME[entity].vector_table)


def refresh_comments(spark, tables_dir, **options):
    """Embed pending comments, upsert their vectors and clear their flags."""
    return _refresh_one(spark, tables_dir, "comments", **options)


def refresh_ratings(spark, tables_dir, **options):
    """Embed pending ratings, upsert their vectors and clear their flags."""
    return _refresh_one(spark, tables_dir, "ratings", **options)


def refresh_instructors(spark, tables_dir, **options):
    """Embed pending instructors with their course lists, upsert, clear flags."""
    return _refresh_one(spark, tables_dir, "instructors", **options)


def refresh_courses(spark, tables_dir, **options):
    """Embed pending course sections with their instructors, upsert, clear flags."""
    return _refresh_one(spark, tables_dir, "courses", **options)


def _report_runner(encoder):
    def run(store: TableStore):
        store.write("search_report", search.report(store.read, encoder))

    return run


def refresh_selected(spark, tables_dir, only=None, store_root=None, encoder=None, run_at=None, **options):
    """Refresh the chosen entities (all if none) and report found and stored rows."""
    store = store_for(spark, tables_dir, "refresh-selected", store_root)
    encoder = encoder or default_encoder(spark)
    return refresh.refresh_selected(
        store, encoder, run_at or run_time(), only=only, report=_report_runner(encoder), **options
    )


def rebuild_all(spark, tables_dir, only=None, store_root=None, encoder=None, run_at=None, **options):
    """Flag everything, then refresh the chosen entities; no vector is deleted."""
    store = store_for(spark, tables_dir, "rebuild", store_root)
    encoder = encoder or default_encoder(spark)
    return refresh.rebuild(
        store, encoder, run_at or run_time(), only=only, report=_report_runner(encoder), **options
    )


def resume_refresh(spark, tables_dir, store_root: str, run_at: dt.datetime, **options):
    """Finish the comment refresh that stopped in the store at ``store_root`` with this run time."""
    return refresh_comments(spark, tables_dir, store_root=store_root, run_at=run_at, **options)


def switch_encoder(spark, tables_dir, store_root=None, encoder=None, run_at=None, **options):
    """Encode all rows with another encoder and replace all stored vectors at once."""
    store = store_for(spark, tables_dir, "switch-encoder", store_root)
    return switch_store_encoder(store, encoder or TokenHashEncoder(512), run_at or run_time(), **options)


def cascade_reflag(spark, tables_dir, store_root=None):
    """Flag instructors and courses again whose text changed since the last refresh."""
    return sync.cascade_reflag(store_for(spark, tables_dir, "reflag", store_root))


def sync_vector_store(spark, tables_dir, store_root=None, encoder=None, run_at=None, **options):
    """Renew missing, unusable and outdated vectors and delete those of deleted rows."""
    store = store_for(spark, tables_dir, "sync", store_root)
    return sync.sync(store, encoder or default_encoder(spark), run_at or run_time(), **options)


def vector_table_compaction(spark, tables_dir, store_root=None):
    """Merge appended comment vectors into the stored ones, rewriting only the key ranges they touch."""
    store = store_for(spark, tables_dir, "compaction", store_root)
    ranges = RangeTable(store, "comment_embeddings", "comment_id")
    if not store.committed(ranges.layers):
        ranges.create(store.read("comment_embeddings"))
    layer = ranges.merge(store.read("comment_vector_changes"), order="change_id")
    return ranges.read().select(
        "comment_id", "embedding", "created_at", "range_start", (F.col("layer") == F.lit(layer or "")).alias("rewritten")
    )


# -- search ------------------------------------------------------------------------------
def pick_probe(spark, tables_dir):
    """The comment the search check starts from."""
    return search.probe(tables(spark, tables_dir))


def similar_comments(spark, tables_dir):
    """The three comments most like the probe comment."""
    return search.similar_comments(tables(spark, tables_dir))


def similar_comments_same_course(spark, tables_dir):
    """The three comments about the probe's course that are most like it."""
    return search.similar_comments_same_course(tables(spark, tables_dir))


def search_instructors(spark, tables_dir, text: str = search.DEFAULT_INSTRUCTOR_QUERY, k: int = 3):
    """Instructors whose vectors best match a free-text query."""
    query = search.text_query(spark, text, default_encoder(spark))
    return search.search_instructors(tables(spark, tables_dir), query, k)


def search_courses(spark, tables_dir, text: str = search.DEFAULT_COURSE_QUERY, k: int = 3):
    """Course sections whose vectors best match a free-text query."""
    query = search.text_query(spark, text, default_encoder(spark))
    return search.search_courses(tables(spark, tables_dir), query, k)


#: Example complaint used when no query is given.
DEFAULT_COMMENT_QUERY = "The lectures were too fast and hard to follow"


def search_comments_text(spark, tables_dir, text: str = DEFAULT_COMMENT_QUERY, k: int = 3):
    """Comments whose vectors best match a free-text query."""
    query = search.text_query(spark, text, default_encoder(spark))
    return search.search_comments(tables(spark, tables_dir), query, k)


def search_all_entities(spark, tables_dir, text: str = search.DEFAULT_COURSE_QUERY, k: int = 10):
    """The best matches of any entity for one free-text query."""
    query = search.text_query(spark, text, default_encoder(spark))
    return search.search_all_entities(tables(spark, tables_dir), query, k)


def search_instructors_by_comments(spark, tables_dir, text: str = DEFAULT_COMMENT_QUERY, k: int = 3):
    """Instructors whose students wrote the comments most like a free-text query."""
    query = search.text_query(spark, text, default_encoder(spark))
    return search.instructors_by_comments(tables(spark, tables_dir), query, k)


def batch_text_search(spark, tables_dir):
    """Answer every stored search request: the top k items of its entity."""
    t = tables(spark, tables_dir)
    return search.batch_search(t, t("search_requests"), default_encoder(spark))


def hybrid_text_search(spark, tables_dir, encoder=None):
    """Answer every stored search request by words and by meaning together."""
    t = tables(spark, tables_dir)
    return hybrid.hybrid_search(t, t("search_requests"), encoder or default_encoder(spark))


def answer_context(spark, tables_dir, encoder=None):
    """Stored texts that fit each search request without repeating each other, for a written answer."""
    t = tables(spark, tables_dir)
    return search.answer_context(t, t("search_requests"), encoder or default_encoder(spark))


def search_report(spark, tables_dir):
    """Counts of the four vector tables and three sample searches, formatted for reading."""
    return search.report(tables(spark, tables_dir), default_encoder(spark))


# -- analyses ----------------------------------------------------------------------------
def vector_index_export(spark, tables_dir):
    """Write every usable stored vector with its unit form, as one table for an index."""
    t = tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "vector-index"), source=t)
    return store.write("vector_index", analytics.vector_index(t))


def related_courses(spark, tables_dir):
    """For every embedded course, the three most similar other courses."""
    return analytics.related_courses(tables(spark, tables_dir))


def course_comment_centroids(spark, tables_dir):
    """Per course, the mean vector of its comments."""
    return analytics.course_comment_centroids(tables(spark, tables_dir))


def course_comment_alignment(spark, tables_dir):
    """How closely each course's vector matches the mean of its comments' vectors."""
    return analytics.course_comment_alignment(tables(spark, tables_dir))


def cluster_comments(spark, tables_dir):
    """Comments grouped into 24 topics by spherical k-means."""
    return analytics.cluster_comments(tables(spark, tables_dir))


def near_duplicate_groups(spark, tables_dir):
    """Groups of comments whose vectors are chains of near copies."""
    return analytics.near_duplicate_groups(tables(spark, tables_dir))


def impute_comment_category(spark, tables_dir):
    """Missing comment categories filled by a vote of the five most similar comments."""
    return analytics.impute_comment_category(tables(spark, tables_dir))


def explain_ratings(spark, tables_dir):
    """Each embedded course score with the three most similar comments about the same course."""
    return analytics.explain_ratings(tables(spark, tables_dir))


def recurring_feedback(spark, tables_dir):
    """Remarks about a course that students make again in later years."""
    return feedback.recurring_feedback(tables(spark, tables_dir))


def predict_course_scores(spark, tables_dir):
    """Each course's mean score beside the one that its students' comments lead to expect."""
    return feedback.predict_course_scores(tables(spark, tables_dir))


def approx_distinct_texts(spark, tables_dir):
    """Estimated distinct comment texts per course."""
    return analytics.approx_distinct_texts(tables(spark, tables_dir))


def similarity_quantiles(spark, tables_dir):
    """Approximate quantiles of the probe comment's similarity to all others."""
    return analytics.similarity_quantiles(tables(spark, tables_dir))


def approx_nearest_stored(spark, tables_dir):
    """A close stored vector for every newly logged comment vector, from its nearest lists."""
    return analytics.approx_nearest_stored(tables(spark, tables_dir))


def approx_batch_search(spark, tables_dir):
    """Every stored search request answered from the nearest lists of vectors."""
    t = tables(spark, tables_dir)
    return analytics.approx_batch_search(t, t("search_requests"), default_encoder(spark))


def lasting_vector_index(spark, tables_dir, store_root=None, k: int = 10):
    """Keep one stored index over comment vectors current; find the comments nearest to each logged vector."""
    store = store_for(spark, tables_dir, "index", store_root)
    index = LastingIndex(store, "comment_index", "comment_id")
    comments = store.read("comments").select(F.col("id").alias("comment_id"))
    indexed = lambda rows: rows.where(usable("embedding")).join(comments, "comment_id", "left_semi").select("comment_id", "embedding")
    if not index.built():
        index.build(indexed(store.read("comment_embeddings")))
    changes = latest_per_key(store.read("comment_vector_changes"), "comment_id", ["change_id"], ["embedding"])
    good = indexed(changes)
    index.remove(changes.select("comment_id").join(good.select("comment_id"), "comment_id", "left_anti"))
    index.put(good)
    queries = vector_log.chosen(store.read("comment_vector_log")).where(usable("embedding"))
    return index.search(queries, "comment_id", k, exclude_same_key=True)


# -- streams -----------------------------------------------------------------------------
#: Size of the files that one micro-batch stores together.  Keys arrive in any order, so each batch may
#: touch every key range of a table; a batch for each small file would rewrite the table as often.
STREAMED = 1_000_000_000


def stream_refresh_comments(spark, tables_dir, store_root=None, encoder=None, **options):
    """Embed comments as they arrive on a stream; returns the final comment_embeddings."""
    from lumenvec.streaming.refresh_stream import read_stream, refresh_stream

    store = store_for(spark, tables_dir, "stream-refresh", store_root)
    stream = read_stream(spark, table_path(tables_dir, "comments"), "comments", bytes_per_trigger=STREAMED)
    return refresh_stream(stream, store, encoder or default_encoder(spark), f"{store.root}/_checkpoint", **options)


def stream_text_search(spark, tables_dir, store_root=None, encoder=None):
    """Answer search requests as they arrive on a stream, each exactly once."""
    from lumenvec.streaming.refresh_stream import read_stream, search_stream

    root = store_root or new_run_dir(spark, "stream-search")
    stream = read_stream(spark, table_path(tables_dir, "search_requests"), "search_requests")
    return search_stream(
        stream, tables(spark, tables_dir), encoder or default_encoder(spark), f"{root}/answers", f"{root}/_checkpoint"
    )


def stream_vector_log_merge(spark, tables_dir, store_root=None):
    """Merge the encoder workers' log into comment_embeddings as it arrives."""
    from lumenvec.streaming.refresh_stream import log_merge_stream, read_stream

    store = store_for(spark, tables_dir, "stream-merge", store_root)
    stream = read_stream(spark, table_path(tables_dir, "comment_vector_log"), "comment_vector_log", bytes_per_trigger=STREAMED)
    return log_merge_stream(stream, store, f"{store.root}/_checkpoint", f"{store.root}/quarantine")
