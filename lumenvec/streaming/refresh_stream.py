"""Streaming jobs: refresh, search and log merging over file streams.

Each job reads a folder of Parquet files as a stream (new files are new rows) and handles
every micro-batch in ``foreachBatch``.  Writes are idempotent per micro-batch: a batch that
is replayed after a restart from the checkpoint overwrites its own output folder or finds
its work already committed in the :class:`TableStore`, so no row is answered or encoded
twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec import schemas
from lumenvec.operators import vector_log
from lumenvec.operators.upsert import latest_per_key
from lumenvec.plans import presets, refresh, search
from lumenvec.sources.store import TableStore


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` with the declared schema of ``name``.

    ``path`` is a folder in which files arrive, or a single file.  A micro-batch takes
    ``files_per_trigger`` files or, if given, files of ``bytes_per_trigger`` in all.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(schemas.TABLES[name]).option(*limit)
    # A file stream takes a single file only by a pattern; this one matches the path alone.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def refresh_stream(
    stream: DataFrame, store: TableStore, encoder, checkpoint: str, **options
) -> DataFrame:
    """Embed pending comments as they arrive; returns the final comment_embeddings.

    Each micro-batch is one refresh run over the batch's pending rows, named after the
    batch id, so a replayed batch reuses the vectors it already stored.
    """
    spec = presets.COMMENTS

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.refresh_entity(
            store, spec, encoder, _now(), rows=batch, run_name=f"stream-{batch_id:08d}", **options
        )

    _run(stream, handle, checkpoint)
    store.refresh()
    return store.read(spec.vector_table)


def search_stream(stream: DataFrame, table, encoder, output: str, checkpoint: str) -> DataFrame:
    """Answer search requests as they arrive, against the vectors as they are at the start."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers = search.batch_search(table, batch, encoder)
        answers.write.mode("overwrite").parquet(f"{output}/batch={batch_id:08d}")

    _run(stream, handle, checkpoint)
    try:
        return spark.read.parquet(output).drop("batch")
    except Exception as err:  # nothing arrived
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "request_id bigint, rank int, entity string, item_id bigint, similarity double")


STATE = "comment_vector_log_state"


def log_merge_stream(stream: DataFrame, store: TableStore, checkpoint: str, quarantine: str) -> DataFrame:
    """Merge good logged vectors into comment_embeddings as the log arrives.

    Bad rows go to ``quarantine``.  A state table keeps the ordering key (``encoded_at``,
    ``attempt``, ``batch_id``) of the row merged for each comment, so a late row older than
    the merged one never replaces it.
    """
    spark = stream.sparkSession
    if not store.committed(STATE):
        store.write(STATE, spark.createDataFrame([], "comment_id bigint, encoded_at timestamp, attempt int, batch_id bigint"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = vector_log.split(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:08d}")
        newest = latest_per_key(good, "comment_id", vector_log.ORDER, ["embedding"])
        state = store.read(STATE)
        order = F.struct("encoded_at", "attempt", "batch_id")
        old = state.select("comment_id", F.struct("encoded_at", "attempt", "batch_id").alias("__old"))
        winners = newest.join(old, "comment_id", "left").where(
            F.col("__old").isNull() | (order > F.col("__old"))
        ).drop("__old")
        winners = store.write(f"_merge/batch-{batch_id:08d}", winners)
        at = _now()
        new = winners.select("comment_id", "embedding", F.lit(at).cast("timestamp").alias("created_at"))
        store.upsert("comment_embeddings", new, "comment_id")
        store.upsert(STATE, winners.select(*state.columns), "comment_id")

    _run(stream, handle, checkpoint)
    store.refresh()
    return store.read("comment_embeddings")
