"""Run NumPy code over whole texts in Arrow batches, in portions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenvec.llm.textscan import portions
from lumenvec.session import new_run_dir, ship_library


def map_texts(
    frame: DataFrame,
    keep: Sequence[Column],
    text: Column,
    measure: Callable[[list[str | None]], dict[str, object]],
    schema: str,
) -> DataFrame:
    """The columns ``keep`` of every row, plus what ``measure`` returns for its text.

    ``measure`` gets a list of texts of about a million characters in all (or one longer text)
    and returns one array per new column.  ``schema`` declares the new columns.  Rows keep
    their partition; no shuffle takes place.
    """
    ship_library(frame.sparkSession)
    source = frame.select(*keep, text.cast("string").alias("__text"))
    kept = source.drop("__text").schema
    names = kept.names
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for part in portions(texts):
                rows = batch.slice(part.start, part.stop - part.start)
                made = measure(texts[part])
                arrays = [rows.column(i) for i in range(len(names))]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, *made])

    return source.mapInArrow(run, f"{declared}, {schema}" if declared else schema)


def stored(frame: DataFrame, **options: object) -> DataFrame:
    """The frame written to a new table in the shared folder, and read from there.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    ``options`` go to the Parquet writer.
    """
    path = new_run_dir(frame.sparkSession, "step")
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def list_array(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    rows, width = values.shape
    offsets = np.arange(0, (rows + 1) * width, width, dtype=np.int32) if width else np.zeros(rows + 1, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def keep_where(docs: DataFrame, text: str, measure: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text ``measure`` answers with true."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    judged = map_texts(docs, [row], F.col(text), lambda texts: {"stays": np.asarray(measure(texts), bool)}, "stays boolean")
    return judged.where("stays").select("row.*")


def sampled(columns: Sequence[str], share: float, seed: int) -> Column:
    """True for about ``share`` of all rows, and always for the same ones."""
    return F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(1_000_000)) < F.lit(int(round(share * 1_000_000)))
