"""Long comments as overlapping passages with a vector each.

A sentence model reads only the start of a long text.  Cut into passages, every part of a comment
can be found; a search still returns each comment once, by its most similar passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.text import render
from lumenvec.operators.search import score_all
from lumenvec.plans.encode_once import embed_once
from lumenvec.plans.presets import COMMENT_TEMPLATE
from lumenvec.sources.store import TableStore

#: Tokens of a passage, and from the start of one passage to the start of the next.
LENGTH, STEP = 100, 80


def passages(text: str, length: int = LENGTH, step: int = STEP) -> Column:
    """The passages of a text column, in order.

    Tokens are the longest runs of letters and digits.  A passage holds ``length`` tokens and all
    that stands between them and up to the next token; the first one that reaches the last token
    ends the text.  A text of no more tokens, or NULL, is one passage, unchanged.
    """
    if not 0 < step <= length:
        raise ValueError("step must be positive and no longer than a passage")
    tokens = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+[^\p{L}\p{N}]*)"), F.lit(1))
    before = F.regexp_extract(text, r"^[^\p{L}\p{N}]*", 0)
    last = F.ceil((F.size(tokens) - length) / F.lit(step)).cast("int")
    cut = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.concat(F.when(i == 0, before).otherwise(""), F.array_join(F.slice(tokens, i * step + 1, length), "")),
    )
    return F.when(F.size(tokens) > length, cut).otherwise(F.array(text))


def embed_passages(store: TableStore, encoder, run: str, length: int = LENGTH, step: int = STEP, **options) -> DataFrame:
    """Store all comments' passages as ``comment_passages``, and return them.

    ``comment_id, passage_no`` (from 1), ``passage`` and ``embedding``: the vector of the comment's
    sentence with the passage in place of its text.  Equal sentences are encoded once.  ``run`` names
    this state of the comments; a passage that could not be encoded has a NULL vector.
    """
    comments = store.read("comments")
    parts = comments.select("id", "question_text", "category", F.posexplode(passages("comment_text", length, step)).alias("no", "comment_text"))
    row = F.struct(F.col("id").alias("comment_id"), (F.col("no") + 1).alias("passage_no"), F.col("comment_text").alias("passage"))
    texts = parts.select(row.alias("id"), render(COMMENT_TEMPLATE).alias("text"))
    made = embed_once(store, texts, encoder, f"passages-{run}", **options)
    return store.write("comment_passages", made.select("id.*", "embedding"))


def search_passages(stored: DataFrame, query: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` comments with the passages most similar to a query (one row with ``embedding``).

    ``rank, comment_id, passage_no, passage, similarity``; ties go to the lower comment, then to the
    earlier passage.  Passages without a direction are never found.
    """
    scored = score_all(stored, query, key="comment_id", keep=["passage_no"]).where(F.col("similarity").isNotNull())
    best = scored.groupBy("comment_id").agg(F.max(F.struct("similarity", (-F.col("passage_no")).alias("no"))).alias("best"))
    top = best.select("comment_id", (-F.col("best.no")).alias("passage_no"), "best.similarity").orderBy(F.desc("similarity"), "comment_id").limit(k)
    ranked = top.groupBy().agg(F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("far"), "comment_id", "passage_no"))).alias("top"))
    hits = ranked.select(F.posexplode("top").alias("no", "hit")).select(
        (F.col("no") + 1).alias("rank"), "hit.comment_id", "hit.passage_no", (-F.col("hit.far")).alias("similarity")
    )
    texts = stored.select("comment_id", "passage_no", "passage")
    return texts.join(F.broadcast(hits), ["comment_id", "passage_no"]).select("rank", "comment_id", "passage_no", "passage", "similarity")
