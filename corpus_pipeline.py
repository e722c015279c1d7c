"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before it kept, and is written to the shared folder
before the next one starts, so a lost executor never repeats earlier stages.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lumenvec.llm import darts, language_mix, pieces, source_mix, weak_labels
from lumenvec.llm.arrow import stored
from lumenvec.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the weakly supervised classifier accepts."""
    return weak_labels.keep_good(docs)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which a learned language is found."""
    return language_mix.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return darts.keep_one_per_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources meet their target weights."""
    return source_mix.apply_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), with_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("language identification", drop_unknown_language),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
