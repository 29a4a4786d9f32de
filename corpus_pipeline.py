"""Turn raw documents into training tokens, stage by stage.

``STAGES`` names the stages in order. Each takes (spark, documents, folder of
tables) and returns the documents that stay, in the columns they came with; the
last returns token ids instead. ``run`` applies them all, storing each stage's
result before the next one reads it.

Null and empty texts have no language and go at the first stage; of repeated rows
one stays; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailpulse.llm import bpe, exact_dedup, language_id, mixing, simhash
from retailpulse.llm.queries import MIX_SHARE, MOST_REPEATS, SOURCE_WEIGHTS
from retailpulse.plans.storage import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: no text, or no letter in it."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with identical texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, total_share=MIX_SHARE, max_repeats=MOST_REPEATS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as often as the mix takes it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, bpe.read_vocabulary(path))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the training corpus made from the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    *filters, (_, last) = STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
    return last(spark, docs, folder)
