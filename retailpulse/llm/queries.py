"""Corpus-preparation jobs by name, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm import (
    bpe,
    exact_dedup,
    fill_in_middle,
    html_text,
    language_id,
    lm_scoring,
    mixing,
    simhash,
    spelling,
    substring_dedup,
    token_counts,
    topk_search,
    url_filter,
)

#: Weights of the sources, in turn, and the words to take in all as a share of the corpus.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_REPEATS = 2

VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10

URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _fold(id_: Column, folds: int) -> Column:
    """Which of ``folds`` equal parts of the corpus a document belongs to."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % folds, F.lit(0))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, by source weights."""
    plan = mixing.plan_mix(_read(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return plan.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by host rules and a weighted vocabulary."""
    judged = url_filter.judge_urls(_read(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "weight")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of each document."""
    ranks = token_counts.read_pieces(_tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_counts.count_tokens(_read(spark, folder, "documents"), ranks)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and its group of near duplicates."""
    groups = simhash.near_duplicates(_read(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of what is left without them."""
    left = substring_dedup.remove_repeats(_read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled ones outside the held-out quarter."""
    docs = _read(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    languages = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_documents(docs.select("doc_id", "text"), languages)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product of components scaled to whole numbers."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = vectors.where(F.forall("x", finite)).select(
        "vec_id", F.transform("x", lambda x: F.floor(x * VECTOR_SCALE)).alias("vector")
    )
    return topk_search.top_k(whole.where(F.col("vec_id") % QUERY_EVERY == 0), whole, NEIGHBOURS)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a word model of those outside the held-out seventh."""
    held_out = _fold(F.col("doc_id"), 7) == 2
    scores = lm_scoring.score_texts(_read(spark, folder, "documents"), ~held_out)
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's BPE token ids and of the text they decode to."""
    vocabulary = bpe.read_vocabulary(_tokenizer_file("byte_bpe_50k.json"))
    tokens = bpe.encode_documents(_read(spark, folder, "documents"), vocabulary)
    return bpe.decode_documents(tokens, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with identical texts."""
    return exact_dedup.label_copies(_read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def middles_moved_last(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the result and of the text restored."""
    moved = fill_in_middle.rearrange(_read(spark, folder, "documents"))
    return moved.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("text", "form"), 256).alias("restored_sha256"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Long words of all documents, each with the more frequent word that it most likely misspells."""
    return spelling.group_variants(spelling.count_words(_read(spark, folder, "documents")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each web page as plain text."""
    texts = html_text.extract_text(_read(spark, folder, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
