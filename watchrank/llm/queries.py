"""The operators as jobs over a folder of tables: functions of (spark, base)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchrank.llm import langid, minhash, mixing, packing, passages, quality, search, sharding, simhash, token_store, toxicity, whitening
from watchrank.llm.common import read_table
from watchrank.llm.tokens import tokenizer_path


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 4096."""
    return packing.pack_documents(read_table(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"))


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read_table(spark, base, "documents"))


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's shard of 40 and its slot there."""
    return sharding.shard_documents(read_table(spark, base, "documents"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's expected grade of toxicity."""
    return toxicity.toxicity_report(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, base, "documents"))


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as token files and read back."""
    return token_store.stored_documents(read_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every 20th vector."""
    return search.nearest_vectors(read_table(spark, base, "embeddings"))


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    return quality.judge(read_table(spark, base, "documents"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_report(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's predicted language."""
    return langid.language_report(read_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of texts that share most of their word pairs."""
    return minhash.near_duplicates(read_table(spark, base, "documents"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's values on the 16 leading components."""
    return whitening.whitened_embeddings(read_table(spark, base, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
