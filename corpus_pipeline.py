"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base) and returns a DataFrame, which is written
and reread as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchrank.llm import langid, mixing, packing, passages, simhash
from watchrank.llm.common import read_table, written
from watchrank.llm.tokens import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents whose language can't be told."""
    return langid.in_known_language(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def no_shared_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves each long passage only where it stood first."""
    return passages.without_shared_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeats and drops documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", no_near_duplicates),
    ("substring dedup", no_shared_passages),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of the tables under `base`."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), name.lower().replace(" ", "-"))
    return docs
