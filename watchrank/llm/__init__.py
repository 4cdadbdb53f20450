"""Operators that turn a corpus of documents into training data: language
identification, quality rules, toxicity, near-duplicates, repeated passages,
source mixing, packing, token files, sharding and vector search."""
