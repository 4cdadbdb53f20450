"""Incremental maintenance of per-pair and per-program statistics as log
rows arrive: Structured Streaming queries with checkpointed state, and a
batch upsert of the ratings table keyed by pair."""
