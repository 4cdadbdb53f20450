"""DataFrame-to-DataFrame operators: features, catalog enrichment, user
eligibility, matrix bookkeeping, the holdout split, candidate generation,
top-N ranking and the ranking metrics."""
