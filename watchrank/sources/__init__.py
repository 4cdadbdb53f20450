"""Reading the source tables (Parquet folders or JDBC), validating them, and
slicing the logs by Sunday-based week numbers."""
