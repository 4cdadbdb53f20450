"""Runnable jobs. Each function takes a SparkSession and the folder that
holds the source tables, and returns the job's result DataFrame; jobs
that publish also write their tables under the session's output folder."""
