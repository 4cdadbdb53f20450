"""Expanding-window backtest: evaluate one cutoff week after another and
record each week's six metrics in the metric history.

The history is the resume point: weeks already recorded in full for the
run are skipped, a week is written only after its evaluation finished,
and writing replaces that (run, week) partition, so rerunning changes
nothing. Both logs are read once, into a table of each pair's best
share per week, partitioned by week; every cutoff's ratings come from its
partitions. The week loop runs on the driver, but each week is an ordinary
distributed job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchrank.config import scratch_dir
from watchrank.operators import features
from watchrank.plans.context import RunContext
from watchrank.sources import sinks
from watchrank.sources.tables import TableSource

SHARES = "subsr_id long, program_id long, watch_tms_max double, week int"


def weekly_replay(
    spark: SparkSession,
    base: str,
    history_path: str,
    first_week: int = 40,
    last_week: int = 44,
    run_id: str = "daily",
    evaluate: Callable[[RunContext], DataFrame] | None = None,
    series_path: str | None = None,
    start_label: str = "2024.09.01",
    tables: TableSource | None = None,
) -> DataFrame:
    """Evaluate weeks ``first_week..last_week`` not yet recorded for ``run_id``.

    ``evaluate`` turns a run context into a one-row metric summary; the
    default ranks with the stand-in model. Returns the run's history rows
    for the week range.
    """
    from watchrank.plans.jobs import fixture_summary

    evaluate = evaluate or fixture_summary
    done = sinks.complete_weeks(sinks.read_history(spark, history_path)).where(F.col("run_id") == run_id)
    last_done = done.agg(F.max("week")).first()[0]
    start = first_week if last_done is None else max(first_week, last_done + 1)
    tables = tables or TableSource(spark, base)
    if start <= last_week:
        folder = scratch_dir(spark, "weekly-shares")
        features.weekly_shares(tables.watch_log(), tables.click_log(), start, last_week).repartition("week", "subsr_id").write.partitionBy(
            "week").parquet(folder)
        shares = spark.read.schema(SHARES).parquet(folder)
    for week in range(start, last_week + 1):
        ctx = RunContext(spark, base, week, tables=tables, shares=shares).materialize()
        if ctx.holdout().n_eligible == 0:
            continue
        summary = evaluate(ctx).cache()
        summary.count()
        sinks.record_history(sinks.history_rows(summary, run_id, week), history_path)
        summary.unpersist()
    history = sinks.read_history(spark, history_path).where(F.col("run_id") == run_id)
    if series_path is not None:
        sinks.write_series(sinks.series_documents(history, start_label), series_path)
    return history.where(F.col("week").between(first_week, last_week))
