"""Per-pair statistics kept current by streaming aggregations.

There is deliberately no watermark: rows may arrive weeks after their
``log_dt`` and must still count, so the aggregation state lives as long as
the pair does. It is kept in RocksDB, on disk, and saved with the source offsets
in the query's checkpoint. Each micro-batch gives the new values of the
pairs it changed, which replace the old ones in a table with one row for each
pair. A batch that is repeated after a failure writes the same values again, so
a restarted stream neither loses nor double-counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.functions.measures import watch_ratio
from watchrank.sources.validate import is_valid, keyed
from watchrank.streaming.sources import state_on_disk
from watchrank.streaming.upsert import PAIR, merge_parts, read_current


def watch_stats_stream(watch_rows: DataFrame) -> DataFrame:
    """Streaming aggregate: best watched share and viewings with a share, per pair."""
    ratio = watch_ratio()
    return keyed(watch_rows.where(is_valid())).groupBy(*PAIR).agg(
        F.max(ratio).alias("watch_tms_max"), F.count(ratio).alias("watch_cnt")
    )


def click_stats_stream(click_rows: DataFrame) -> DataFrame:
    """Streaming aggregate: named clicks and latest click time, per pair."""
    valid = keyed(click_rows.where(is_valid())).where(F.col("log_dt").isNotNull())
    return valid.groupBy(*PAIR).agg(
        F.count("program_name").alias("click_cnt"), F.max("log_dt").alias("last_click_dt")
    )


def replaced(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """``current`` with the rows of ``batch`` in place of those of the same pairs."""
    if current is None:
        return batch
    return current.select(batch.columns).join(batch, PAIR, "left_anti").unionByName(batch)


def _merge_into(table_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # it is read twice, and reading it runs the batch
        try:
            merge_parts(batch, replaced, table_path, batch_id)
        finally:
            batch.unpersist()

    return merge


def run_keyed_state(stats: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the aggregation ``stats``, which keeps the table at ``table_path`` current.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(_merge_into(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(stats.sparkSession):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_state(stats: DataFrame, table_path: str) -> DataFrame:
    """The current content of the table that ``stats`` is merged into, one row for each pair."""
    spark = stats.sparkSession
    table = read_current(spark, table_path)
    return spark.createDataFrame([], stats.schema) if table is None else table.select(stats.columns)


_VALID = "SELECT * FROM {t} WHERE e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL"
_RATIO = "CASE WHEN disp_rtm_sec <> 0 THEN use_tms::DOUBLE / disp_rtm_sec END"

# Once every row has been processed the streamed tables equal these batch results.
STREAMING_PAIR_WATCH_STATS_SQL = (
    "SELECT subsr_id, program_id, max(" + _RATIO + ") AS watch_tms_max, count(" + _RATIO + ") AS watch_cnt "
    "FROM (" + _VALID.format(t="watch_log") + ") GROUP BY subsr_id, program_id"
)
STREAMING_PAIR_CLICK_STATS_SQL = (
    "SELECT subsr_id, program_id, count(program_name) AS click_cnt, max(log_dt) AS last_click_dt "
    "FROM (" + _VALID.format(t="click_log") + ") WHERE log_dt IS NOT NULL GROUP BY subsr_id, program_id"
)
