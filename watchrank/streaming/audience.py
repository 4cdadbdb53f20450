"""Program audiences kept current from both log streams.

The two streams are unioned into (program, subscriber) pairs and
deduplicated with streaming state; each pair is emitted once, the first
time it is seen, into an append-only file sink whose commit log makes the
output exactly-once across restarts. The audience is the count of pairs
per program in that sink, an aggregate that combines map-side, so one
very popular program does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchrank.sources.validate import is_valid, keyed
from watchrank.streaming.sources import state_on_disk


def audience_pairs_stream(watch_rows: DataFrame, click_rows: DataFrame) -> DataFrame:
    w = keyed(watch_rows.where(is_valid())).select("program_id", "subsr_id")
    c = keyed(click_rows.where(is_valid())).select("program_id", "subsr_id")
    return w.unionByName(c).dropDuplicates(["program_id", "subsr_id"])


def run_audience_pairs(pairs: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True):
    writer = (
        pairs.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(pairs.sparkSession):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_audience(spark: SparkSession, sink_path: str) -> DataFrame:
    pairs = spark.read.parquet(sink_path)
    return pairs.groupBy("program_id").agg(F.count(F.lit(1)).alias("audience"))


_VALID = "SELECT program_id, subsr_id FROM {t} WHERE e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL"

# Once every row has been processed the streamed audiences equal this batch result.
STREAMING_ITEM_AUDIENCE_SQL = (
    "SELECT program_id, count(*) AS audience FROM (" + _VALID.format(t="watch_log") + " UNION "
    + _VALID.format(t="click_log") + ") GROUP BY program_id"
)
