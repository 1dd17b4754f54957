"""Batch backfills from rotated log files, under the live jobs' line rules.

A backfill reads collected log lines (from a table of lines, or a folder of
text files through :func:`searchboard.sources.logs.read_log_folder`), writes
the totals as a table and the lines the job rejects as a quarantine table,
and returns the totals read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchboard.operators import hours, quality, topics
from searchboard.plans import jobs
from searchboard.sinks import tables as sinks
from searchboard.sources.logs import file_hour
from searchboard.streaming import running

LINE_KEYS = ("file_name", "line_no")


def _keys(lines: DataFrame) -> tuple[str, ...]:
    return tuple(k for k in LINE_KEYS if k in lines.columns)


def backfill_topics(lines: DataFrame, totals_path: str, quarantine_path: str) -> DataFrame:
    """Topic totals of the lines into ``totals_path``; rejected lines into ``quarantine_path``."""
    spark = lines.sparkSession
    quality.quarantine_for(lines, "topics", once_per=None, keys=_keys(lines)).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    topics.topic_counts(lines, once_per=None).write.mode("overwrite").parquet(totals_path)
    return spark.read.parquet(totals_path)


def backfill_hours(lines: DataFrame, totals_path: str, quarantine_path: str) -> DataFrame:
    """Second-generation hour totals into ``totals_path``; rejected lines into ``quarantine_path``."""
    spark = lines.sparkSession
    quality.quarantine_for(lines, "hours_v2", once_per=None, keys=_keys(lines)).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    hours.hour_counts_v2(lines, once_per=None).write.mode("overwrite").parquet(totals_path)
    return spark.read.parquet(totals_path)


def start_after_backfill(
    lines: DataFrame, records: DataFrame, cut: str, totals: str, quarantine: str, checkpoint: str, trigger: dict = jobs.DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Start or resume running topic totals that cover the log files before ``cut`` and the live ``records`` from it on.

    The files' totals are written once and read by the stream as its first
    rows, so its state starts from them and the checkpoint keeps them from
    counting twice. ``cut`` is a UTC hour. Changed totals go to ``totals`` by batch.
    """
    spark = lines.sparkSession
    at = F.timestamp_seconds(F.unix_timestamp(F.lit(f"{cut} +0000"), "yyyy-MM-dd HH:mm:ss Z"))
    start, schema = f"{checkpoint}/backfill", "topic string, times bigint"
    earlier = lines.where(file_hour("file_name") < at)
    if not sinks.table_exists(spark, start):
        quality.quarantine_for(earlier, "topics", once_per=None, keys=_keys(lines)).write.mode("overwrite").parquet(f"{quarantine}/files")
        topics.topic_counts(earlier, once_per=None).write.mode("overwrite").parquet(start)
    later = records.where(F.col("msg_ts") >= at)
    live = running.topics_once(later).select("topic", F.lit(1).cast("bigint").alias("times"))
    both = live.unionByName(spark.readStream.schema(schema).parquet(start)).groupBy("topic").agg(F.sum("times").alias("times"))
    query = both.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/totals")
    keep = jobs.each_batch(lambda changed, batch_id: sinks.append_changes(changed, totals, batch_id))
    return [query.foreachBatch(keep).trigger(**trigger).start(), jobs.quarantine_query(later, "topics", f"{quarantine}/records", checkpoint, trigger)]
