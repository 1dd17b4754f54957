"""Streaming transforms: running totals, first-seen topics and event-time windows.

The operators of :mod:`searchboard.operators` work on streaming DataFrames
unchanged; this module adds what only a stream needs: de-duplicating
redelivered records, and the stateful forms of the aggregates.

Running totals never reset or expire, so their state grows with the number
of distinct keys (topics or hour keys), never with the number of records.
Use the RocksDB state store for large topic state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchboard.functions import lines as L
from searchboard.operators import hours, topics
from searchboard.sources.feeds import decode_value


def once_per_record(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies of a record (same ``rec_id``) from a stream.

    Every id is remembered, so a record counts however late it comes, and the
    state grows by one id per record. A ``horizon`` bounds the state: ids are
    forgotten once the watermark on ``msg_ts`` has passed them by that much,
    and later records are dropped. Use it only where that loss is wanted.
    """
    if horizon is None:
        return records.dropDuplicates(["rec_id"])
    return records.withWatermark("msg_ts", horizon).dropDuplicatesWithinWatermark(["rec_id"])


def stream_lines(records: DataFrame, horizon: str | None = None, *keep: str) -> DataFrame:
    """Distinct records of a stream as (rec_id, line, kept columns...)."""
    distinct = once_per_record(records, horizon)
    return distinct.select("rec_id", decode_value("value").alias("line"), *keep)


def keyed_lines(records: DataFrame, **keys: Column) -> DataFrame:
    """(rec_id, keys...) of each record, from expressions over ``line``.

    De-duplicating these rows sends no line through the shuffle, and a filter on the keys keeps rejected records out of the state.
    """
    lines = records.select("rec_id", decode_value("value").alias("line"))
    return lines.select("rec_id", *(key.alias(name) for name, key in keys.items()))


def topics_once(records: DataFrame) -> DataFrame:
    """(rec_id, topic) of each record that has a topic, once."""
    return once_per_record(keyed_lines(records, topic=L.topic_key("line")).where("topic IS NOT NULL"))


def running_topic_totals(lines: DataFrame, with_first_seen: bool = False) -> DataFrame:
    """Views per topic since the stream started, from distinct lines or, ``with_first_seen``, from :func:`topics_once`.

    ``with_first_seen`` adds ``first_seen_at``, the time of the micro-batch
    that first saw the topic, and ``batch_at``, the time of the current
    micro-batch (both the batch timestamp Spark fixes per micro-batch and
    keeps on replay). A topic new to the stream has the two equal.
    """
    if not with_first_seen:
        return topics.topic_counts(lines, once_per=None)
    keyed = lines.select("topic", F.current_timestamp().alias("_seen_at"))
    return (
        keyed.groupBy("topic")
        .agg(F.count("topic").alias("times"), F.min("_seen_at").alias("first_seen_at"))
        .where(F.col("times") > 0)
        .withColumn("batch_at", F.current_timestamp())
    )


def new_to_stream(changed: DataFrame) -> DataFrame:
    """Rows of a batch of running topic totals whose topic the stream had not seen before."""
    return changed.where(F.col("first_seen_at") == F.col("batch_at"))


def running_hour_totals_v1(lines: DataFrame) -> DataFrame:
    return hours.hour_counts_v1(lines, once_per=None)


def running_hour_totals_v2(lines: DataFrame) -> DataFrame:
    return hours.hour_counts_v2(lines, once_per=None)


def first_seen_topics(lines: DataFrame) -> DataFrame:
    """Each topic once, in the batch where the stream first sees it."""
    topic = L.topic_key("line").alias("topic")
    return lines.select(topic).where(F.col("topic").isNotNull()).dropDuplicates(["topic"])


def distinct_topic_total(lines: DataFrame) -> DataFrame:
    """One row per batch (complete mode): total_topics seen so far."""
    return first_seen_topics(lines).groupBy().agg(F.count("*").alias("total_topics"))


def hourly_topic_windows(lines: DataFrame) -> DataFrame:
    """Views per topic in one-hour windows of ``msg_ts``: (window_start, topic, times).

    Lines must carry ``msg_ts``. Under a watermark, windows older than it
    are finalised and their state dropped.
    """
    topic = L.topic_key("line")
    keyed = lines.select(F.window("msg_ts", "1 hour").alias("w"), topic.alias("topic"))
    return (
        keyed.where(F.col("topic").isNotNull())
        .groupBy("w", "topic")
        .agg(F.count("*").alias("times"))
        .select(F.col("w.start").alias("window_start"), "topic", "times")
    )
