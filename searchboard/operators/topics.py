"""Topic aggregates: view totals, the distinct set, top N, sketches and audits.

Input is a DataFrame of log lines (column ``line``). ``once_per`` names the
record key used to count redelivered copies once (``rec_id`` for broker
records, None when every row is its own record). Records with fewer than
three fields, or a NULL line, are rejected and left out of every aggregate.

All aggregates are plain ``groupBy`` aggregations: Spark combines partial
counts before the shuffle, so a topic that carries a large share of all
views costs one partial row per input partition, not one row per view.

Rejected records (NULL topic) are dropped after aggregating, by a count of
non-NULL topics. A filter on the topic itself would be pushed below the
aggregate and make Spark parse every line twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchboard.functions import lines as L
from searchboard.operators._keyed import derive_once
from searchboard.sources.feeds import utc_day

TOPIC_FIELD = "topic"


def _topics(lines: DataFrame, once_per: str | None, *extra: Column) -> DataFrame:
    """(key, topic, extra...) once per record; topic is NULL for rejected records."""
    topic = L.topic_key("line").alias(TOPIC_FIELD)
    return derive_once(lines, once_per, topic, *extra)


def _views() -> Column:
    """Views of a topic group; 0 only for the group of rejected records."""
    return F.count(TOPIC_FIELD).alias("times")


def topic_counts(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Views per topic: (topic, times BIGINT)."""
    return _topics(lines, once_per).groupBy(TOPIC_FIELD).agg(_views()).where(F.col("times") > 0)


def distinct_topics(lines: DataFrame) -> DataFrame:
    """The exact set of topics seen: (topic).

    Copies of a record carry the same topic, so no record de-duplication is
    needed here.
    """
    return topic_counts(lines, once_per=None).select(TOPIC_FIELD)


def distinct_topic_count(lines: DataFrame) -> DataFrame:
    """Exactly one row: total_topics = number of distinct topics, 0 when none."""
    return _topics(lines, None).agg(F.count_distinct(TOPIC_FIELD).alias("total_topics"))


def top_topics(counts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of (topic, times) by times descending, then topic.

    Strings compare by code point. Planned as a bounded top-k per partition
    (TakeOrderedAndProject), never a full sort.
    """
    return counts.orderBy(F.desc("times"), F.asc(TOPIC_FIELD)).limit(int(n))


def approx_distinct_topic_count(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: total_topics (DOUBLE), a HyperLogLog++ estimate of distinct topics.

    The sketch is a fixed few kilobytes whatever the input size; every task
    builds one and only the sketches are merged.
    """
    return _topics(lines, None).agg(
        F.approx_count_distinct(TOPIC_FIELD, rsd).cast("double").alias("total_topics")
    )


def approx_top_topics(
    lines: DataFrame, n: int = 20, once_per: str | None = "rec_id", max_tracked: int = 10000
) -> DataFrame:
    """Estimated top ``n`` topics with estimated counts, from a frequent-items sketch.

    Each task keeps at most ``max_tracked`` counters; the count error is
    bounded by a small multiple of (records / max_tracked).
    """
    sketch = _topics(lines, once_per).agg(
        F.expr(f"approx_top_k({TOPIC_FIELD}, {int(n) + 1}, {int(max_tracked)})").alias("top")
    )
    # One slot more than asked for, since rejected records count as a NULL item.
    items = F.slice(F.filter("top", lambda t: t["item"].isNotNull()), 1, int(n))
    return sketch.select(F.inline(items)).select(
        F.col("item").alias(TOPIC_FIELD), F.col("count").cast("bigint").alias("times")
    )


def normalized_topic_counts(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Views per folded topic, with the number of raw spellings folded into it.

    Raw topics are counted first, so the fold runs once per distinct raw topic
    rather than once per record.
    """
    raw = topic_counts(lines, once_per)
    return raw.groupBy(L.normalized_topic(F.col(TOPIC_FIELD)).alias(TOPIC_FIELD)).agg(
        F.sum("times").cast("bigint").alias("times"), F.count("*").alias("variants")
    )


def oversize_topics(
    lines: DataFrame, width: int = L.LEADER_TOPIC_WIDTH, once_per: str | None = "rec_id"
) -> DataFrame:
    """Topics longer than ``width`` code points: (topic, chars, times)."""
    topic = L.topic_key("line")
    long_topics = derive_once(
        lines.where(F.length(topic) > width), once_per, topic.alias(TOPIC_FIELD)
    )
    return long_topics.groupBy(TOPIC_FIELD).agg(
        F.count("*").alias("times")
    ).select(TOPIC_FIELD, F.length(TOPIC_FIELD).cast("int").alias("chars"), "times")


def topic_first_last_seen(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """First and last record time of each topic, with its views."""
    return (
        _topics(lines, once_per, F.col("msg_ts"))
        .groupBy(TOPIC_FIELD)
        .agg(F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen"), _views())
        .where(F.col("times") > 0)
    )


def batch_topic_counts(
    lines: DataFrame, batch_col: str = "batch_id", once_per: str | None = "rec_id"
) -> DataFrame:
    """Views per topic within each batch: (batch_id, topic, times)."""
    return (
        _topics(lines, once_per, F.col(batch_col).cast("bigint").alias("batch_id"))
        .groupBy("batch_id", TOPIC_FIELD)
        .agg(_views())
        .where(F.col("times") > 0)
    )


def reconcile_topic_set(lines: DataFrame, topic_set: DataFrame) -> DataFrame:
    """Topics on only one side of (stored set, topics in the records).

    side = 'set_only' or 'records_only'; topics on both sides are absent.
    Both sides are de-duplicated sets, so the join sees each topic at most
    once per side.
    """
    stored = topic_set.select(TOPIC_FIELD).distinct().withColumn("_in_set", F.lit(True))
    seen = distinct_topics(lines).withColumn("_in_records", F.lit(True))
    both = stored.join(seen, TOPIC_FIELD, "full_outer")
    return both.where(F.col("_in_set").isNull() | F.col("_in_records").isNull()).select(
        TOPIC_FIELD,
        F.when(F.col("_in_records").isNull(), "set_only").otherwise("records_only").alias("side"),
    )


def daily_topic_trend(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Views per topic per UTC day, with the previous day's views and the change.

    Rows: (day DATE, topic, views, prev_views, change); ``prev_views`` is 0
    when the topic had no views the day before. Lines must carry
    ``msg_ts``. Daily counts are aggregated first, so the join of each day
    with the day before sees one row per (topic, day).
    """
    daily = (
        _topics(lines, once_per, utc_day("msg_ts").alias("day_number"))
        .groupBy("topic", "day_number")
        .agg(_views())
        .where(F.col("times") > 0)
    )
    before = daily.select(
        "topic", (F.col("day_number") + 1).alias("day_number"), F.col("times").alias("prev_views")
    )
    return daily.join(before, ["topic", "day_number"], "left").select(
        F.date_from_unix_date(F.col("day_number").cast("int")).alias("day"),
        "topic",
        F.col("times").alias("views"),
        F.coalesce("prev_views", F.lit(0)).cast("bigint").alias("prev_views"),
        (F.col("times") - F.coalesce("prev_views", F.lit(0))).cast("bigint").alias("change"),
    )


def topic_reach(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Views and distinct users (field 2) per topic: (topic, views, users).

    The distinct count runs as Spark's two-level distinct aggregation, so a
    topic with many users is spread over tasks by (topic, user) first.
    """
    keyed = _topics(lines, once_per, L.field("line", 2).alias("user_id"))
    return (
        keyed.groupBy(TOPIC_FIELD)
        .agg(F.count(TOPIC_FIELD).alias("views"), F.count_distinct("user_id").alias("users"))
        .where(F.col("views") > 0)
    )
