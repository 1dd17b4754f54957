"""Answers for any span of days from small stored summaries, without reading the records again.

* The number of distinct topics follows from how many topics were searched on
  a day and last searched on some earlier day: a topic counts in a span on its
  first day there, which is the one whose earlier day lies before the span. The
  table has at most one row for every two days, whatever the number of topics.
* The leading topics follow from a frequent-items sketch for each day. Sketches
  have a fixed size and merge; estimates are off by at most about 3.5 / 16384 of the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchboard.functions import lines as L
from searchboard.operators._keyed import derive_once
from searchboard.sources.feeds import utc_day

TRACKED_TOPICS = 10_000


def _topic_days(lines: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(utc_day("msg_ts").cast("int")).alias("day")
    return derive_once(lines, "rec_id", L.topic_key("line").alias("topic"), day).where("topic IS NOT NULL")


def topic_returns(lines: DataFrame) -> DataFrame:
    """(day, last_day, topics): how many topics of ``day`` were last searched on ``last_day`` before it (null: never)."""
    days = _topic_days(lines).select("topic", "day").distinct()
    earlier = days.withColumn("last_day", F.lag("day").over(Window.partitionBy("topic").orderBy("day")))
    return earlier.groupBy("day", "last_day").agg(F.count("*").alias("topics"))


def _spans(summaries: DataFrame) -> DataFrame:
    days = summaries.select("day").distinct()
    return days.select(F.col("day").alias("first_day")).join(days.select(F.col("day").alias("last_day")), F.expr("first_day <= last_day"))


def distinct_topics_in_spans(returns: DataFrame) -> DataFrame:
    """Exact number of distinct topics of every span between two days, from :func:`topic_returns`."""
    counted = returns.withColumnRenamed("last_day", "before")
    inside = (F.col("day") >= F.col("first_day")) & (F.col("day") <= F.col("last_day")) & (F.col("before").isNull() | (F.col("before") < F.col("first_day")))
    return _spans(returns).join(counted, inside).groupBy("first_day", "last_day").agg(F.sum("topics").alias("topics"))


def daily_topic_sketches(lines: DataFrame) -> DataFrame:
    """(day, sketch): the frequent topics of each day."""
    return _topic_days(lines).groupBy("day").agg(F.expr(f"approx_top_k_accumulate(topic, {TRACKED_TOPICS})").alias("sketch"))


def leaders_in_spans(sketches: DataFrame, n: int = 20) -> DataFrame:
    """Estimated top ``n`` topics of every span between two days, from :func:`daily_topic_sketches`."""
    merged = _spans(sketches).join(sketches, F.expr("day BETWEEN first_day AND last_day")).groupBy("first_day", "last_day").agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED_TOPICS})").alias("sketch"))
    leaders = merged.select("first_day", "last_day", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(n)})")).alias("leader"))
    return leaders.select("first_day", "last_day", F.col("leader.item").alias("topic"), F.col("leader.count").alias("times"))
