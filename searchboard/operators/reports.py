"""Dashboard reports: one typed row per report plus its JSON payload.

The reports read the stored result tables, never the raw records, and those
tables are small by construction (a top-N table, one row per hour key), so
gathering a table into one row is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total_topics_report(topic_set: DataFrame) -> DataFrame:
    """total_topics = distinct members of the topic set; payload {"totalTopics":N}."""
    counted = topic_set.agg(F.count_distinct("topic").alias("total_topics"))
    return counted.select(
        "total_topics",
        F.to_json(F.struct(F.col("total_topics").alias("totalTopics"))).alias("payload"),
    )


def top_topics_report(
    leaders: DataFrame, as_of: dt.date | str | Column | None = None
) -> DataFrame:
    """date, topics and topics_times aligned by position (times desc, then topic), and payload.

    ``as_of`` (a date, a yyyy-MM-dd string or a DATE column) defaults to
    today's date.
    """
    if as_of is None:
        as_of = F.current_date()
    elif not isinstance(as_of, Column):
        as_of = F.lit(str(as_of)).cast("date")
    date = F.date_format(as_of, "yyyy-MM-dd")
    ordered = F.sort_array(
        F.collect_list(
            F.struct(
                (-F.col("times").cast("bigint")).alias("k"),
                F.col("topic").alias("topic"),
                F.col("times").cast("bigint").alias("times"),
            )
        )
    )
    report = leaders.agg(ordered.alias("rows")).select(
        date.alias("date"),
        F.transform("rows", lambda r: r["topic"]).alias("topics"),
        F.transform("rows", lambda r: r["times"]).alias("topics_times"),
    )
    payload = F.to_json(
        F.struct(
            F.col("date").alias("date"),
            F.col("topics").alias("topics"),
            F.col("topics_times").alias("topicsTimes"),
        )
    )
    return report.withColumn("payload", payload)


def hour_totals_report(store: DataFrame) -> DataFrame:
    """hour_list and topic_num_list for every stored row, and payload.

    Ordered by hour (NULL last), then times descending (NULL last).
    """
    hour, times = F.col("hour"), F.col("times").cast("bigint")
    ordered = F.sort_array(
        F.collect_list(
            F.struct(
                hour.isNull().alias("k1"),
                hour.alias("k2"),
                times.isNull().alias("k3"),
                (-times).alias("k4"),
                hour.alias("hour"),
                times.alias("times"),
            )
        )
    )
    report = store.agg(ordered.alias("rows")).select(
        F.transform("rows", lambda r: r["hour"]).alias("hour_list"),
        F.transform("rows", lambda r: r["times"]).alias("topic_num_list"),
    )
    payload = F.to_json(
        F.struct(
            F.col("hour_list").alias("hourList"), F.col("topic_num_list").alias("topicNumList")
        )
    )
    return report.withColumn("payload", payload)
