"""Locating and loading the input tables of a data folder.

A data folder holds one Parquet table per name: ``feed_records``,
``log_files``, ``seen_topics``, ``topic_leaders`` and ``hour_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchboard.sources import feeds, logs, stores


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_feed_records(spark, table_path(folder, "feed_records"))


def feed_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feed records as a stream, read where they are."""
    # A streaming read takes a single file only through a pattern.
    path = table_path(folder, "feed_records")
    return spark.readStream.schema(feeds.FEED_RECORD_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")


def record_lines(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """Feed records as (rec_id, line, kept columns...), one row per delivery.

    Operators count each ``rec_id`` once after deriving their keys.
    """
    return feeds.with_line(feed_records(spark, folder)).select("rec_id", "line", *keep)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_log_table(spark, table_path(folder, "log_files"))


def topic_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return stores.read_leaders(spark, table_path(folder, "topic_leaders"))


def hour_store(spark: SparkSession, folder: str) -> DataFrame:
    return stores.read_hour_store(spark, table_path(folder, "hour_store"))


def seen_topics(spark: SparkSession, folder: str) -> DataFrame:
    return stores.read_topic_set(spark, table_path(folder, "seen_topics"))
