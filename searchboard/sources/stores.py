"""Readers for the stored result tables: leaderboard, hour table, topic set.

The stores have no key and are read back in no order. Counts are widened to
64-bit integers on read; nothing is trimmed, merged or filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEADERS_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("times", T.LongType())]
)
HOUR_STORE_SCHEMA = T.StructType(
    [T.StructField("hour", T.StringType()), T.StructField("times", T.LongType())]
)
TOPIC_SET_SCHEMA = T.StructType([T.StructField("topic", T.StringType())])


def read_leaders(spark: SparkSession, path: str) -> DataFrame:
    """The stored top-N table as (topic, times BIGINT), duplicates kept."""
    return widen_counts(spark.read.parquet(path).select("topic", "times"))


def read_hour_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored hour table as (hour, times BIGINT); NULLs and repeats kept."""
    return widen_counts(spark.read.parquet(path).select("hour", "times"))


def read_topic_set(spark: SparkSession, path: str) -> DataFrame:
    """The persistent set of seen topics as (topic)."""
    return spark.read.parquet(path).select(F.col("topic").cast("string"))


def widen_counts(df: DataFrame, col: str = "times") -> DataFrame:
    return df.withColumn(col, F.col(col).cast("bigint"))
