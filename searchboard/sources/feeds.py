"""Broker records: the record schema, batch and stream readers, decoding.

A feed record is one delivery from the message broker. The broker may deliver
a source record more than once; copies repeat ``rec_id`` and are identical in
every column, so every count is taken over distinct ``rec_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchboard.functions.lines import decode_value

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("part_idx", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

SOURCE_RECORD_KEY = ["feed", "part_idx", "msg_offset"]


def parse_feed_list(feeds: str | Iterable[str]) -> list[str]:
    """Feed names from a comma-separated list; names are exact and case-sensitive."""
    if isinstance(feeds, str):
        feeds = feeds.split(",")
    names = [name.strip() for name in feeds if name.strip()]
    if not names:
        raise ValueError("at least one feed name is required")
    return names


def read_feed_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored feed records (Parquet) with the explicit record schema."""
    return spark.read.schema(FEED_RECORD_SCHEMA).parquet(path)


def read_feed_stream(
    spark: SparkSession,
    landing_path: str,
    feeds: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed records landed as Parquet files, read as a stream.

    Each new file is picked up once; the file source records its progress in
    the query's checkpoint. ``feeds`` keeps only the listed feeds.
    """
    reader = spark.readStream.schema(FEED_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(landing_path)
    return only_feeds(df, feeds) if feeds is not None else df


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    feeds: str | Iterable[str],
    starting_offsets: str = "latest",
    rec_id_header: str | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to broker topics as one stream, in the feed record schema.

    Progress is tracked per topic and partition by the Kafka source in the
    query checkpoint. ``rec_id`` comes from a message header when one is
    named (it then repeats on redelivered copies); otherwise it is a hash of
    the record's position (feed, partition, offset), which identifies a source
    record. Needs the spark-sql-kafka package on the classpath.
    """
    names = parse_feed_list(feeds)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(names))
        .option("startingOffsets", starting_offsets)
    )
    if rec_id_header:
        reader = reader.option("includeHeaders", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return kafka_to_feed_records(raw, rec_id_header)


def kafka_to_feed_records(raw: DataFrame, rec_id_header: str | None = None) -> DataFrame:
    """Map Kafka source columns onto the feed record schema."""
    if rec_id_header:
        header_value = F.filter("headers", lambda h: h["key"] == F.lit(rec_id_header))
        rec_id = F.get(header_value, 0)["value"].cast("string").cast("bigint")
    else:
        rec_id = F.xxhash64("topic", "partition", "offset")
    return raw.select(
        rec_id.alias("rec_id"),
        F.col("topic").alias("feed"),
        F.col("partition").alias("part_idx"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def only_feeds(records: DataFrame, feeds: str | Iterable[str]) -> DataFrame:
    """Records of the listed feeds only (exact names); pushed down to the scan."""
    return records.where(F.col("feed").isin(parse_feed_list(feeds)))


def with_line(records: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the record's value decoded as UTF-8 text, kept exactly as sent."""
    return records.withColumn(line_col, decode_value("value"))


def decoded_records(records: DataFrame, *keep: str | Column) -> DataFrame:
    """Distinct source records as ``rec_id``, ``line`` and any kept columns.

    Copies are identical in every column, so ``distinct`` keeps one row per
    record (a hash aggregate, partial before the shuffle).
    """
    cols = [F.col("rec_id"), decode_value("value").alias("line"), *keep]
    return records.select(*cols).distinct()


SECONDS_PER_DAY = 86400


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of ``ts`` in UTC, whatever the session time zone."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(ts_col) / SECONDS_PER_DAY).cast("bigint")


def day_index(ts: Column | str, origin: Column | int) -> Column:
    """Whole UTC days from ``origin`` (a UTC day number) to the day of ``ts``."""
    return (utc_day(ts) - origin).cast("bigint")


def week_start(day: Column) -> Column:
    """The Monday on or before a UTC day number; 1970-01-01 was a Thursday."""
    return day - F.pmod(day + 3, F.lit(7))


def first_day(records: DataFrame, ts: str = "msg_ts") -> Column:
    """The Monday of the records' first week, from which day batches are numbered, as a scalar subquery column.

    A day without records keeps its number, also when it is the first.
    """
    return records.select(week_start(F.min(utc_day(ts)))).scalar()
