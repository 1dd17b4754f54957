"""Remembering delivered offsets as bitmaps: which records came again, and which are still missing.

A broker numbers the records of each feed and partition. The stream keeps a
bitmap for each run of 1,024 offsets, as 16 integers of one row in Spark's own
aggregation state, in place of one state row per record.
After each batch it reports, for every run of offsets that the batch touched, how many
are known by then; the differences between batches tell first deliveries from copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORDS, WORD_BITS = 16, 64
CHANGES = "feed string, part_idx int, bucket bigint, seen bigint, deliveries bigint, first_offset bigint, last_offset bigint"


def running_offsets(records: DataFrame) -> DataFrame:
    """For each run of offsets: those seen and all deliveries since the stream started, with the smallest and largest offset."""
    offset, run = F.col("msg_offset"), WORDS * WORD_BITS
    place = F.pmod(offset, F.lit(run))
    bit, word = F.expr(f"shiftleft(1L, CAST(pmod(msg_offset, {WORD_BITS}) AS int))"), F.floor(place / WORD_BITS)
    words = [F.bit_or(F.when(word == i, bit)).alias(f"word{i}") for i in range(WORDS)]
    known = records.groupBy("feed", "part_idx", F.floor(offset / run).alias("bucket")).agg(
        *words, F.count("*").alias("deliveries"), F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset"))
    seen = sum((F.coalesce(F.bit_count(f"word{i}"), F.lit(0)) for i in range(WORDS)), F.lit(0).cast("bigint"))
    return known.select("feed", "part_idx", "bucket", seen.alias("seen"), "deliveries", "first_offset", "last_offset")


def delivery_report(changes: DataFrame) -> DataFrame:
    """(batch_id, feed, part_idx, records, redelivered, missing) from the rows that each batch changed.

    ``missing`` counts offsets between the smallest and largest delivered so far that no batch up to this one has delivered.
    """
    run = Window.partitionBy("feed", "part_idx", "bucket").orderBy("batch_id")
    new = {name: F.col(name) - F.coalesce(F.lag(name).over(run), F.lit(0)) for name in ("seen", "deliveries")}
    batches = changes.withColumns(new).groupBy("batch_id", "feed", "part_idx").agg(
        F.sum("seen").alias("records"), F.sum("deliveries").alias("deliveries"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    so_far = Window.partitionBy("feed", "part_idx").orderBy("batch_id")
    spanned = F.max("last_offset").over(so_far) - F.min("first_offset").over(so_far) + 1
    return batches.select("batch_id", "feed", "part_idx", "records", (F.col("deliveries") - F.col("records")).alias("redelivered"),
                          (spanned - F.sum("records").over(so_far)).alias("missing"))
