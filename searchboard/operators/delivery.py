"""Broker delivery monitoring: offset ranges, redeliveries and late records.

These read the broker metadata of feed records rather than their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchboard.sources.feeds import SOURCE_RECORD_KEY

# Offsets per block when computing running high-water marks (see late_records).
OFFSET_BLOCK = 1 << 20


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per (feed, part_idx): distinct offsets, deliveries, redeliveries, min and max offset."""
    return (
        records.groupBy("feed", "part_idx")
        .agg(
            F.count_distinct("msg_offset").alias("records"),
            F.count("*").alias("deliveries"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
        )
        .select(
            "feed",
            "part_idx",
            "records",
            "deliveries",
            (F.col("deliveries") - F.col("records")).alias("redelivered"),
            "min_offset",
            "max_offset",
        )
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Records delivered more than once: rec_id, feed, part_idx, msg_offset, deliveries."""
    deliveries = records.groupBy("rec_id", "feed", "part_idx", "msg_offset").agg(F.count("*").alias("deliveries"))
    return deliveries.where(F.col("deliveries") > 1)


def late_records(
    records: DataFrame, threshold_us: int = 10 * 60 * 1_000_000, block: int = OFFSET_BLOCK
) -> DataFrame:
    """Records whose time lags the partition's high-water mark by more than ``threshold_us``.

    The mark of a record is the largest ``msg_ts`` among records of the same
    (feed, part_idx) with a smaller offset. A running maximum over a whole
    partition would put one broker partition, however large, into one task,
    so offsets are cut into blocks of ``block``: the mark is the larger of
    the running maximum inside the record's block and the maximum of all
    earlier blocks. Each window then holds at most ``block`` records, and the
    window over blocks holds one row per block.
    """
    distinct = records.select("rec_id", *SOURCE_RECORD_KEY, "msg_ts").dropDuplicates(
        SOURCE_RECORD_KEY
    )
    blocked = distinct.withColumn("_block", F.floor(F.col("msg_offset") / F.lit(block)))
    part = ["feed", "part_idx"]
    earlier_in_block = (
        Window.partitionBy(*part, "_block")
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_inner = blocked.withColumn("_inner_mark", F.max("msg_ts").over(earlier_in_block))
    block_max = blocked.groupBy(*part, "_block").agg(F.max("msg_ts").alias("_block_max"))
    earlier_blocks = (
        Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    block_marks = block_max.select(
        *part, "_block", F.max("_block_max").over(earlier_blocks).alias("_outer_mark")
    )
    marked = with_inner.join(block_marks, [*part, "_block"]).withColumn(
        "_mark", F.greatest("_inner_mark", "_outer_mark")
    )
    lateness = F.unix_micros("_mark") - F.unix_micros("msg_ts")
    return marked.where(lateness > threshold_us).select(
        "rec_id", *SOURCE_RECORD_KEY, "msg_ts", lateness.alias("lateness_us")
    )
