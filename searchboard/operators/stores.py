"""Operations on the stored result tables: upsert planning, cleanup and diffs.

The stores have no key. Matching is by exact string equality; a NULL stored
hour matches nothing and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _known_hours(store: DataFrame) -> DataFrame:
    return store.where(F.col("hour").isNotNull()).select("hour").distinct()


def classify_upserts(totals: DataFrame, store: DataFrame) -> DataFrame:
    """Incoming (hour, times) tagged 'update' when the store has the hour, else 'insert'."""
    known = _known_hours(store).withColumn("_known", F.lit(True))
    return totals.join(known, "hour", "left").select(
        "hour",
        F.col("times").cast("bigint").alias("times"),
        F.when(F.col("_known"), "update").otherwise("insert").alias("action"),
    )


def upserted_hour_store(store: DataFrame, totals: DataFrame) -> DataFrame:
    """The hour table after upserting absolute totals.

    Every stored row whose hour equals an incoming key takes that key's total
    (repeated rows each do); incoming keys without a stored row are added;
    all other rows are returned unchanged. Applying the same totals twice
    gives the same table.
    """
    incoming = totals.select("hour", F.col("times").cast("bigint").alias("_new"), F.lit(True).alias("_hit"))
    kept = store.select("hour", F.col("times").cast("bigint").alias("times")).join(
        incoming, "hour", "left"
    )
    updated = kept.select("hour", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("times")).alias("times"))
    inserted = totals.join(_known_hours(store), "hour", "left_anti").select(
        "hour", F.col("times").cast("bigint").alias("times")
    )
    return updated.unionByName(inserted)


def clean_hour_store(store: DataFrame) -> DataFrame:
    """One row per non-NULL stored hour with its largest stored total (NULL if none)."""
    return (
        store.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.max(F.col("times").cast("bigint")).alias("times"))
    )


def leaders_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare a stored leaderboard with a fresh one: entered, left or stayed.

    stored_times is the largest stored total of the topic; new_times its
    fresh total.
    """
    old = stored.groupBy("topic").agg(F.max(F.col("times").cast("bigint")).alias("stored_times"))
    new = fresh.select("topic", F.col("times").cast("bigint").alias("new_times"))
    both = old.join(new, "topic", "full_outer")
    change = (
        F.when(F.col("stored_times").isNull(), "entered")
        .when(F.col("new_times").isNull(), "left")
        .otherwise("stayed")
    )
    return both.select("topic", "stored_times", "new_times", change.alias("change"))
