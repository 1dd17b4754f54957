"""Hour aggregates under both generations of the hour key.

The first generation groups by the raw text before the first ':' of the
time field and counts records. The second checks the line width, trims the
time field and keeps two characters; lines of the wrong width collect under
'default' with weight 0, so 'default' is present at 0 exactly when such a
line was seen. The same hour of different days shares one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchboard.functions import lines as L
from searchboard.operators._keyed import derive_once


def hour_counts_v1(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Views per first-generation hour key: (hour, times).

    Rejected records form a NULL group, dropped after aggregating (see
    :mod:`searchboard.operators.topics` for why not before).
    """
    keyed = derive_once(lines, once_per, L.hour_key_v1("line").alias("hour"))
    return keyed.groupBy("hour").agg(F.count("hour").alias("times")).where(F.col("times") > 0)


def hour_counts_v2(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Sum of weights per second-generation hour key: (hour, times)."""
    f = F.col("line")
    keyed = derive_once(
        lines, once_per, L.hour_key_v2(f).alias("hour"), L.hour_weight_v2(f).alias("weight")
    )
    return (
        keyed.groupBy("hour")
        .agg(F.sum("weight").cast("bigint").alias("times"), F.count("hour").alias("_records"))
        .where(F.col("_records") > 0)
        .drop("_records")
    )


def hour_key_mapping(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Records per (first-generation key, second-generation key) pair, NULLs included."""
    f = F.col("line")
    keyed = derive_once(
        lines, once_per, L.hour_key_v1(f).alias("hour_v1"), L.hour_key_v2(f).alias("hour_v2")
    )
    return keyed.groupBy("hour_v1", "hour_v2").agg(F.count("*").alias("records"))


def topic_hour_matrix(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Views per (hour, topic) over six-field records with a usable hour key.

    The second-generation weight is 1 exactly for those records (0 for other
    widths, NULL when rejected), so groups whose weights sum to 0 or NULL
    hold no used record and are dropped after aggregating.
    """
    f = F.col("line")
    keyed = derive_once(
        lines,
        once_per,
        L.hour_key_v2(f).alias("hour"),
        L.field(f, 3).alias("topic"),
        L.hour_weight_v2(f).alias("weight"),
    )
    return (
        keyed.groupBy("hour", "topic")
        .agg(F.sum("weight").cast("bigint").alias("times"))
        .where(F.col("times") > 0)
    )


def peak_hour_per_topic(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """For each topic, the hour key with the most views; ties go to the smaller key.

    Counts per (topic, hour) come first, so each topic then has at most one
    row per distinct hour key to choose from.
    """
    matrix = topic_hour_matrix(lines, once_per)
    best = F.min_by(
        F.struct(F.col("hour").alias("peak_hour"), F.col("times").alias("views")),
        F.struct((-F.col("times")).alias("neg_times"), F.col("hour")),
    )
    return matrix.groupBy("topic").agg(best.alias("best")).select("topic", "best.peak_hour", "best.views")
