"""Per-record views of log lines: fields, topic key, hour keys and width check.

Each function takes a DataFrame with a ``line`` column (and ``rec_id`` when
``once_per`` names it) and returns one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchboard.functions import lines as L
from searchboard.operators._keyed import derive_once


def parse_lines(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """The six named fields of each log record plus its field count.

    Fields are verbatim; rank and click order are 32-bit integers when they
    read as one, else NULL. A NULL line gives NULL in every field.
    """
    parsed = derive_once(lines, once_per, L.split_fields("line").alias("fields"))
    fields = F.col("fields")
    return parsed.select(
        *([once_per] if once_per else []),
        F.size(fields).cast("int").alias("n_fields"),
        F.get(fields, 0).alias("log_time"),
        F.get(fields, 1).alias("user_id"),
        F.get(fields, 2).alias("topic"),
        L.small_int(F.get(fields, 3)).alias("result_rank"),
        L.small_int(F.get(fields, 4)).alias("click_order"),
        F.get(fields, 5).alias("url"),
    )


def extract_topic(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Each record keyed by its topic; NULL topic marks a rejected record."""
    return derive_once(lines, once_per, L.topic_key("line").alias("topic"))


def hour_keys_v1(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Each record's first-generation hour key; NULL marks a rejected record."""
    return derive_once(lines, once_per, L.hour_key_v1("line").alias("hour"))


def hour_keys_v2(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Each record's second-generation hour key and weight (NULL when rejected)."""
    f = F.col("line")
    return derive_once(
        lines,
        once_per,
        L.hour_key_v2(f).alias("hour"),
        L.hour_weight_v2(f).cast("int").alias("weight"),
    )


def check_arity(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """Field count, weight (1 for exactly six fields, else 0) and the default flag."""
    n = L.field_count("line")
    return derive_once(
        lines,
        once_per,
        n.cast("int").alias("n_fields"),
        F.when(n == L.LINE_WIDTH, 1).when(n.isNotNull(), 0).cast("int").alias("weight"),
        (n != L.LINE_WIDTH).alias("is_default"),
    )
