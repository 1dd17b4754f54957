"""Rotated log files from edge collectors, as text lines.

Collectors rotate ``search.log`` every hour. Some collectors end every line
with a carriage return and some files begin with a byte-order mark; both
belong to the file, not to the log line, so they are removed here. A line
shipped twice (same file and line number) is used once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"


def without_carriage_return(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(line, r"\r\z", "")


def file_hour(file_name: Column | str) -> Column:
    """The UTC hour at the end of a rotated file's name, ``yyyy-MM-dd-HH``; null if there is none."""
    hour = F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\z", 1)
    # The zone is part of the text, so the session's own doesn't matter.
    return F.try_to_timestamp(F.concat(hour, F.lit(" +0000")), F.lit("yyyy-MM-dd-HH Z"))


def clean_log_lines(rows: DataFrame) -> DataFrame:
    """Distinct (file_name, line_no) rows with file artefacts removed from ``line``.

    One trailing carriage return is removed from every line, and one leading
    U+FEFF from line 1 of a file. Everything else, blank lines included, is
    kept. Rows shipped twice are identical, so ``distinct`` keeps one.
    """
    no_cr = without_carriage_return(F.col("line"))
    first_line_bom = (F.col("line_no") == 1) & no_cr.startswith(BOM)
    return (
        rows.select("file_name", "line_no", "line")
        .distinct()
        .withColumn(
            "line",
            F.when(first_line_bom, no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr),
        )
    )


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of collected log lines (file_name, line_no, line), cleaned."""
    return clean_log_lines(spark.read.parquet(path))


def read_log_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Plain-text log files under ``folder`` as (file_name, line).

    Lines are split on ``\\n`` only and one trailing carriage return is then
    removed, so a carriage return inside a line stays. The text source skips
    a byte-order mark at the start of each file. ``file_name`` is the path
    below ``folder``. Files are split across tasks like any text input.
    """
    root = folder.rstrip("/")
    anchor = "/" + root.split("/")[-1] + "/"
    path = F.col("_metadata.file_path")
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(root)
        .select(
            path.substr(F.instr(path, anchor) + len(anchor), F.length(path)).alias("file_name"),
            without_carriage_return(F.col("value")).alias("line"),
        )
    )
