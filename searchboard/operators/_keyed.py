"""Shared step of the operators: derive narrow columns, then count each record once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def derive_once(lines: DataFrame, once_per: str | None, *cols: Column) -> DataFrame:
    """Select ``cols`` (plus the record key) and keep one row per record.

    Deriving before de-duplication keeps the shuffle narrow: only the record
    key and the derived columns cross it, never the whole line. Copies of a
    record are identical, so their derived columns are too, and a plain
    ``distinct`` over (key, derived columns) keeps one row per record. It
    plans as a hash aggregate with a map-side partial step, so a record
    delivered many times sends one row per input partition.
    """
    if once_per is None:
        return lines.select(*cols)
    return lines.select(once_per, *cols).distinct()
