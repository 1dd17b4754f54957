"""Shards of equal row counts along a Hilbert curve, so that readers can skip files on several columns at once.

Each column that readers filter by is quantised to ``2 ** BITS`` cells that hold
about equally many rows. The Hilbert curve passes through all combinations of
cells and never jumps, so a run of rows in its order spans few cells of every
column. Rows are sorted by their place on the curve and cut into runs, whose
sizes differ by one row at most. A file of a run has narrow ranges in its
statistics for each of the columns, which a sort by one column can't give.

Rows move once, by ranges of the curve. Rows with equal cells, which may be a
third of the table, are spread by a random number, so no range grows with them.
Columns may be numbers, dates, times, Booleans or strings. Null is a value of its
own before all others. Equal rows may change places between runs; a table without
rows gives none. Columns ``curve``, ``shard`` and ``slot`` of the input are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchboard.llm.components import kept

BITS = 5
#: Bytes of a string, after those that all values begin with, that decide its cell.
PREFIX_BYTES = 7
ACCURACY = 10_000
#: Bits of Spark's increasing row ids that count the rows of one partition.
ROW_BITS = 33


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of ``cells`` (rows x dimensions, values below ``2 ** bits``).

    Bits are undone from the highest down by reflecting and exchanging axes, then Gray-coded and interleaved.
    """
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axes[i]) & low)
            axes[i] = axes[i] ^ swapped
            axes[0] = axes[0] ^ np.where(upper, low, swapped)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turned) >> bit & 1
    return index


def _common_start(first: bytes, last: bytes) -> int:
    """How many bytes the smallest and largest value, and so all between them, have in common."""
    return next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))


def _as_numbers(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as numbers in the same order."""
    texts = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]
    ends = rows.agg(F.lit(0), *(f(F.col(c).cast("binary")) for c in texts for f in (F.min, F.max))).first()[1:]
    out = []
    for column in columns:
        value, kind = F.col(column), rows.schema[column].dataType
        if column in texts:
            first, last = (bytes(e or b"") for e in ends[2 * texts.index(column) :][:2])
            part = F.substring(value.cast("binary"), F.lit(_common_start(first, last) + 1), F.lit(PREFIX_BYTES))
            value = F.conv(F.rpad(F.hex(part), 2 * PREFIX_BYTES, "0"), 16, 10)
        elif isinstance(kind, T.DateType):
            value = F.unix_date(value)
        elif isinstance(kind, T.TimestampType):
            value = F.unix_micros(value)
        out.append(value.cast("double"))
    return out


def _cell(value: Column, cuts: list[float]) -> Column:
    """1 and the number of ``cuts`` up to ``value``, by binary search; a value that makes up many cuts leaves a gap before it."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low + 1)
        middle = (low + high) // 2
        return F.when(value < cuts[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(value.isNull(), 0).otherwise(search(0, len(cuts)))


def curve_place(rows: DataFrame, columns: Sequence[str], bits: int = BITS) -> Column:
    """The place of each of ``rows`` on the Hilbert curve through the cells of ``columns``."""
    numbers = _as_numbers(rows, columns)
    # Cell 0 is null's, so one cut fewer than the other cells.
    steps = [i / ((1 << bits) - 1) for i in range(1, (1 << bits) - 1)]
    cuts = rows.agg(*(F.percentile_approx(n, steps, ACCURACY) for n in numbers)).first()

    @F.pandas_udf("long")
    def index(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    return index(F.struct(*(_cell(n, c or []).alias(f"c{i}") for i, (n, c) in enumerate(zip(numbers, cuts)))))


def sharded(rows: DataFrame, columns: Sequence[str], shards: int, bits: int = BITS) -> DataFrame:
    """``rows`` with ``curve``, ``shard`` (from 0) and ``slot`` (from 0, without gaps, in curve order within the shard)."""
    rows = rows.drop("curve", "shard", "slot")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    along = rows.withColumns({"curve": curve_place(rows, columns, bits), "slot": F.rand(0)})
    ordered = along.repartitionByRange(parts, "curve", "slot").sortWithinPartitions("curve", "slot")
    placed = kept(ordered.withColumn("slot", F.monotonically_increasing_id()))
    part = F.shiftright("slot", ROW_BITS)
    starts, total = [], 0
    # One count for each partition.
    for number, count in sorted(placed.groupBy(part).count().collect()):
        starts.append((number, total))
        total += count
    if not total:
        return placed.withColumn("shard", F.lit(0)).select(*rows.columns, "curve", "shard", "slot")
    starts = rows.sparkSession.createDataFrame(starts, "start_part long, start_place long")
    place = F.col("start_place") + F.col("slot").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    placed = placed.join(F.broadcast(starts), part == F.col("start_part")).withColumn("slot", place)
    placed = placed.withColumn("shard", F.expr(f"slot * {shards} div {total}").cast("int"))
    return placed.withColumn("slot", F.expr(f"slot - (shard * {total}L + {shards - 1}) div {shards}")).select(*rows.columns, "curve", "shard", "slot")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the result of ``sharded`` as Parquet, one folder for each shard, in curve order.

    Rows are already in order of their shards, so each text stays in its task and a shard has few files.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
