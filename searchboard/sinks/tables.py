"""Sinks for the result tables: overwrite, snapshot append, upsert and set add.

Tables are Parquet folders on shared storage. Every sink is safe to repeat:
Structured Streaming's ``foreachBatch`` delivers a batch at least once, so
writing the same ``batch_id`` again must leave the same table.

* :func:`overwrite_table` replaces a table's rows, keeping its column names
  and types (the leaderboard).
* :func:`append_snapshot` appends a batch's rows tagged with ``batch_id``;
  a replayed batch replaces its own rows only (the hour snapshots).
* :func:`upsert_hours` replaces the totals of known hour keys and inserts new
  ones, leaving other rows alone (the hour table).
* :func:`add_to_topic_set` adds members not yet present, reading only the
  hash buckets they fall in; nothing is removed (the seen-topic set).
* :func:`append_changes` and :func:`latest_totals` keep the changed keys an
  update-mode aggregate emits, and read back the current totals.

The leaderboard and the hour table are replaced by writing a new version beside
the old one (:func:`store_rows`); read them with :func:`stored_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from searchboard.operators.stores import upserted_hour_store
from searchboard.session import checkpoint_root

BATCH_COL = "batch_id"
TOPIC_SET_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("added_batch", T.LongType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The table at ``path``; an empty table of ``schema`` when it does not exist yet or no row was ever written."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns, order and types of ``schema``."""
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    stored = spark.read.parquet(path)
    newest = stored.select(F.max("version")).scalar()
    return stored.where((F.col("version") == newest) & ~F.col("is_mark")).drop("version", "is_mark", "slot")


def store_rows(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the table at ``path``.

    A table has two slots. A version is written into the slot that readers
    don't use and counts once its write is complete, so a failed write loses
    nothing and ``df`` may read the table itself. A mark row stands for the
    version even if ``df`` is empty.
    """
    spark = df.sparkSession
    newest = spark.read.parquet(path).agg(F.max(F.struct("version", "slot"))).first()[0] if table_exists(spark, path) else None
    version, slot = (newest["version"] + 1, 1 - newest["slot"]) if newest else (0, 0)
    mark = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields), F.lit(True).alias("is_mark"))
    rows = df.withColumn("is_mark", F.lit(False)).unionByName(mark)
    rows = rows.withColumns({"version": F.lit(version).cast("bigint"), "slot": F.lit(slot)})
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def overwrite_table(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Replace the rows of the table at ``path`` with ``df``, keeping its definition.

    Returns False (and writes nothing) when ``df`` is empty and
    ``skip_empty`` is set, so an idle batch never wipes a stored table.
    """
    if table_exists(df.sparkSession, path):
        df = conform(df, stored_rows(df.sparkSession, path).schema)
    rows = df.persist()
    try:
        if skip_empty and rows.isEmpty():
            return False
        store_rows(rows, path)
        return True
    finally:
        rows.unpersist()


def append_snapshot(df: DataFrame, path: str, batch_id: int) -> bool:
    """Append ``df`` tagged with ``batch_id``; a repeated ``batch_id`` replaces its own rows.

    The table is partitioned by ``batch_id`` and written with dynamic
    partition overwrite, so other batches' rows are never touched. An empty
    batch appends nothing.
    """
    if df.isEmpty():
        return False
    tagged = df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )
    return True


def read_snapshots(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """All snapshot rows with ``batch_id`` as a BIGINT column; none, with these ``columns``, before the first batch."""
    df = read_table(spark, path, f"{columns}, {BATCH_COL} bigint")
    return df.withColumn(BATCH_COL, F.col(BATCH_COL).cast("bigint"))


def upsert_hours(totals: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Upsert absolute (hour, times) totals into the hour table at ``path``.

    Known hours take the new totals, new hours are inserted and every other
    row stays. Write errors propagate, so the batch fails and is retried;
    repeating the batch gives the same table.
    """
    spark = totals.sparkSession
    if skip_empty and totals.isEmpty():
        return False
    store_schema = T.StructType(
        [T.StructField("hour", T.StringType()), T.StructField("times", T.LongType())]
    )
    current = stored_rows(spark, path) if table_exists(spark, path) else spark.createDataFrame([], store_schema)
    store_rows(conform(upserted_hour_store(current, totals), store_schema), path)
    return True


# Members a hash bucket of the topic set starts with at most; a set add reads only the buckets its topics fall in.
MEMBERS_PER_BUCKET = 250_000
LEAST_BUCKETS = 16


def topic_bucket(buckets: int, topic: str = "topic") -> Column:
    return F.pmod(F.xxhash64(topic), F.lit(buckets)).cast("int")


def _bucket_count(spark: SparkSession, path: str) -> int:
    """The number of buckets that the set at ``path`` was started with."""
    first = spark.read.parquet(path).select("buckets").first() if table_exists(spark, path) else None
    return first["buckets"] if first else LEAST_BUCKETS


def add_to_topic_set(topics: DataFrame, path: str, batch_id: int | None = None) -> int:
    """Add topics not yet in the set at ``path``; returns how many were added.

    The set is an append-only table of (topic, added_batch), partitioned by
    a hash bucket of the topic. Only the buckets of the incoming topics are
    read, so a batch with few new topics touches a small part of the set.
    Members already present are never written again, so repeating a batch
    adds nothing and no member is ever removed. ``added_batch`` records the
    batch that first added a member (NULL for members imported from
    elsewhere).
    """
    spark = topics.sparkSession
    count = _bucket_count(spark, path)
    candidates = (
        topics.select("topic")
        .where(F.col("topic").isNotNull())
        .distinct()
        .withColumn("bucket", topic_bucket(count))
        .persist()
    )
    try:
        buckets = [r["bucket"] for r in candidates.select("bucket").distinct().collect()]
        if not buckets:
            return 0
        current = (
            read_table(spark, path, TOPIC_SET_SCHEMA)
            .where(F.col("bucket").isin(buckets))
            .select("bucket", "topic")
        )
        added = (
            candidates.join(current, ["bucket", "topic"], "left_anti")
            .select("topic", F.lit(batch_id).cast("bigint").alias("added_batch"), F.lit(count).alias("buckets"), "bucket")
            .persist()
        )
        try:
            new = added.count()
            if new:
                # One file per touched bucket rather than one per task and bucket.
                added.repartition("bucket").write.mode("append").partitionBy("buckets", "bucket").parquet(path)
            return new
        finally:
            added.unpersist()
    finally:
        candidates.unpersist()


def import_topic_set(members: DataFrame, path: str) -> None:
    """Start the set at ``path`` from existing members (their added_batch is NULL).

    The number of buckets follows the number of members and stays with the set.
    """
    buckets = max(LEAST_BUCKETS, members.count() // MEMBERS_PER_BUCKET)
    rows = members.select("topic").distinct().select(
        "topic", F.lit(None).cast("bigint").alias("added_batch"), F.lit(buckets).alias("buckets"), topic_bucket(buckets).alias("bucket")
    )
    rows.repartition("bucket").write.mode("overwrite").partitionBy("buckets", "bucket").parquet(path)


def append_changes(changes: DataFrame, path: str, batch_id: int) -> bool:
    """Keep the rows an update-mode aggregate emitted for ``batch_id``.

    Replay-safe (the batch's partition is replaced). With running totals
    that never decrease, :func:`latest_totals` recovers the current totals.
    """
    return append_snapshot(changes, path, batch_id)


def latest_totals(
    spark: SparkSession, path: str, keys: Sequence[str], value: str = "times", columns: str = "topic string, times bigint"
) -> DataFrame:
    """Current totals from a changelog with these ``columns``: the largest value seen for each key."""
    changes = read_snapshots(spark, path, columns)
    return changes.groupBy(*keys).agg(F.max(value).alias(value))


class SlotState:
    """The latest small table a stream keeps between batches (a top N, a snapshot).

    Kept replay-safe in two slots: a batch reads the newest table written by
    an earlier batch and writes its own into the other slot, so a replayed
    batch still finds the table it started from, and each batch reads and
    writes a bounded amount however long the stream runs.
    """

    def __init__(self, path: str):
        self.path = path

    def previous(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> tuple[DataFrame, int]:
        """(newest table written before ``batch_id``, slot to write next)."""
        empty = spark.createDataFrame([], schema)
        if not table_exists(spark, self.path):
            return empty, 0
        stored = spark.read.parquet(self.path)
        marks = (
            stored.where(F.col(BATCH_COL) < int(batch_id))
            .groupBy("slot")
            .agg(F.max(BATCH_COL).alias("newest"))
            .collect()
        )
        if not marks:
            return empty, 0
        best = max(marks, key=lambda r: r["newest"])
        rows = stored.where((F.col("slot") == best["slot"]) & (F.col(BATCH_COL) == best["newest"]))
        return conform(rows, schema), 1 - best["slot"]

    def write(self, df: DataFrame, batch_id: int, slot: int) -> None:
        tagged = df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint")).withColumn(
            "slot", F.lit(int(slot))
        )
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(self.path)
        )


def preview_messages(batch: DataFrame, rows: int = 10) -> list[str | None]:
    """Up to ``rows`` messages of different records of a batch, as text.

    Only a few rows are read, and more only while copies leave the preview short.
    """
    asked = 2 * rows
    while True:
        taken = batch.select("rec_id", F.col("value").cast("string").alias("line")).limit(asked).collect()
        shown = list({r["rec_id"]: r["line"] for r in taken}.values())[:rows]
        if len(shown) == rows or len(taken) < asked:
            return shown
        asked *= 4
