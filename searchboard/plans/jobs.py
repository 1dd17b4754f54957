"""End-to-end streaming jobs: the topic job and both generations of the hour job.

Each job reads broker records as a stream, counts each record once, keeps
running totals in Spark's state store and publishes after every non-empty
micro-batch through a replay-safe sink. A second query on the same source
writes the records the job rejects to a quarantine table, with the reason.

Every job checkpoints its state and source progress under ``checkpoint``;
starting again on the same folder resumes where it stopped, and a new folder
starts from zero. A batch without data publishes nothing.

``trigger`` is passed to ``DataStreamWriter.trigger``: for a live job
``{"processingTime": "4 seconds"}``, for a scheduled run over whatever has
arrived ``{"availableNow": True}``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from searchboard.functions.lines import decode_value, event_time, hour_key_v1, hour_key_v2, hour_weight_v2
from searchboard.operators import quality, topics
from searchboard.session import state_on_disk
from searchboard.sinks import tables as sinks
from searchboard.sources.feeds import only_feeds, read_feed_stream, read_kafka_stream, utc_day
from searchboard.streaming import running

LIVE_FEEDS = ("search_log", "search_log_app")
DEFAULT_TRIGGER = {"processingTime": "4 seconds"}
BOARD_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("times", T.LongType()), T.StructField("size", T.IntegerType())]
)
HOURS_SCHEMA = T.StructType(
    [T.StructField("hour", T.StringType()), T.StructField("times", T.LongType())]
)


def each_batch(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` handler so the micro-batch is computed once.

    The handler may act on the batch several times (an emptiness test, then
    writes); caching keeps Spark from running the stateful plan again for
    each action.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def quarantine_query(
    records: DataFrame, job: str, path: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Append the records ``job`` rejects, with the reason, to the table at ``path``.

    Copies are dropped after rejecting, so only the ids of rejected records are remembered.
    """
    lines = records.select("rec_id", decode_value("value").alias("line"))
    rejected = quality.quarantine_for(lines, job, once_per=None, keys=("rec_id",)).dropDuplicates(["rec_id"])
    with state_on_disk(records.sparkSession):
        return (
            rejected.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .trigger(**trigger)
            .start()
        )


def merge_leaderboard(changed: DataFrame, previous: DataFrame, n: int) -> DataFrame:
    """The top ``n`` after a batch, from the previous top ``n`` and the changed totals.

    Exact because running totals never decrease and the order (times
    descending, then topic) is total: a topic outside the previous top ``n``
    whose total did not change is still beaten by all ``n`` of them.
    """
    both = previous.select("topic", "times").unionByName(changed.select("topic", "times"))
    best = both.groupBy("topic").agg(F.max("times").alias("times"))
    return topics.top_topics(best, n)


def totals_before(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """All running topic totals (topic, times) as the batch before ``batch_id`` left them in the query's state."""
    state = spark.read.format("statestore").option("operatorId", 0).option("batchId", batch_id - 1).load(checkpoint)
    return state.select("key.topic", F.col("value.count").alias("times")).where("times > 0")


@dataclass
class TopicJob:
    """Topic job outputs: the published top N, the seen-topic set, rejected records."""

    leaders: str
    topic_set: str
    quarantine: str
    checkpoint: str
    n: int = 20
    keep_history: bool = False

    @property
    def leaderboard_state(self) -> str:
        return f"{self.checkpoint}/leaderboard"

    @property
    def board_history(self) -> str:
        """Every batch's top N, by batch id (kept for audits and dashboards)."""
        return f"{self.checkpoint}/leaderboard_history"


def topic_publisher(spark: SparkSession, job: TopicJob, all_before: Callable[[int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A handler for changed topic totals, which grows the topic set and publishes the top N.

    ``all_before`` gives all topic totals as they were before a batch; it is asked only when N has grown.
    """
    state = sinks.SlotState(job.leaderboard_state)

    def publish(changed: DataFrame, batch_id: int) -> None:
        if changed.isEmpty():
            return
        sinks.add_to_topic_set(running.new_to_stream(changed), job.topic_set, batch_id)
        previous, slot = state.previous(spark, batch_id, BOARD_SCHEMA)
        kept_size = previous.select(F.max("size")).first()[0]
        if kept_size is not None and kept_size < job.n:
            previous = topics.top_topics(all_before(batch_id), job.n)
        board = merge_leaderboard(changed, previous, job.n).persist()
        try:
            state.write(board.withColumn("size", F.lit(job.n)), batch_id, slot)
            if job.keep_history:
                sinks.append_snapshot(board, job.board_history, batch_id)
            sinks.overwrite_table(board, job.leaders)
        finally:
            board.unpersist()

    return publish


def start_top_topics_job(
    spark: SparkSession, records: DataFrame, job: TopicJob, trigger: dict = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Stream topic totals; grow the topic set and publish the top N after each batch.

    Only topics new to the stream are checked against the stored topic set,
    and only in the hash buckets they fall in, so the set is not scanned
    every batch. The leaderboard is kept incrementally: each batch merges the totals it
    changed into the previous top N (kept in a two-slot state table under
    the checkpoint), so no batch re-ranks every topic. ``keep_history``
    also keeps every batch's top N. Idle batches leave both stores as they
    are. A job resumed with a larger N ranks all running totals once.
    """
    totals = running.running_topic_totals(running.topics_once(records), with_first_seen=True)
    publish = topic_publisher(spark, job, lambda batch_id: totals_before(spark, f"{job.checkpoint}/totals", batch_id))

    with state_on_disk(spark):
        main = (
            totals.writeStream.outputMode("update")
            .option("checkpointLocation", f"{job.checkpoint}/totals")
            .foreachBatch(each_batch(publish))
            .trigger(**trigger)
            .start()
        )
    return [main, quarantine_query(records, "topics", job.quarantine, job.checkpoint, trigger)]


@dataclass
class HourAppendJob:
    """First-generation hour job outputs: snapshot table and rejected records."""

    snapshots: str
    quarantine: str
    checkpoint: str

    @property
    def snapshot_state(self) -> str:
        return f"{self.checkpoint}/snapshot"


def start_hour_append_job(
    spark: SparkSession, records: DataFrame, job: HourAppendJob, trigger: dict = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Stream first-generation hour totals; append a full snapshot after each batch.

    The snapshot of batch b is the snapshot of the batch before it (kept in
    a two-slot state table under the checkpoint) with the totals batch b
    changed merged in, so no batch reads the growing snapshot table. A
    replayed batch replaces its own snapshot; an idle batch appends nothing.
    """
    keyed = running.once_per_record(running.keyed_lines(records, hour=hour_key_v1("line")).where("hour IS NOT NULL"))
    totals = keyed.groupBy("hour").agg(F.count("*").alias("times"))

    state = sinks.SlotState(job.snapshot_state)

    def append(changed: DataFrame, batch_id: int) -> None:
        if changed.isEmpty():
            return
        previous, slot = state.previous(spark, batch_id, HOURS_SCHEMA)
        both = previous.unionByName(changed.select("hour", "times"))
        snapshot = both.groupBy("hour").agg(F.max("times").alias("times")).persist()
        try:
            state.write(snapshot, batch_id, slot)
            sinks.append_snapshot(snapshot, job.snapshots, batch_id)
        finally:
            snapshot.unpersist()

    with state_on_disk(spark):
        main = (
            totals.writeStream.outputMode("update")
            .option("checkpointLocation", f"{job.checkpoint}/totals")
            .foreachBatch(each_batch(append))
            .trigger(**trigger)
            .start()
        )
    return [main, quarantine_query(records, "hours_v1", job.quarantine, job.checkpoint, trigger)]


@dataclass
class HourUpsertJob:
    """Second-generation hour job outputs: the shared hour table and rejected records."""

    hour_table: str
    quarantine: str
    checkpoint: str


def start_hour_upsert_job(
    spark: SparkSession, records: DataFrame, job: HourUpsertJob, trigger: dict = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Stream second-generation hour totals; upsert the changed totals after each batch.

    Only keys whose totals changed are emitted (update mode) and each is
    written as an absolute total, so repeating a batch changes nothing. A
    failed write fails the batch, which is then retried from the checkpoint.
    """
    keyed = running.keyed_lines(records, hour=hour_key_v2("line"), weight=hour_weight_v2("line")).where("hour IS NOT NULL")
    totals = running.once_per_record(keyed).groupBy("hour").agg(F.sum("weight").alias("times"))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        sinks.upsert_hours(changed, job.hour_table)

    with state_on_disk(spark):
        main = (
            totals.writeStream.outputMode("update")
            .option("checkpointLocation", f"{job.checkpoint}/totals")
            .foreachBatch(each_batch(upsert))
            .trigger(**trigger)
            .start()
        )
    return [main, quarantine_query(records, "hours_v2", job.quarantine, job.checkpoint, trigger)]


def start_archive_job(records: DataFrame, archive: str, checkpoint: str, trigger: dict) -> list[StreamingQuery]:
    """Land every record once, unchanged, in a Parquet archive partitioned by event day.

    Spark's file sink logs the files of each micro-batch, so a replayed batch
    adds nothing. Records are kept however late they arrive.
    """
    timed = running.once_per_record(records).withColumn("event_ts", event_time(decode_value("value"), "msg_ts"))
    dated = timed.withColumn("event_day", F.date_from_unix_date(utc_day("event_ts").cast("int")))
    query = dated.writeStream.format("parquet").partitionBy("event_day").option("checkpointLocation", checkpoint)
    with state_on_disk(records.sparkSession):
        return [query.trigger(**trigger).start(archive)]


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every query to finish (for ``availableNow`` runs); re-raise failures."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def open_source(spark: SparkSession, source: str, feeds: str | Iterable[str]) -> DataFrame:
    """Records of the listed feeds as a stream.

    ``source`` is a folder where records land as Parquet files, or
    ``kafka://host:port,host:port`` to subscribe to a broker.
    """
    if source.startswith("kafka://"):
        return read_kafka_stream(spark, source.removeprefix("kafka://"), feeds)
    return read_feed_stream(spark, source, feeds)


def run_top_topics(
    spark: SparkSession, source: str, checkpoint: str, leaders: str, topic_set: str, quarantine: str,
    feeds: str | Iterable[str] = LIVE_FEEDS, n: int = 20, batch_interval: str | None = "4 seconds",
) -> list[StreamingQuery]:
    """Start or resume the topic job. ``batch_interval`` None runs once over what has arrived and stops."""
    job = TopicJob(leaders, topic_set, quarantine, checkpoint, n)
    return start_top_topics_job(spark, open_source(spark, source, feeds), job, trigger_every(batch_interval))


def run_hour_append(
    spark: SparkSession, source: str, checkpoint: str, snapshots: str, quarantine: str,
    feeds: str | Iterable[str] = LIVE_FEEDS, batch_interval: str | None = "4 seconds",
) -> list[StreamingQuery]:
    """Start or resume the first-generation hour job."""
    job = HourAppendJob(snapshots, quarantine, checkpoint)
    return start_hour_append_job(spark, open_source(spark, source, feeds), job, trigger_every(batch_interval))


def run_hour_upsert(
    spark: SparkSession, source: str, checkpoint: str, hour_table: str, quarantine: str,
    feeds: str | Iterable[str] = LIVE_FEEDS, batch_interval: str | None = "4 seconds",
) -> list[StreamingQuery]:
    """Start or resume the second-generation hour job."""
    job = HourUpsertJob(hour_table, quarantine, checkpoint)
    return start_hour_upsert_job(spark, open_source(spark, source, feeds), job, trigger_every(batch_interval))


def run_archive(
    spark: SparkSession, source: str, checkpoint: str, archive: str,
    feeds: str | Iterable[str] = LIVE_FEEDS, batch_interval: str | None = "1 minute",
) -> list[StreamingQuery]:
    """Start or resume the archive job."""
    return start_archive_job(open_source(spark, source, feeds), archive, checkpoint, trigger_every(batch_interval))


def trigger_every(batch_interval: str | None) -> dict:
    return {"availableNow": True} if batch_interval is None else {"processingTime": batch_interval}


__all__ = [
    "HourAppendJob",
    "HourUpsertJob",
    "LIVE_FEEDS",
    "TopicJob",
    "await_all",
    "each_batch",
    "merge_leaderboard",
    "only_feeds",
    "quarantine_query",
    "run_archive",
    "run_hour_append",
    "run_hour_upsert",
    "run_top_topics",
    "start_archive_job",
    "start_hour_append_job",
    "start_hour_upsert_job",
    "start_top_topics_job",
    "topic_publisher",
    "trigger_every",
]
