"""One stream behind the whole dashboard: topic set, leaderboard, hour table and rejected records.

The feeds are read once and each record is remembered once. It yields tagged
keys (its topic, its hour, or why a job rejects it), whose running totals
share one state. After each batch the changed totals go to their tables:
new topics to the topic set, the top N to the leaderboard, hours to the hour
table and rejected records to the quarantine. All writes can be repeated, and
starting again on the same checkpoint resumes all of them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchboard.functions import lines as L
from searchboard.operators import quality
from searchboard.plans import jobs
from searchboard.session import state_on_disk
from searchboard.sinks import tables as sinks
from searchboard.streaming import running


@dataclass
class Dashboard:
    """Where the dashboard's tables lie. ``quarantine`` lists rejected records by id, with job and reason."""

    leaders: str
    topic_set: str
    hour_table: str
    quarantine: str
    checkpoint: str
    n: int = 20


def tagged_keys(line: Column) -> Column:
    """What a line counts for: an array of (kind, key, weight). A rejection's key is null until the record's id is put in."""
    reasons = quality.rejection_reasons(line)

    def entry(kind: str | Column, key: Column, weight: Column | int = 1) -> Column:
        kind, weight = (F.lit(x) if isinstance(x, (str, int)) else x for x in (kind, weight))
        return F.struct(kind.alias("kind"), key.alias("key"), weight.cast("bigint").alias("weight"))

    rejected = [F.when(reasons[job].isNotNull(), entry(F.concat(F.lit(f"rejected {job} "), reasons[job]), F.lit(None).cast("string"))) for job in ("topics", "hours_v2")]
    topic = F.when(L.topic_key(line).isNotNull(), entry("topic", L.topic_key(line)))
    hour = F.when(L.hour_key_v2(line).isNotNull(), entry("hour", L.hour_key_v2(line), L.hour_weight_v2(line)))
    return F.array_compact(F.array(topic, hour, *rejected))


def running_totals(records: DataFrame) -> DataFrame:
    """(kind, key, times, first_seen_at, batch_at) of all tagged keys since the stream started."""
    once = running.once_per_record(running.keyed_lines(records, tags=tagged_keys(F.col("line"))))
    keyed = once.select("rec_id", F.explode("tags").alias("tag"), F.current_timestamp().alias("seen_at"))
    key = F.coalesce("tag.key", F.col("rec_id").cast("string")).alias("key")
    totals = keyed.groupBy(F.col("tag.kind").alias("kind"), key).agg(F.sum("tag.weight").alias("times"), F.min("seen_at").alias("first_seen_at"))
    return totals.withColumn("batch_at", F.current_timestamp())


def topics_before(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """All running topic totals (topic, times) as the batch before ``batch_id`` left them in the state."""
    state = spark.read.format("statestore").option("operatorId", 0).option("batchId", batch_id - 1).load(checkpoint)
    return state.where("key.kind = 'topic'").select(F.col("key.key").alias("topic"), F.col("value.sum").alias("times"))


def start_dashboard(spark: SparkSession, records: DataFrame, board: Dashboard, trigger: dict = jobs.DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Start or resume the stream that keeps all of the dashboard's tables."""
    checkpoint = f"{board.checkpoint}/totals"
    publish_topics = jobs.topic_publisher(spark, jobs.TopicJob(board.leaders, board.topic_set, board.quarantine, board.checkpoint, board.n),
                                          lambda batch_id: topics_before(spark, checkpoint, batch_id))

    def publish(changed: DataFrame, batch_id: int) -> None:
        publish_topics(changed.where("kind = 'topic'").withColumnRenamed("key", "topic"), batch_id)
        sinks.upsert_hours(changed.where("kind = 'hour'").select(F.col("key").alias("hour"), "times"), board.hour_table)
        tag = F.split("kind", " ")
        rejected = changed.where("kind LIKE 'rejected %'").select(F.col("key").cast("bigint").alias("rec_id"), tag[1].alias("job"), tag[2].alias("reason"))
        sinks.append_snapshot(rejected, board.quarantine, batch_id)

    query = running_totals(records).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    with state_on_disk(spark):
        return [query.foreachBatch(jobs.each_batch(publish)).trigger(**trigger).start()]


def run_dashboard(
    spark: SparkSession, source: str, board: Dashboard, feeds: str | Iterable[str] = jobs.LIVE_FEEDS, batch_interval: str | None = "4 seconds",
) -> list[StreamingQuery]:
    """Start or resume the dashboard's stream from a landing folder or ``kafka://host:port``; None runs once over what has arrived."""
    return start_dashboard(spark, jobs.open_source(spark, source, feeds), board, jobs.trigger_every(batch_interval))


def figures(spark: SparkSession, board: Dashboard) -> DataFrame:
    """What the dashboard shows, as (report, label, value): the number of topics, the top N and the hours."""
    total = sinks.read_table(spark, board.topic_set, sinks.TOPIC_SET_SCHEMA).agg(F.count("*").alias("value"))
    rows = total.select(F.lit("total_topics").alias("report"), F.lit(None).cast("string").alias("label"), "value")
    for name, path, label in (("top_topics", board.leaders, "topic"), ("hour_topics", board.hour_table, "hour")):
        rows = rows.unionByName(sinks.stored_rows(spark, path).select(F.lit(name).alias("report"), F.col(label).alias("label"), F.col("times").cast("bigint").alias("value")))
    return rows
