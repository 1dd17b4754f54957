"""Runs of the streaming jobs and sinks over a data folder.

Each function replays the folder's stored feed records through a job or a
sink in a new run folder under the session's checkpoint folder, one UTC day
per micro-batch, and returns the table the run leaves behind as a lazy
DataFrame. They serve to rebuild result tables from an archive and to
check that a stream gives what a batch over the same records gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchboard.functions import lines as L
from searchboard.operators import hours, topics
from searchboard.plans import backfill, dashboard, jobs, tables
from searchboard.plans.batch import LEADERBOARD_SIZE
from searchboard.session import run_folder, state_on_disk
from searchboard.sinks import external
from searchboard.sinks import tables as sinks
from searchboard.sources.feeds import SOURCE_RECORD_KEY, only_feeds
from searchboard.streaming import offsets, running
from searchboard.streaming.replay import DayReplay

AVAILABLE_NOW = {"availableNow": True}


def _replay(spark: SparkSession, folder: str, name: str) -> tuple[str, DayReplay]:
    run = run_folder(spark, name)
    return run, DayReplay(tables.feed_records(spark, folder), f"{run}/landing")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def _changelog_query(
    changes: DataFrame, path: str, checkpoint: str, mode: str = "update"
) -> StreamingQuery:
    """Keep every batch's emitted rows in a changelog table, by batch id."""
    with state_on_disk(changes.sparkSession):
        return (
            changes.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(jobs.each_batch(lambda df, batch_id: sinks.append_changes(df, path, batch_id)))
            .trigger(**AVAILABLE_NOW)
            .start()
        )


def _streamed_totals(spark: SparkSession, folder: str, name: str, totals_of, keys: list[str], keep=()) -> DataFrame:
    """Final totals of a stream that reads the stored records where they are."""
    run = run_folder(spark, name)
    records = tables.feed_record_stream(spark, folder)
    totals = totals_of(running.stream_lines(records, None, *keep))
    jobs.await_all([_changelog_query(totals, f"{run}/changes", f"{run}/checkpoint")])
    return sinks.latest_totals(spark, f"{run}/changes", keys, columns=_ddl(totals))


# Running totals -----------------------------------------------------------------

def streamed_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running views per topic after the whole stream (changed topics kept per batch)."""
    return _streamed_totals(spark, folder, "topic-totals", running.running_topic_totals, ["topic"])


def streamed_hour_totals_v1(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed_totals(spark, folder, "hours-v1", running.running_hour_totals_v1, ["hour"])


def streamed_hour_totals_v2(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed_totals(spark, folder, "hours-v2", running.running_hour_totals_v2, ["hour"])


def streamed_hourly_topic_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Views per topic in one-hour windows of record time, late records included."""
    return _streamed_totals(
        spark,
        folder,
        "hourly-windows",
        running.hourly_topic_windows,
        ["window_start", "topic"],
        keep=("msg_ts",),
    ).select("window_start", "topic", "times")


def streamed_windows_with_late_drop(spark: SparkSession, folder: str, lateness: str = "2 hours") -> DataFrame:
    """Hourly topic windows under a watermark of ``lateness``, emitted once final.

    Records later than the watermark are dropped and closed windows leave the
    state, as in a live job with bounded state; windows still open when the
    stream ends are not emitted.
    """
    run, replay = _replay(spark, folder, "late-drop")
    out, checkpoint = f"{run}/windows", f"{run}/checkpoint"

    def once() -> None:
        lines = running.stream_lines(replay.stream(), lateness, "msg_ts")
        query = (
            running.hourly_topic_windows(lines)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .trigger(**AVAILABLE_NOW)
            .start()
        )
        jobs.await_all([query])

    replay.run(replay.days(), once)
    return sinks.read_table(spark, out, "window_start timestamp, topic string, times bigint")


def archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """The archive after all stored records have been streamed into it."""
    run = run_folder(spark, "archive")
    records = tables.feed_record_stream(spark, folder)
    jobs.await_all(jobs.start_archive_job(records, f"{run}/records", f"{run}/checkpoint", AVAILABLE_NOW))
    return sinks.read_table(spark, f"{run}/records", f"{_ddl(records)}, event_ts timestamp, event_day date")


# Subscriptions and previews -----------------------------------------------------

def subscribed_feed_records(spark: SparkSession, folder: str, feeds: str = "search_log,search_log_app") -> DataFrame:
    """The listed feeds as one stream, each source record once, all columns kept."""
    run = run_folder(spark, "subscribe")
    distinct = only_feeds(tables.feed_record_stream(spark, folder), feeds).dropDuplicates(SOURCE_RECORD_KEY)
    query = (
        distinct.select(*SOURCE_RECORD_KEY, "msg_ts", "msg_key", "value")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{run}/records")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    jobs.await_all([query])
    return spark.read.parquet(f"{run}/records")


def previewed_batches(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """Up to ``rows`` raw messages of each micro-batch, for inspection; nothing is stored."""
    run, replay = _replay(spark, folder, "preview")
    shown: list[tuple[int, str | None]] = []

    def once() -> None:
        query = (
            replay.stream()
            .writeStream.option("checkpointLocation", f"{run}/checkpoint")
            .foreachBatch(lambda batch, batch_id: shown.extend((batch_id, line) for line in sinks.preview_messages(batch, rows)))
            .trigger(**AVAILABLE_NOW)
            .start()
        )
        jobs.await_all([query])

    replay.run(replay.days(), once)
    return spark.createDataFrame(shown, "batch_id bigint, line string")


# Topic set ----------------------------------------------------------------------

def streamed_distinct_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct topics seen so far, after every batch."""
    run, replay = _replay(spark, folder, "distinct-topics")
    out, checkpoint = f"{run}/counts", f"{run}/checkpoint"

    def once() -> None:
        lines = running.stream_lines(replay.stream())
        jobs.await_all([_changelog_query(running.distinct_topic_total(lines), out, checkpoint, "complete")])

    replay.run(replay.days(), once)
    return sinks.read_snapshots(spark, out, "total_topics bigint").select("batch_id", F.col("total_topics").cast("bigint"))


def streamed_new_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics each batch adds to the stored seen-topic set: (batch_id, topic)."""
    run, replay = _replay(spark, folder, "new-topics")
    topic_set, checkpoint = f"{run}/topic_set", f"{run}/checkpoint"
    sinks.import_topic_set(tables.seen_topics(spark, folder), topic_set)

    def add(batch: DataFrame, batch_id: int) -> None:
        sinks.add_to_topic_set(batch, topic_set, batch_id)

    def once() -> None:
        topics_seen = replay.stream().select(L.topic_key(F.col("value").cast("string")).alias("topic"))
        query = (
            topics_seen.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(jobs.each_batch(add))
            .trigger(**AVAILABLE_NOW)
            .start()
        )
        jobs.await_all([query])

    replay.run(replay.days(), once)
    members = sinks.read_table(spark, topic_set, sinks.TOPIC_SET_SCHEMA)
    return members.where(F.col("added_batch").isNotNull()).select(
        F.col("added_batch").alias("batch_id"), "topic"
    )


# Leaderboards -------------------------------------------------------------------

def _topic_job(spark: SparkSession, folder: str, name: str, keep_history: bool = False) -> tuple[DayReplay, jobs.TopicJob]:
    run, replay = _replay(spark, folder, name)
    replay.run_folder = run
    job = jobs.TopicJob(
        leaders=f"{run}/leaders",
        topic_set=f"{run}/topic_set",
        quarantine=f"{run}/quarantine",
        checkpoint=f"{run}/checkpoint",
        n=LEADERBOARD_SIZE,
        keep_history=keep_history,
    )
    sinks.store_rows(tables.topic_leaders(spark, folder), job.leaders)
    sinks.import_topic_set(tables.seen_topics(spark, folder), job.topic_set)
    return replay, job


def _run_topic_job(replay: DayReplay, job: jobs.TopicJob, feeds=None):
    def once() -> None:
        stream = replay.stream() if feeds is None else only_feeds(replay.stream(), feeds)
        jobs.await_all(jobs.start_top_topics_job(replay.spark, stream, job, AVAILABLE_NOW))

    return once


def streamed_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """The top 20 after every batch, kept incrementally: (batch_id, rank, topic, times)."""
    replay, job = _topic_job(spark, folder, "leaderboard", keep_history=True)
    replay.run(replay.days(), _run_topic_job(replay, job))
    boards = sinks.read_snapshots(spark, job.board_history, "topic string, times bigint")
    order = Window.partitionBy("batch_id").orderBy(F.desc("times"), F.asc("topic"))
    return boards.select(
        "batch_id", F.row_number().over(order).cast("int").alias("rank"), "topic", "times"
    )


def top_topics_job_run(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard table after the topic job has read the live feeds."""
    replay, job = _topic_job(spark, folder, "topic-job")
    replay.run(replay.days(), _run_topic_job(replay, job, jobs.LIVE_FEEDS))
    return sinks.stored_rows(spark, job.leaders)


def leaderboard_across_idle_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The stored leaderboard after each of 15 triggers, every other one without data.

    Trigger 0 shows the table as given; empty triggers must leave it as it
    was. Rows: (trigger_id, topic, times).
    """
    replay, job = _topic_job(spark, folder, "idle-batches")
    history = f"{replay.run_folder}/store_history"
    once = _run_topic_job(replay, job)
    days = replay.days()
    for trigger_id in range(2 * len(days) + 1):
        if trigger_id % 2 == 0:
            replay.land_nothing()
        else:
            replay.land_day(days[(trigger_id - 1) // 2])
        once()
        stored = sinks.materialize(sinks.stored_rows(spark, job.leaders))
        sinks.append_snapshot(stored, history, trigger_id)
    return sinks.read_snapshots(spark, history, "topic string, times bigint").select(
        F.col("batch_id").alias("trigger_id"), "topic", F.col("times").cast("bigint")
    )


def resumed_topic_totals(spark: SparkSession, folder: str, stop_after: int = 2) -> DataFrame:
    """Topic totals from a job stopped after batch ``stop_after`` and resumed from its checkpoint."""
    run, replay = _replay(spark, folder, "resume-topics")
    changelog, checkpoint = f"{run}/changes", f"{run}/checkpoint"
    days = replay.days()

    def start() -> list[StreamingQuery]:
        lines = running.stream_lines(replay.stream())
        return [_changelog_query(running.running_topic_totals(lines), changelog, checkpoint)]

    for phase in (days[: stop_after + 1], days[stop_after + 1:]):
        for day in phase:
            replay.land_day(day)
            jobs.await_all(start())
    return sinks.latest_totals(spark, changelog, ["topic"])


# Dashboard ----------------------------------------------------------------------

def dashboard_figures(spark: SparkSession, folder: str, batches: int | None = None) -> DataFrame:
    """The figures shown after one stream over the live feeds has kept all of the dashboard's tables.

    With ``batches``, days are landed in so many steps and the job is stopped and resumed after each.
    """
    run, replay = _replay(spark, folder, "dashboard")
    board = dashboard.Dashboard(f"{run}/leaders", f"{run}/topic_set", f"{run}/hours", f"{run}/quarantine", f"{run}/checkpoint", LEADERBOARD_SIZE)
    sinks.store_rows(tables.topic_leaders(spark, folder), board.leaders)
    sinks.store_rows(tables.hour_store(spark, folder), board.hour_table)
    sinks.import_topic_set(tables.seen_topics(spark, folder), board.topic_set)

    def once(records: DataFrame) -> None:
        jobs.await_all(dashboard.start_dashboard(spark, only_feeds(records, jobs.LIVE_FEEDS), board, AVAILABLE_NOW))

    if batches is None:
        once(tables.feed_record_stream(spark, folder))
    else:
        replay.run(replay.days()[:batches], lambda: once(replay.stream()))
    return dashboard.figures(spark, board)


def daily_feed_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, feed and partition: records delivered for the first time, copies, and offsets still missing."""
    run, replay = _replay(spark, folder, "feed-delivery")

    def once() -> None:
        jobs.await_all([_changelog_query(offsets.running_offsets(replay.stream()), f"{run}/changes", f"{run}/checkpoint")])

    replay.run(replay.days(), once)
    report = offsets.delivery_report(sinks.read_snapshots(spark, f"{run}/changes", offsets.CHANGES))
    day = F.date_add(F.date_from_unix_date(F.lit(replay.origin)), F.col("batch_id").cast("int"))
    return report.select(day.alias("day"), "feed", "part_idx", "records", "redelivered", "missing")


def topic_totals_after_backfill(spark: SparkSession, folder: str, cut: str = "2026-03-06 00:00:00") -> DataFrame:
    """Topic totals of a live job that starts from the log files' totals before ``cut`` (UTC)."""
    run = run_folder(spark, "after-backfill")
    lines, records = tables.log_lines(spark, folder), tables.feed_record_stream(spark, folder)
    # Started twice on one checkpoint, as after a stop.
    for _ in range(2):
        jobs.await_all(backfill.start_after_backfill(lines, records, cut, f"{run}/totals", f"{run}/quarantine", f"{run}/checkpoint", AVAILABLE_NOW))
    return sinks.latest_totals(spark, f"{run}/totals", ["topic"])


# Hour jobs ----------------------------------------------------------------------

def hour_append_job_run(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of first-generation hour totals after each batch of the live feeds."""
    run, replay = _replay(spark, folder, "hour-append")
    job = jobs.HourAppendJob(f"{run}/snapshots", f"{run}/quarantine", f"{run}/checkpoint")

    def once() -> None:
        stream = only_feeds(replay.stream(), jobs.LIVE_FEEDS)
        jobs.await_all(jobs.start_hour_append_job(spark, stream, job, AVAILABLE_NOW))

    replay.run(replay.days(), once)
    return sinks.read_snapshots(spark, job.snapshots, "hour string, times bigint").select("batch_id", "hour", "times")


def _hour_upsert(spark: SparkSession, folder: str, name: str, stop_after: int | None = None) -> DataFrame:
    run, replay = _replay(spark, folder, name)
    job = jobs.HourUpsertJob(f"{run}/hour_table", f"{run}/quarantine", f"{run}/checkpoint")
    sinks.store_rows(tables.hour_store(spark, folder), job.hour_table)

    def once() -> None:
        stream = only_feeds(replay.stream(), jobs.LIVE_FEEDS)
        jobs.await_all(jobs.start_hour_upsert_job(spark, stream, job, AVAILABLE_NOW))

    days = replay.days()
    phases = [days] if stop_after is None else [days[: stop_after + 1], days[stop_after + 1:]]
    for phase in phases:
        replay.run(phase, once)
    return sinks.stored_rows(spark, job.hour_table)


def hour_upsert_job_run(spark: SparkSession, folder: str) -> DataFrame:
    """The stored hour table after the second-generation hour job has read the live feeds."""
    return _hour_upsert(spark, folder, "hour-upsert")


def resumed_hour_upsert(spark: SparkSession, folder: str, stop_after: int = 2) -> DataFrame:
    """The hour table after the hour job was stopped after batch ``stop_after`` and resumed."""
    return _hour_upsert(spark, folder, "resume-hours", stop_after)


# Sinks applied twice ------------------------------------------------------------

def leaders_overwritten_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The stored leaderboard after writing the current top 20 over it, twice."""
    target = f"{run_folder(spark, 'overwrite-leaders')}/leaders"
    sinks.store_rows(tables.topic_leaders(spark, folder), target)
    fresh = topics.top_topics(topics.topic_counts(tables.record_lines(spark, folder)), LEADERBOARD_SIZE)
    for _ in range(2):
        sinks.overwrite_table(fresh, target)
    return sinks.stored_rows(spark, target)


def hour_store_upserted_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The stored hour table after upserting all second-generation totals, twice."""
    target = f"{run_folder(spark, 'upsert-hours')}/hour_table"
    sinks.store_rows(tables.hour_store(spark, folder), target)
    totals = sinks.materialize(hours.hour_counts_v2(tables.record_lines(spark, folder)))
    for _ in range(2):
        sinks.upsert_hours(totals, target)
    return sinks.stored_rows(spark, target)


def topic_set_grown_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The seen-topic set after adding every topic in the records, twice."""
    target = f"{run_folder(spark, 'seen-topics')}/topic_set"
    sinks.import_topic_set(tables.seen_topics(spark, folder), target)
    seen = topics.distinct_topics(tables.record_lines(spark, folder))
    for _ in range(2):
        sinks.add_to_topic_set(seen, target)
    return sinks.read_table(spark, target, sinks.TOPIC_SET_SCHEMA).select("topic")


def topic_set_pushed(spark: SparkSession, folder: str) -> DataFrame:
    """A set outside Spark that held the seen topics, after every topic in the records was added through its client."""
    target = run_folder(spark, "pushed-topics")

    def connect() -> external.SetClient:
        return external.FolderSet(target)

    external.add_members(tables.seen_topics(spark, folder), connect)
    external.add_members(topics.distinct_topics(tables.record_lines(spark, folder)), connect)
    return sinks.read_table(spark, target, "topic string").distinct()


def hour_snapshots_appended_twice(spark: SparkSession, folder: str) -> DataFrame:
    """First-generation hour snapshots after each day-long batch, each batch written twice.

    Counts per (day, hour) are computed once; the snapshot of day b sums
    days 0 to b, so no batch re-reads the records.
    """
    target = f"{run_folder(spark, 'hour-snapshots')}/snapshots"
    replay = DayReplay(tables.feed_records(spark, folder), "")
    lines = tables.record_lines(spark, folder, "msg_ts")
    keyed = lines.select(
        "rec_id", replay.day_index().alias("day"), L.hour_key_v1("line").alias("hour")
    ).distinct()
    daily = sinks.materialize(
        keyed.where(F.col("hour").isNotNull()).groupBy("day", "hour").agg(F.count("*").alias("times"))
    )
    for day in replay.days():
        snapshot = daily.where(F.col("day") <= day).groupBy("hour").agg(F.sum("times").alias("times"))
        for _ in range(2):
            sinks.append_snapshot(snapshot, target, day)
    return sinks.read_snapshots(spark, target, "hour string, times bigint").select("batch_id", "hour", F.col("times").cast("bigint"))


# Backfills ----------------------------------------------------------------------

def backfilled_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Topic totals written by a backfill over the collected log lines."""
    run = run_folder(spark, "backfill-topics")
    return backfill.backfill_topics(tables.log_lines(spark, folder), f"{run}/totals", f"{run}/quarantine")


def backfilled_hour_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Second-generation hour totals written by a backfill over the collected log lines."""
    run = run_folder(spark, "backfill-hours")
    return backfill.backfill_hours(tables.log_lines(spark, folder), f"{run}/totals", f"{run}/quarantine")
