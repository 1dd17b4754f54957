"""The three jobs started, stopped and resumed from their start arguments, over made-up records that arrive late or twice."""

import datetime as dt
import tempfile

import pytest

from searchboard.functions import lines as L
from searchboard.plans import jobs
from searchboard.sinks import tables as sinks
from searchboard.sources.feeds import FEED_RECORD_SCHEMA

NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)


def _land(spark, folder, records):
    """Records as (id, hours after noon, topic)."""
    rows = [
        (i, "search_log", 0, i, NOON + dt.timedelta(hours=h), None, f"0{i % 3}:00:00\tu\t{topic}\t1\t1\tx".encode())
        for i, h, topic in records
    ]
    spark.createDataFrame(rows, FEED_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="searchboard-test-")


def test_topic_job_counts_late_records_once_and_grows_its_board(spark, folder):
    def once(n):
        jobs.await_all(jobs.run_top_topics(
            spark, f"{folder}/landing", f"{folder}/checkpoint", f"{folder}/leaders", f"{folder}/topics", f"{folder}/bad", n=n, batch_interval=None))
        return sorted((r["topic"], r["times"]) for r in sinks.stored_rows(spark, f"{folder}/leaders").collect())

    _land(spark, folder, [(1, 0, "a"), (2, 0, "a"), (3, 0, "a"), (4, 0, "b"), (5, 0, "b"), (6, 0, "c")])
    assert once(2) == [("a", 3), ("b", 2)]
    # Three days late, and a copy delivered 30 hours after its record.
    _land(spark, folder, [(7, 30, "b"), (8, -72, "a"), (1, 0, "a")])
    assert once(3) == [("a", 4), ("b", 3), ("c", 1)]


def test_hour_jobs_resume(spark, folder):
    def once():
        started = jobs.run_hour_append(spark, f"{folder}/landing", f"{folder}/c1", f"{folder}/snapshots", f"{folder}/bad1", batch_interval=None)
        started += jobs.run_hour_upsert(spark, f"{folder}/landing", f"{folder}/c2", f"{folder}/hours", f"{folder}/bad2", batch_interval=None)
        jobs.await_all(started)

    _land(spark, folder, [(1, 0, "a"), (2, 0, "a")])
    once()
    _land(spark, folder, [(4, 40, "a"), (5, -72, "b"), (2, 0, "a")])
    once()
    want = [("01", 2), ("02", 2)]
    assert sorted(tuple(r) for r in sinks.stored_rows(spark, f"{folder}/hours").collect()) == want
    last = sinks.read_snapshots(spark, f"{folder}/snapshots", "hour string, times bigint").where("batch_id = 1")
    assert sorted((r["hour"], r["times"]) for r in last.collect()) == want


def test_archive_keeps_each_record_once_by_event_day(spark, folder):
    def once():
        jobs.await_all(jobs.run_archive(spark, f"{folder}/landing", f"{folder}/checkpoint", f"{folder}/archive", batch_interval=None))
        return sorted((r["rec_id"], r["event_ts"].hour, r["event_day"].day) for r in spark.read.parquet(f"{folder}/archive").collect())

    _land(spark, folder, [(1, 0, "a"), (2, -11, "a")])
    assert once() == [(1, 1, 5), (2, 2, 4)] == once()
    _land(spark, folder, [(3, -72, "b"), (1, 0, "a")])
    assert once() == [(1, 1, 5), (2, 2, 4), (3, 0, 2)]


def test_null_line_has_no_fields_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        row = spark.sql("SELECT CAST(NULL AS STRING) AS line").select(L.field_count("line").alias("n")).first()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert row["n"] is None
