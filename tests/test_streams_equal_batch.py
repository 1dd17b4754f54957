"""Streaming runs, replayed one UTC day per micro-batch, equal batch answers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import _norm, diff, duckdb_over, duckdb_rows, spark_rows
from searchboard.functions import lines as L
from searchboard.operators import hours, stores, topics
from searchboard.plans import batch, jobs, runs, runs_sql, tables
from searchboard.sources.feeds import only_feeds
from searchboard.streaming.replay import DayReplay


@pytest.fixture(scope="module")
def folder(sf0001):
    return sf0001


class _Runs:
    """Each run's result, computed once per module and shared by the tests."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.rows = spark, folder, {}

    def __call__(self, name):
        if name not in self.rows:
            self.rows[name] = getattr(runs, name)(self.spark, self.folder).collect()
        return self.rows[name]


@pytest.fixture(scope="module")
def ran(spark, folder):
    return _Runs(spark, folder)


RUN_SQL = sorted(
    (name[: -len("_SQL")].lower(), getattr(runs_sql, name)) for name in dir(runs_sql) if name.endswith("_SQL")
)


@pytest.mark.parametrize("name,sql", RUN_SQL, ids=[p[0] for p in RUN_SQL])
def test_run_equals_sql(ran, folder, name, sql):
    got = Counter(tuple(_norm(v) for v in row) for row in ran(name))
    want = duckdb_rows(duckdb_over(folder), sql)
    assert got == want, diff(got, want)


@pytest.fixture(scope="module")
def daily(spark, folder):
    """Batch topic counts per day, from which the expected per-batch answers follow."""
    return [(r["batch_id"], r["topic"], r["times"]) for r in batch.daily_batch_topic_totals(spark, folder).collect()]


def _rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _top(counts: Counter, n=20):
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:n]


def _cumulative(daily, upto):
    c = Counter()
    for b, topic, times in daily:
        if b <= upto:
            c[topic] += times
    return c


def _live_lines(spark, folder):
    recs = only_feeds(tables.feed_records(spark, folder), jobs.LIVE_FEEDS)
    return recs.select("rec_id", F.col("value").cast("string").alias("line"), "msg_ts")


def test_topic_totals(spark, folder, ran):
    got, want = _rows(ran("streamed_topic_totals")), spark_rows(batch.topic_totals(spark, folder))
    assert got == want, diff(got, want)


def test_hour_totals_both_generations(spark, folder, ran):
    for streamed, batched in (
        ("streamed_hour_totals_v1", batch.hour_totals_v1),
        ("streamed_hour_totals_v2", batch.hour_totals_v2),
    ):
        got, want = _rows(ran(streamed)), spark_rows(batched(spark, folder))
        assert got == want, diff(got, want)


def test_hourly_windows_count_late_records(spark, folder, ran):
    lines = tables.record_lines(spark, folder, "msg_ts")
    topic = L.topic_key("line")
    want = spark_rows(
        lines.select("rec_id", F.date_trunc("hour", "msg_ts").alias("window_start"), topic.alias("topic"))
        .dropDuplicates(["rec_id"])
        .where(F.col("topic").isNotNull())
        .groupBy("window_start", "topic")
        .agg(F.count("*").alias("times"))
    )
    got = _rows(ran("streamed_hourly_topic_windows"))
    assert got == want, diff(got, want)


def test_late_drop_windows_are_bounded_by_full_windows(ran):
    full = {(r[0], r[1]): r[2] for r in ran("streamed_hourly_topic_windows")}
    dropped = ran("streamed_windows_with_late_drop")
    assert dropped
    for w, topic, times in dropped:
        assert 0 < times <= full[(w, topic)]


def test_distinct_topic_counts_grow_to_exact(spark, folder, daily, ran):
    rows = sorted(ran("streamed_distinct_topic_counts"))
    exact = batch.topic_set_size(spark, folder).first()["total_topics"]
    assert [r["batch_id"] for r in rows] == list(range(len(rows)))
    for r in rows:
        assert r["total_topics"] == len(_cumulative(daily, r["batch_id"]))
    assert rows[-1]["total_topics"] == exact


def test_new_topics_complete_the_set(spark, folder, ran):
    added = ran("streamed_new_topics")
    seen = {r["topic"] for r in tables.seen_topics(spark, folder).collect()}
    grown = {r["topic"] for r in ran("topic_set_grown_twice")}
    names = [r["topic"] for r in added]
    assert len(names) == len(set(names))
    assert seen.isdisjoint(names)
    assert seen | set(names) == grown


def test_leaderboard_after_every_batch(daily, ran):
    rows = ran("streamed_leaderboards")
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_id"], []).append((r["rank"], r["topic"], r["times"]))
    for b, board in by_batch.items():
        want = [(i + 1, t, n) for i, (t, n) in enumerate(_top(_cumulative(daily, b)))]
        assert sorted(board) == want


def test_top_topics_job_publishes_live_feed_top_20(spark, folder, ran):
    want = [(t, n) for t, n in _top(Counter({r["topic"]: r["times"] for r in topics.topic_counts(_live_lines(spark, folder)).collect()}))]
    got = ran("top_topics_job_run")
    assert sorted((r["topic"], r["times"]) for r in got) == sorted(want)


def test_idle_triggers_leave_the_store(spark, folder, daily, ran):
    rows = ran("leaderboard_across_idle_batches")
    by_trigger = {}
    for r in rows:
        by_trigger.setdefault(r["trigger_id"], set()).add((r["topic"], r["times"]))
    start = {(r["topic"], r["times"]) for r in tables.topic_leaders(spark, folder).collect()}
    assert by_trigger[0] == start
    for t in range(1, max(by_trigger) + 1):
        if t % 2 == 0:
            assert by_trigger[t] == by_trigger[t - 1]
        else:
            assert by_trigger[t] == set(_top(_cumulative(daily, (t - 1) // 2)))


def test_resume_equals_uninterrupted(spark, folder, ran):
    got, want = _rows(ran("resumed_topic_totals")), spark_rows(batch.topic_totals(spark, folder))
    assert got == want, diff(got, want)


def test_hour_upsert_job_and_resume(spark, folder, ran):
    totals = hours.hour_counts_v2(_live_lines(spark, folder))
    want = spark_rows(stores.upserted_hour_store(tables.hour_store(spark, folder), totals))
    for run in ("hour_upsert_job_run", "resumed_hour_upsert"):
        got = _rows(ran(run))
        assert got == want, diff(got, want)


def test_hour_append_job_snapshots(spark, folder, ran):
    lines = _live_lines(spark, folder)
    replay = DayReplay(tables.feed_records(spark, folder), "")
    keyed = lines.select("rec_id", replay.day_index().alias("day"), L.hour_key_v1("line").alias("hour")).dropDuplicates(["rec_id"])
    per_day = [(r["day"], r["hour"]) for r in keyed.where(F.col("hour").isNotNull()).collect()]
    want = Counter()
    for b in sorted({d for d, _ in per_day}):
        snap = Counter(h for d, h in per_day if d <= b)
        for h, n in snap.items():
            want[(b, h, n)] += 1
    got = Counter(tuple(r) for r in ran("hour_append_job_run"))
    assert got == want


def test_subscription_delivers_each_source_record_once(spark, folder, ran):
    recs = only_feeds(tables.feed_records(spark, folder), jobs.LIVE_FEEDS)
    want = spark_rows(recs.select("feed", "part_idx", "msg_offset", "msg_ts", "msg_key", "value").distinct())
    got = _rows(ran("subscribed_feed_records"))
    assert got == want, diff(got, want)


def test_preview_shows_up_to_ten_distinct_records_per_batch(spark, folder, ran):
    rows = ran("previewed_batches")
    recs = tables.record_lines(spark, folder, "msg_ts")
    replay = DayReplay(tables.feed_records(spark, folder), "")
    per_day = Counter(r["d"] for r in recs.dropDuplicates(["rec_id"]).select(replay.day_index().alias("d")).collect())
    shown = Counter(r["batch_id"] for r in rows)
    assert shown == Counter({d: min(10, n) for d, n in per_day.items()})
