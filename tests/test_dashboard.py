"""The dashboard's one stream, spans of days, and an external topic set."""

import sqlite3
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_over, duckdb_rows, spark_rows
from searchboard.operators import quality
from searchboard.plans import batch, jobs, runs, runs_sql, tables
from searchboard.sinks import external
from searchboard.sinks import tables as sinks
from searchboard.sources.feeds import only_feeds


def test_stopped_and_resumed_dashboard_equals_one_run(spark, sf0001):
    assert spark_rows(runs.dashboard_figures(spark, sf0001, batches=7)) == spark_rows(runs.dashboard_figures(spark, sf0001))


def test_dashboard_lists_each_rejected_record_once(spark, sf0001, monkeypatch):
    boards = []
    figures = runs.dashboard.figures
    monkeypatch.setattr(runs.dashboard, "figures", lambda spark, board: boards.append(board) or figures(spark, board))
    runs.dashboard_figures(spark, sf0001, batches=3)
    runs.dashboard_figures(spark, sf0001)
    got = sinks.read_snapshots(spark, boards[1].quarantine, "rec_id bigint, job string, reason string").select("rec_id", "job", "reason")
    lines = only_feeds(tables.feed_records(spark, sf0001), jobs.LIVE_FEEDS).select("rec_id", F.col("value").cast("string").alias("line"))
    assert spark_rows(got) == spark_rows(quality.quarantine(lines).where("job <> 'hours_v1'").select("rec_id", "job", "reason"))


def test_leaders_of_spans_stay_within_the_stated_error(spark, sf001):
    lines = tables.record_lines(spark, sf001, "msg_ts").distinct()
    daily = defaultdict(Counter)
    for r in lines.select(F.to_date("msg_ts").alias("day"), batch.L.topic_key("line").alias("topic")).where("topic IS NOT NULL").collect():
        daily[r["day"]][r["topic"]] += 1
    got = defaultdict(dict)
    for r in batch.leaders_of_spans(spark, sf001).collect():
        got[r["first_day"], r["last_day"]][r["topic"]] = r["times"]
    days = sorted(daily)
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), listed in got.items():
        true = sum((daily[d] for d in days if first <= d <= last), Counter())
        views, twentieth = true.total(), sorted(true.values(), reverse=True)[:20][-1]
        assert len(listed) == min(20, len(true))
        assert all(abs(times - true[topic]) <= 0.001 * views and true[topic] >= twentieth - 0.002 * views for topic, times in listed.items())
        assert all(topic in listed for topic, times in true.items() if times > twentieth + 0.002 * views)


def _file_set():
    """The class of a client, defined here so that tasks get its code and not a reference to this module."""
    class FileSet:
        """A set in a database file, made up for the test; its first connection fails halfway."""

        def __init__(self, path: str, fail_once: str | None = None):
            self.db, self.fail_once = sqlite3.connect(path, timeout=60), fail_once
            self.db.execute("CREATE TABLE IF NOT EXISTS members (topic TEXT PRIMARY KEY)")

        def add(self, members: list[str]) -> None:
            if self.fail_once:
                members = members[: len(members) // 2]
            self.db.executemany("INSERT OR IGNORE INTO members VALUES (?)", [(m,) for m in members])
            self.db.commit()
            if self.fail_once:
                raise ConnectionError("lost")

        def close(self) -> None:
            self.db.close()

    return FileSet


def test_external_set_is_whole_after_a_failed_write(spark, tmp_path):
    path, client = str(tmp_path / "members.db"), _file_set()
    topics = spark.createDataFrame([("[a]",), ("[A]",), ("",), (None,), ("[a]",), ("[b]",)], "topic string")
    with pytest.raises(Exception, match="lost"):
        external.add_members(topics, lambda: client(path, "once"))
    for _ in range(2):
        external.topic_set_writer(lambda: client(path))(topics, 0)
    with sqlite3.connect(path) as db:
        assert sorted(db.execute("SELECT topic FROM members").fetchall()) == [("",), ("[A]",), ("[a]",), ("[b]",)]
    external.add_members(topics.limit(0), lambda: 1 / 0)


@pytest.mark.parametrize("folder", ["sf001", "odd_folder"])
def test_pushed_topic_set_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got, want = spark_rows(runs.topic_set_pushed(spark, path)), duckdb_rows(duckdb_over(path), runs_sql.TOPIC_SET_PUSHED_SQL)
    assert got == want, diff(got, want)
