"""Sessions, related topics, site clicks and event times on small hand-written searches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchboard.functions.lines import event_time
from searchboard.operators import searches, topics
from searchboard.plans import batch, tables

DAY = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def lines(spark):
    said = [  # minutes, user, topic
        (0, "u", "a"), (30, "u", "b"), (60, "u", "b"), (90.001, "u", "a"), (1430, "u", "a"), (1450, "u", "c"),
        (5, "v", "a"), (6, "v", "b"), (7, "v", "a"), (8, "v", "b"), (9, "w", "a"), (10, "w", "c"), (11, "", "a"), (12, "", "b"),
    ]
    rows = [(i, f"00:00:00\t{user}\t{topic}", at(m)) for i, (m, user, topic) in enumerate(said)]
    rows += rows[:3] + [(90, None, at(1)), (91, "00:00:00\tu", at(2))]
    return spark.createDataFrame(rows, "rec_id long, line string, msg_ts timestamp")


def test_sessions_end_after_a_pause_longer_than_thirty_minutes(lines):
    found = searches.user_sessions(lines).select("user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "searches", "topics")
    second = lambda minutes: int(at(minutes).timestamp())
    assert {tuple(r) for r in found.collect()} == {
        ("u", second(0), second(60), 3, 2), ("u", second(90.001), second(90.001), 1, 1), ("u", second(1430), second(1450), 2, 2),
        ("v", second(5), second(8), 4, 2), ("w", second(9), second(10), 2, 2),
    }


def test_related_topics_count_users_once(lines):
    assert {tuple(r) for r in searches.related_topics(lines).collect()} == {("a", 1, "b", 2), ("a", 2, "c", 2), ("b", 1, "a", 1)}


def test_sites(spark):
    said = [("1", " Example.com/a"), ("010", "example.COM:80"), ("11", "example.com?q"), ("x", "example.com#a\textra"), ("2", "/none"), ("2", "")]
    rows = [(i, f"t\tu\ttopic\t{rank}\t1\t{url}") for i, (rank, url) in enumerate(said)]
    found = searches.site_clicks(spark.createDataFrame(rows + rows[:1], "rec_id long, line string")).collect()
    assert [tuple(r) for r in found] == [("example.com", 4, 1, 5.5)]


def test_event_time_is_the_last_such_clock_time(spark):
    cases = [  # line, minutes received, minutes wanted
        ("00:00:30", 29, 0.5), ("\ufeff00:01:00\tu", 30, 1), ("2026-03-09 0:00:30", 0, 0.5 - 1440), (" 23:59:00 ", 1, -1),
        ("24:00:00", 7, 7), ("", 7, 7), (None, 7, 7),
    ]
    rows = spark.createDataFrame([(i, text, at(m)) for i, (text, m, _) in enumerate(cases)], "i int, line string, msg_ts timestamp")
    got = rows.orderBy("i").select(F.unix_seconds(event_time("line", "msg_ts"))).collect()
    assert [r[0] for r in got] == [int(at(want).timestamp()) for _, _, want in cases]


def test_reach_estimates_stay_within_a_tenth(spark, sf001):
    exact = {r["topic"]: r["users"] for r in topics.topic_reach(tables.record_lines(spark, sf001)).collect()}
    found = {r["topic"]: r["users"] for r in batch.estimated_topic_reach(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[t] - n) <= max(1, n / 10) for t, n in exact.items())


def test_no_searches(lines):
    none = lines.where("false")
    assert searches.user_sessions(none).isEmpty() and searches.related_topics(none).isEmpty() and searches.site_clicks(none).isEmpty()
    assert searches.estimated_reach(searches.daily_user_sketches(none)).isEmpty()
