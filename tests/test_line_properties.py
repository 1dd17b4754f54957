"""The Spark line rules agree with a plain-Python statement of them on random lines."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from searchboard.operators import hours, quality, topics

# Pieces of made-up log lines: separators, clock parts, junk and odd characters.
PIECES = ["\t", ":", " ", "0", "7", "12", "﻿", "[", "]", "a", "B", "新", "\r", "\x01", "2026-03-02 ", "##"]
LINES = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12).map("".join)), min_size=1, max_size=40)


def fields(line):
    return line.rstrip("\t").split("\t")


def java_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def topic(line):
    if line is None:
        return None
    f = fields(line)
    return f[2] if len(f) >= 3 else None


def hour_v1(line):
    if line is None:
        return None
    t = fields(line)[0]
    return t.split(":", 1)[0] if ":" in t else None


def hour_v2(line):
    if line is None:
        return None, None
    f = fields(line)
    if len(f) != 6:
        return "default", 0
    t = java_trim(f[0])
    if ":" not in t:
        return None, None
    h = t.split(":", 1)[0]
    return h[-2:] if len(h) > 2 else h, 1


def _frame(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "rec_id bigint, line string")


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(LINES)
def test_aggregates_match_plain_python(spark, lines):
    df = _frame(spark, lines)
    want_topics = Counter(t for t in map(topic, lines) if t is not None)
    got_topics = {r["topic"]: r["times"] for r in topics.topic_counts(df).collect()}
    assert got_topics == dict(want_topics)

    want_v1 = Counter(h for h in map(hour_v1, lines) if h is not None)
    assert {r["hour"]: r["times"] for r in hours.hour_counts_v1(df).collect()} == dict(want_v1)

    want_v2 = Counter()
    for line in lines:
        key, weight = hour_v2(line)
        if key is not None:
            want_v2[key] += weight
    got_v2 = {r["hour"]: r["times"] for r in hours.hour_counts_v2(df).collect()}
    assert got_v2 == {k: want_v2[k] for k in {hour_v2(x)[0] for x in lines} - {None}}

    acc = {r["job"]: r for r in quality.line_accounting(df).collect()}
    for row in acc.values():
        assert row["counted"] + row["default_lines"] + row["rejected"] == row["records"] == len(lines)
    assert acc["topics"]["counted"] == sum(want_topics.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(LINES, st.integers(min_value=1, max_value=5))
def test_top_n_is_a_prefix_of_top_n_plus_one(spark, lines, n):
    counts = topics.topic_counts(_frame(spark, lines))
    shorter = [tuple(r) for r in topics.top_topics(counts, n).collect()]
    longer = [tuple(r) for r in topics.top_topics(counts, n + 1).collect()]
    assert longer[: len(shorter)] == shorter
    total = topics.distinct_topic_count(_frame(spark, lines)).first()["total_topics"]
    assert total == counts.count()
