"""The line rules on hand-written edge cases, one per known dirty form."""

import pytest

from searchboard.functions import lines as L
from searchboard.operators import hours, quality, records, topics

TAB = "\t"
REST = TAB + "1" + TAB + "1" + TAB + "a.example/x"
BOM = "﻿"

# Made-up log lines covering every dirty form, with the keys each job gives:
# (line, field count, topic, first-generation hour, second-generation hour).
# None means the job rejects the line.
EDGE_LINES = [
    ("00:00:00" + TAB + "u1" + TAB + "[alpha]" + REST, 6, "[alpha]", "00", "00"),
    ("00:59:59" + TAB + "u2" + TAB + "[alpha]" + REST, 6, "[alpha]", "00", "00"),
    ("01:00:00" + TAB + "u1" + TAB + "[新闻]" + REST, 6, "[新闻]", "01", "01"),
    (BOM + "00:00:01" + TAB + "u3" + TAB + "[Alpha]" + REST, 6, "[Alpha]", BOM + "00", "00"),
    (" 01:10:00 " + TAB + "u3" + TAB + "[alpha]" + REST, 6, "[alpha]", " 01", "01"),
    ("2018-12-03 09:15:00" + TAB + "u4" + TAB + "[beta]" + REST, 6, "[beta]", "2018-12-03 09", "09"),
    ("7:05:00" + TAB + "u4" + TAB + "[beta]" + REST, 6, "[beta]", "7", "7"),
    ("02:00:00" + TAB + "u5" + TAB + "[beta]" + TAB + "1 1" + TAB + "a.example/x", 5, "[beta]", "02", "default"),
    ("02:00:01" + TAB + "u5" + TAB + "[gamma]" + TAB + "1" + TAB + "1" + TAB, 5, "[gamma]", "02", "default"),
    ("02:00:02" + TAB + "u5" + TAB + "[gamma]" + REST + TAB + TAB, 6, "[gamma]", "02", "02"),
    ("02:00:03" + TAB + "u6" + TAB + "[gamma]" + REST + TAB + "extra", 7, "[gamma]", "02", "default"),
    ("03:00:00" + TAB + "u6" + TAB + REST, 6, "", "03", "03"),
    ("030000" + TAB + "u6" + TAB + "[delta]" + REST, 6, "[delta]", None, None),
    ("04:00:00" + TAB + "u7", 2, None, "04", "default"),
    ("", 1, None, None, "default"),
    (None, None, None, None, None),
    ("99:00:00" + TAB + "u8" + TAB + '["q]' + TAB + "x" + TAB + "y" + TAB + "a.example/x", 6, '["q]', "99", "99"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, line) for i, (line, *_rest) in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "rec_id bigint, line string")


def _by_id(df, col):
    return {r["rec_id"]: r[col] for r in df.collect()}


def test_field_counts(edge):
    got = _by_id(records.check_arity(edge), "n_fields")
    assert got == {i: row[1] for i, row in enumerate(EDGE_LINES)}


def test_topic_key(edge):
    got = _by_id(records.extract_topic(edge), "topic")
    assert got == {i: row[2] for i, row in enumerate(EDGE_LINES)}


def test_hour_key_v1(edge):
    got = _by_id(records.hour_keys_v1(edge), "hour")
    assert got == {i: row[3] for i, row in enumerate(EDGE_LINES)}


def test_hour_key_v2(edge):
    got = _by_id(records.hour_keys_v2(edge), "hour")
    assert got == {i: row[4] for i, row in enumerate(EDGE_LINES)}


def test_topic_totals_and_ties(edge):
    counts = {r["topic"]: r["times"] for r in topics.topic_counts(edge).collect()}
    assert sum(counts.values()) == 14 and len(counts) == 8
    assert counts["[alpha]"] == counts["[beta]"] == counts["[gamma]"] == 3
    top2 = [r["topic"] for r in topics.top_topics(topics.topic_counts(edge), 2).collect()]
    assert top2 == ["[alpha]", "[beta]"]


def test_hour_totals(edge):
    v1 = {r["hour"]: r["times"] for r in hours.hour_counts_v1(edge).collect()}
    assert sum(v1.values()) == 14 and len(v1) == 10 and v1["02"] == 4 and v1["00"] == 2
    v2 = {r["hour"]: r["times"] for r in hours.hour_counts_v2(edge).collect()}
    assert v2 == {"00": 3, "01": 2, "02": 1, "03": 1, "09": 1, "7": 1, "99": 1, "default": 0}


def test_accounting_adds_up(edge):
    rows = {r["job"]: r for r in quality.line_accounting(edge).collect()}
    for r in rows.values():
        assert r["counted"] + r["default_lines"] + r["rejected"] == r["records"] == len(EDGE_LINES)
    assert rows["topics"]["rejected"] == 3
    assert rows["hours_v1"]["rejected"] == 3
    assert (rows["hours_v2"]["default_lines"], rows["hours_v2"]["rejected"]) == (5, 2)


def test_quarantine_matches_accounting(edge):
    q = quality.quarantine(edge).groupBy("job").count().collect()
    acc = {r["job"]: r["rejected"] for r in quality.line_accounting(edge).collect()}
    assert {r["job"]: r["count"] for r in q} == acc


def test_fail_on_rejects_raises(edge, spark):
    with pytest.raises(Exception, match="rejects a line"):
        quality.fail_on_rejects(edge, "topics").collect()


def test_parse_fields_and_integers(spark):
    # Made-up lines: signs, spaces, overflow and text in the rank and click fields.
    rows = [
        (1, "t" + TAB + "u" + TAB + "[x]" + TAB + " +7 " + TAB + "-3" + TAB + "url"),
        (2, "t" + TAB + "u" + TAB + "[x]" + TAB + "99999999999" + TAB + "x1" + TAB + "url\r"),
        (3, "t" + TAB + "u"),
    ]
    df = spark.createDataFrame(rows, "rec_id bigint, line string")
    got = {r["rec_id"]: r for r in records.parse_lines(df).collect()}
    assert (got[1]["result_rank"], got[1]["click_order"]) == (7, -3)
    assert (got[2]["result_rank"], got[2]["click_order"], got[2]["url"]) == (None, None, "url\r")
    assert (got[3]["n_fields"], got[3]["topic"], got[3]["url"]) == (2, None, None)


def test_normalized_topic(spark):
    # Made-up spelling variants of two topics.
    raw = [" [ Harbor  Bridge ] ", "[harbor bridge]", "harbor　bridge", "[]", "  ", "[ÄBC]"]
    df = spark.createDataFrame([(t,) for t in raw], "topic string")
    got = [r[0] for r in df.select(L.normalized_topic("topic")).collect()]
    assert got == ["harbor bridge", "harbor bridge", "harbor bridge", "", "", "äbc"]


def test_redelivered_copies_count_once(spark):
    line = "00:00:00" + TAB + "u" + TAB + "[a]" + REST
    df = spark.createDataFrame([(1, line), (1, line), (2, line)], "rec_id bigint, line string")
    assert topics.topic_counts(df).collect()[0]["times"] == 2
    assert topics.topic_counts(df, once_per=None).collect()[0]["times"] == 3
