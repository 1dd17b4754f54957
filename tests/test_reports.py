"""Dashboard reports: aligned lists, JSON payloads, empty stores."""

import json

from searchboard.operators import reports


def test_top_topics_payload(spark):
    leaders = spark.createDataFrame([("b", 3), ("新", 2), ("a", 3)], "topic string, times bigint")
    row = reports.top_topics_report(leaders, "2024-01-31").first()
    assert json.loads(row["payload"]) == {"date": "2024-01-31", "topics": ["a", "b", "新"], "topicsTimes": [3, 3, 2]}
    assert (row["topics"], row["topics_times"]) == (["a", "b", "新"], [3, 3, 2])


def test_reports_on_empty_stores(spark):
    empty_leaders = spark.createDataFrame([], "topic string, times bigint")
    row = reports.top_topics_report(empty_leaders, "2024-01-31").first()
    assert (row["topics"], row["topics_times"]) == ([], [])
    total = reports.total_topics_report(spark.createDataFrame([], "topic string")).first()
    assert (total["total_topics"], total["payload"]) == (0, '{"totalTopics":0}')
    hours = reports.hour_totals_report(spark.createDataFrame([], "hour string, times bigint")).first()
    assert json.loads(hours["payload"]) == {"hourList": [], "topicNumList": []}


def test_hour_report_orders_nulls_last(spark):
    store = spark.createDataFrame(
        [("01", 5), (None, 7), ("00", None), ("00", 3), ("default", 0)], "hour string, times bigint"
    )
    row = reports.hour_totals_report(store).first()
    assert row["hour_list"] == ["00", "00", "01", "default", None]
    assert row["topic_num_list"] == [3, None, 5, 0, 7]
    assert json.loads(row["payload"])["hourList"][-1] is None


def test_total_topics_counts_distinct_members(spark):
    members = spark.createDataFrame([("a",), ("A",), ("a",), ("",)], "topic string")
    assert reports.total_topics_report(members).first()["payload"] == '{"totalTopics":3}'
