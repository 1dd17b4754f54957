"""Sketch-based answers stay within their stated error of the exact ones."""

from searchboard.plans import batch


def test_distinct_estimate_within_five_percent(spark, sf001):
    exact = batch.topic_set_size(spark, sf001).first()["total_topics"]
    est = batch.estimated_topic_set_size(spark, sf001).first()["total_topics"]
    assert abs(est - exact) <= 0.05 * exact


def test_top_topics_estimate_within_bounds(spark, sf001):
    counts = {r["topic"]: r["times"] for r in batch.topic_totals(spark, sf001).collect()}
    m = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    t20 = ranked[19]
    est = {r["topic"]: r["times"] for r in batch.estimated_leading_topics(spark, sf001).collect()}
    assert len(est) == min(20, len(counts))
    for topic, times in est.items():
        assert abs(times - counts[topic]) <= 0.001 * m
        assert counts[topic] >= t20 - 0.002 * m
    for topic, times in counts.items():
        if times > t20 + 0.002 * m:
            assert topic in est


def test_estimates_on_empty_input(spark):
    from searchboard.operators import topics

    empty = spark.createDataFrame([], "rec_id bigint, line string")
    assert topics.approx_distinct_topic_count(empty).first()["total_topics"] == 0
    assert topics.approx_top_topics(empty).count() == 0
