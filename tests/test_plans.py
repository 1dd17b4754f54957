"""Physical plans: no Python evaluation, bounded top N, pruned and pushed-down scans."""

import inspect

import pytest

from searchboard.plans import batch

REPORTS = sorted(
    name
    for name, fn in vars(batch).items()
    if inspect.isfunction(fn) and fn.__module__ == batch.__name__ and not name.startswith("_")
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in REPORTS if n not in {"top_topics_report"}])
def test_no_python_evaluation(spark, sf0001, name):
    fn = getattr(batch, name)
    plan = _plan(fn(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_n_is_a_bounded_top_k(spark, sf0001):
    plan = _plan(batch.leading_topics(spark, sf0001))
    assert "TakeOrderedAndProject" in plan and "Sort [" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(batch.topic_totals(spark, sf0001))
    assert "ReadSchema: struct<rec_id:bigint,value:binary>" in plan


def test_feed_filter_reaches_the_scan(spark, sf0001):
    from searchboard.plans import jobs, tables
    from searchboard.sources.feeds import only_feeds

    df = only_feeds(tables.feed_records(spark, sf0001), jobs.LIVE_FEEDS).select("rec_id")
    plan = _plan(df)
    assert "PushedFilters: [In(feed, [search_log,search_log_app])]" in plan


@pytest.mark.parametrize("name", ["topic_totals", "hour_totals_v1", "hour_totals_v2", "topic_by_hour"])
def test_lines_are_parsed_once(spark, sf0001, name):
    plan = _plan(getattr(batch, name)(spark, sf0001))
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert not any("split(" in line for line in filters)
