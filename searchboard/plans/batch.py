"""Batch reports over a data folder, one function per report.

Every function takes the session and the data folder and returns a lazy
DataFrame; nothing is collected. The same operators serve the streaming jobs
in :mod:`searchboard.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchboard.functions import lines as L
from searchboard.operators import delivery, hours, quality, records, reports, searches, spans, stores, topics
from searchboard.plans import tables
from searchboard.session import run_folder
from searchboard.sinks.tables import read_table
from searchboard.sources import feeds

LEADERBOARD_SIZE = 20


# Per-record views -------------------------------------------------------------

def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record's value as text: (rec_id, line)."""
    return feeds.decoded_records(tables.feed_records(spark, folder))


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_lines(tables.record_lines(spark, folder))


def record_topics(spark: SparkSession, folder: str) -> DataFrame:
    return records.extract_topic(tables.record_lines(spark, folder))


def record_hours_v1(spark: SparkSession, folder: str) -> DataFrame:
    return records.hour_keys_v1(tables.record_lines(spark, folder))


def record_hours_v2(spark: SparkSession, folder: str) -> DataFrame:
    return records.hour_keys_v2(tables.record_lines(spark, folder))


def record_widths(spark: SparkSession, folder: str) -> DataFrame:
    return records.check_arity(tables.record_lines(spark, folder))


# Topic aggregates ---------------------------------------------------------------

def topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_counts(tables.record_lines(spark, folder))


def topic_set(spark: SparkSession, folder: str) -> DataFrame:
    return topics.distinct_topics(tables.record_lines(spark, folder))


def topic_set_size(spark: SparkSession, folder: str) -> DataFrame:
    return topics.distinct_topic_count(tables.record_lines(spark, folder))


def leading_topics(spark: SparkSession, folder: str, n: int = LEADERBOARD_SIZE) -> DataFrame:
    return topics.top_topics(topic_totals(spark, folder), n)


def estimated_topic_set_size(spark: SparkSession, folder: str) -> DataFrame:
    return topics.approx_distinct_topic_count(tables.record_lines(spark, folder))


def estimated_leading_topics(spark: SparkSession, folder: str, n: int = LEADERBOARD_SIZE) -> DataFrame:
    return topics.approx_top_topics(tables.record_lines(spark, folder), n)


def folded_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    return topics.normalized_topic_counts(tables.record_lines(spark, folder))


def overlong_topics(spark: SparkSession, folder: str) -> DataFrame:
    return topics.oversize_topics(tables.record_lines(spark, folder))


def topic_time_span(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_first_last_seen(tables.record_lines(spark, folder, "msg_ts"))


def daily_batch_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views per topic within each day-long batch, batch 0 being the first day."""
    lines = tables.record_lines(spark, folder, "msg_ts")
    origin = feeds.first_day(tables.feed_records(spark, folder))
    return topics.batch_topic_counts(lines.withColumn("batch_id", feeds.day_index("msg_ts", origin)))


def daily_topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    return topics.daily_topic_trend(tables.record_lines(spark, folder, "msg_ts"))


def topic_user_reach(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_reach(tables.record_lines(spark, folder))


def estimated_topic_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per topic from daily sketches, which are stored by day and then merged."""
    path = run_folder(spark, "user-sketches")
    sketches = searches.daily_user_sketches(tables.record_lines(spark, folder, "msg_ts"))
    sketches.write.partitionBy("day").parquet(path)
    return searches.estimated_reach(read_table(spark, path, sketches.schema))


def distinct_topics_of_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct topics in every span of days, from a stored table of returning topics."""
    path = run_folder(spark, "topic-returns")
    returns = spans.topic_returns(tables.record_lines(spark, folder, "msg_ts"))
    returns.write.parquet(path)
    return spans.distinct_topics_in_spans(read_table(spark, path, returns.schema))


def leaders_of_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated top 20 topics of every span of days, from stored daily sketches."""
    path = run_folder(spark, "topic-sketches")
    sketches = spans.daily_topic_sketches(tables.record_lines(spark, folder, "msg_ts"))
    sketches.write.parquet(path)
    return spans.leaders_in_spans(read_table(spark, path, sketches.schema), LEADERBOARD_SIZE)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return searches.user_sessions(tables.record_lines(spark, folder, "msg_ts"))


def related_topics(spark: SparkSession, folder: str) -> DataFrame:
    return searches.related_topics(tables.record_lines(spark, folder, "msg_ts"))


def search_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return searches.search_suggestions(tables.record_lines(spark, folder))


def site_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return searches.site_clicks(tables.record_lines(spark, folder))


def topic_set_drift(spark: SparkSession, folder: str) -> DataFrame:
    return topics.reconcile_topic_set(tables.record_lines(spark, folder), tables.seen_topics(spark, folder))


# Hour aggregates ----------------------------------------------------------------

def hour_totals_v1(spark: SparkSession, folder: str) -> DataFrame:
    return hours.hour_counts_v1(tables.record_lines(spark, folder))


def hour_totals_v2(spark: SparkSession, folder: str) -> DataFrame:
    return hours.hour_counts_v2(tables.record_lines(spark, folder))


def hour_key_migration(spark: SparkSession, folder: str) -> DataFrame:
    return hours.hour_key_mapping(tables.record_lines(spark, folder))


def topic_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return hours.topic_hour_matrix(tables.record_lines(spark, folder))


def topic_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return hours.peak_hour_per_topic(tables.record_lines(spark, folder))


# Line quality -------------------------------------------------------------------

def job_line_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return quality.line_accounting(tables.record_lines(spark, folder))


def rejected_records(spark: SparkSession, folder: str, fail_for: str | None = None) -> DataFrame:
    """The quarantine table: every record a job cannot use, with the job and the reason.

    With ``fail_for``, the first record that this job rejects fails the run instead.
    """
    lines = tables.record_lines(spark, folder)
    path = run_folder(spark, "quarantine")
    quality.quarantine(quality.fail_on_rejects(lines, fail_for) if fail_for else lines).write.parquet(path)
    return spark.read.parquet(path)


# Delivery monitoring ------------------------------------------------------------

def feed_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.offset_ranges(tables.feed_records(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.duplicate_deliveries(tables.feed_records(spark, folder))


def lagging_records(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_records(tables.feed_records(spark, folder))


# Stored tables ------------------------------------------------------------------

def stored_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return tables.topic_leaders(spark, folder)


def stored_hours(spark: SparkSession, folder: str) -> DataFrame:
    return tables.hour_store(spark, folder)


def collected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.log_lines(spark, folder)


def deduplicated_hour_store(spark: SparkSession, folder: str) -> DataFrame:
    return stores.clean_hour_store(tables.hour_store(spark, folder))


def hour_upsert_plan(spark: SparkSession, folder: str) -> DataFrame:
    return stores.classify_upserts(hour_totals_v2(spark, folder), tables.hour_store(spark, folder))


def leaderboard_changes(spark: SparkSession, folder: str) -> DataFrame:
    return stores.leaders_diff(tables.topic_leaders(spark, folder), leading_topics(spark, folder))


# Reports ------------------------------------------------------------------------

def total_topics_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_topics_report(tables.seen_topics(spark, folder))


def top_topics_report(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    return reports.top_topics_report(tables.topic_leaders(spark, folder), as_of)


def hour_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hour_totals_report(tables.hour_store(spark, folder))


# Backfills from rotated log files -----------------------------------------------

def backfill_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Topic totals over the collected log lines, by the live topic job's rules."""
    return topics.topic_counts(tables.log_lines(spark, folder), once_per=None)


def backfill_hour_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Second-generation hour totals over the collected log lines."""
    return hours.hour_counts_v2(tables.log_lines(spark, folder), once_per=None)


__all__ = sorted(
    name for name, value in dict(globals()).items()
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
