"""DuckDB SQL stating what the runs in :mod:`searchboard.plans.runs` leave behind.

A run replays the records one UTC day per micro-batch; ``day`` in
:func:`searchboard.plans.batch_sql.records_sql` is that batch's id.
"""

from searchboard.plans import batch_sql as _batch

_LIVE = _batch.records_sql(("search_log", "search_log_app"))
_ALL = _batch.records_sql()

STREAMED_TOPIC_TOTALS_SQL = _batch.TOPIC_TOTALS_SQL
RESUMED_TOPIC_TOTALS_SQL = _batch.TOPIC_TOTALS_SQL
STREAMED_HOUR_TOTALS_V1_SQL = _batch.HOUR_TOTALS_V1_SQL
STREAMED_HOUR_TOTALS_V2_SQL = _batch.HOUR_TOTALS_V2_SQL
LEADERS_OVERWRITTEN_TWICE_SQL = _batch.LEADING_TOPICS_SQL

STREAMED_HOURLY_TOPIC_WINDOWS_SQL = _ALL + """
SELECT date_trunc('hour', msg_ts) AS window_start, topic, count(*) AS times
FROM lines WHERE topic IS NOT NULL GROUP BY 1, 2
"""

# Top 20 of the running totals after each day-long batch.
_BOARDS = """
, daily AS (SELECT day, topic, count(*) AS c FROM lines WHERE topic IS NOT NULL GROUP BY 1, 2),
batches AS (SELECT DISTINCT day AS b FROM lines),
running AS (
    SELECT b AS batch_id, topic, sum(c)::BIGINT AS times FROM batches JOIN daily ON daily.day <= batches.b
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY times DESC, topic) AS rank FROM running
), boards AS (SELECT batch_id, rank, topic, times FROM ranked WHERE rank <= 20)
"""

STREAMED_LEADERBOARDS_SQL = _ALL + _BOARDS + """
SELECT batch_id, rank::INTEGER AS rank, topic, times FROM boards
"""

LEADERBOARD_ACROSS_IDLE_BATCHES_SQL = _ALL + _BOARDS + """
SELECT 0::BIGINT AS trigger_id, topic, times::BIGINT AS times FROM topic_leaders
UNION ALL SELECT 2 * batch_id + 1, topic, times FROM boards
UNION ALL SELECT 2 * batch_id + 2, topic, times FROM boards
"""

TOP_TOPICS_JOB_RUN_SQL = _LIVE + """
SELECT topic, count(*) AS times FROM lines WHERE topic IS NOT NULL
GROUP BY topic ORDER BY times DESC, topic LIMIT 20
"""

# The stored hour table after upserting the totals in ``totals``.
_UPSERTED = """
, kept AS (
    SELECT s.hour, CASE WHEN t.hour IS NOT NULL THEN t.times ELSE s.times::BIGINT END AS times
    FROM hour_store s LEFT JOIN totals t ON s.hour = t.hour
), inserted AS (
    SELECT hour, times FROM totals WHERE hour NOT IN (SELECT hour FROM hour_store WHERE hour IS NOT NULL)
)
SELECT hour, times FROM kept UNION ALL SELECT hour, times FROM inserted
"""

_V2_TOTALS = """
, totals AS (
    SELECT hour_v2 AS hour, sum(weight)::BIGINT AS times FROM lines WHERE hour_v2 IS NOT NULL GROUP BY 1
)
"""

HOUR_UPSERT_JOB_RUN_SQL = _LIVE + _V2_TOTALS + _UPSERTED
RESUMED_HOUR_UPSERT_SQL = HOUR_UPSERT_JOB_RUN_SQL
HOUR_STORE_UPSERTED_TWICE_SQL = _ALL + _V2_TOTALS + _UPSERTED

# Running first-generation hour totals after each day-long batch.
_SNAPSHOTS = """
, daily AS (SELECT day, hour_v1 AS hour, count(*) AS c FROM lines WHERE hour_v1 IS NOT NULL GROUP BY 1, 2),
batches AS (SELECT DISTINCT day AS b FROM lines)
SELECT b AS batch_id, hour, sum(c)::BIGINT AS times FROM batches JOIN daily ON daily.day <= batches.b
GROUP BY 1, 2
"""

HOUR_APPEND_JOB_RUN_SQL = _LIVE + _SNAPSHOTS
HOUR_SNAPSHOTS_APPENDED_TWICE_SQL = _ALL + _SNAPSHOTS

_FIRST_SEEN = """
, firsts AS (SELECT topic, min(day) AS d FROM lines WHERE topic IS NOT NULL GROUP BY topic),
batches AS (SELECT DISTINCT day AS b FROM lines)
"""

STREAMED_DISTINCT_TOPIC_COUNTS_SQL = _ALL + _FIRST_SEEN + """
SELECT b AS batch_id, (SELECT count(*) FROM firsts WHERE d <= b) AS total_topics FROM batches
"""

STREAMED_NEW_TOPICS_SQL = _ALL + _FIRST_SEEN + """
SELECT d AS batch_id, topic FROM firsts WHERE topic NOT IN (SELECT topic FROM seen_topics)
"""

TOPIC_SET_GROWN_TWICE_SQL = _ALL + """
SELECT topic FROM seen_topics UNION SELECT topic FROM lines WHERE topic IS NOT NULL
"""

TOPIC_SET_PUSHED_SQL = TOPIC_SET_GROWN_TWICE_SQL

SUBSCRIBED_FEED_RECORDS_SQL = """
SELECT feed, part_idx, msg_offset, any_value(msg_ts) AS msg_ts, any_value(msg_key) AS msg_key,
    any_value(value) AS value
FROM feed_records WHERE feed IN ('search_log', 'search_log_app')
GROUP BY feed, part_idx, msg_offset
"""

BACKFILLED_TOPIC_TOTALS_SQL = _batch.BACKFILL_TOPIC_TOTALS_SQL
BACKFILLED_HOUR_TOTALS_SQL = _batch.BACKFILL_HOUR_TOTALS_SQL

ARCHIVED_RECORDS_SQL = _ALL + r"""
, clocks AS (
    SELECT rec_id, regexp_extract(t, '(?s)^(?:.*[ \x{FEFF}])?(.*)$', 1) AS clock, epoch_us(msg_ts) AS received FROM lines
), times AS (
    SELECT rec_id, received, CASE WHEN regexp_matches(clock, '^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
        THEN epoch_us(CAST(clock AS TIME)) END AS clock_us FROM clocks
), events AS (
    SELECT rec_id, CASE WHEN clock_us IS NULL THEN received
        ELSE received - (received - clock_us + 86400000000) % 86400000000 END AS event_us FROM times
)
SELECT DISTINCT rec_id, feed, part_idx, msg_offset, msg_ts, msg_key, value,
    make_timestamp(event_us) AS event_ts, CAST(make_timestamp(event_us) AS DATE) AS event_day
FROM feed_records JOIN events USING (rec_id)
"""

DASHBOARD_FIGURES_SQL = f"""
SELECT 'total_topics' AS report, NULL AS label, count(*) AS value
FROM (SELECT topic FROM seen_topics UNION SELECT topic FROM ({_LIVE} SELECT topic FROM lines WHERE topic IS NOT NULL))
UNION ALL SELECT 'top_topics', topic, times FROM ({TOP_TOPICS_JOB_RUN_SQL})
UNION ALL SELECT 'hour_topics', hour, times FROM ({HOUR_UPSERT_JOB_RUN_SQL})
"""

# Offsets known by the end of each day are counted over all deliveries up to then.
DAILY_FEED_DELIVERY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS day, feed, part_idx, msg_offset FROM feed_records),
firsts AS (SELECT feed, part_idx, msg_offset, min(day) AS day FROM d GROUP BY ALL),
days AS (SELECT day, feed, part_idx, count(*) AS deliveries FROM d GROUP BY ALL)
SELECT day, feed, part_idx,
    (SELECT count(*) FROM firsts f WHERE f.feed = days.feed AND f.part_idx = days.part_idx AND f.day = days.day) AS records,
    deliveries - (SELECT count(*) FROM firsts f WHERE f.feed = days.feed AND f.part_idx = days.part_idx AND f.day = days.day) AS redelivered,
    (SELECT max(msg_offset) - min(msg_offset) + 1 - count(*) FROM firsts f
     WHERE f.feed = days.feed AND f.part_idx = days.part_idx AND f.day <= days.day) AS missing
FROM days
"""

TOPIC_TOTALS_AFTER_BACKFILL_SQL = f"""
SELECT topic, count(*) AS times FROM (
    SELECT topic FROM ({_ALL} SELECT topic, msg_ts FROM lines) WHERE timezone('UTC', msg_ts) >= TIMESTAMP '2026-03-06'
    UNION ALL
    SELECT f[3] FROM ({_batch._LOG_LINES} SELECT f, file_name FROM lines)
    WHERE len(f) >= 3 AND regexp_matches(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}$')
        AND try_strptime(right(file_name, 13), '%Y-%m-%d-%H') < TIMESTAMP '2026-03-06'
) WHERE topic IS NOT NULL GROUP BY topic
"""
