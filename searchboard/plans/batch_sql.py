"""DuckDB SQL stating what the batch reports in :mod:`searchboard.plans.batch` return.

Each constant is a complete query over views named after the input tables
(``feed_records``, ``log_files``, ``seen_topics``, ``topic_leaders``,
``hour_store``). The test suite runs them in DuckDB and compares the results
with the Spark reports, row for row.
"""

def records_sql(feeds: tuple[str, ...] | None = None) -> str:
    """CTEs ending in ``lines``: distinct records with their line, fields and keys.

    ``lines`` carries rec_id, msg_ts, day (UTC days since the first day of
    all records), line, f (the fields; DuckDB lists are 1-based), n_fields,
    topic, hour_v1, hour_v2 and weight. ``feeds`` keeps only those feeds.
    """
    where = ""
    if feeds:
        where = "WHERE feed IN (" + ", ".join(f"'{name}'" for name in feeds) + ")"
    return r"""
WITH first_day AS (
    SELECT CAST(date_trunc('week', min(timezone('UTC', msg_ts))) AS DATE) AS d0 FROM feed_records
), rec AS (
    SELECT rec_id, any_value(msg_ts) AS msg_ts, any_value(decode(value)) AS line
    FROM feed_records """ + where + r""" GROUP BY rec_id
), parsed AS (
    SELECT rec.*, date_diff('day', d0, CAST(timezone('UTC', msg_ts) AS DATE))::BIGINT AS day,
        string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM rec, first_day
), keyed AS (
    SELECT *,
        len(f) AS n_fields,
        CASE WHEN len(f) >= 3 THEN f[3] END AS topic,
        CASE WHEN strpos(f[1], ':') > 0 THEN split_part(f[1], ':', 1) END AS hour_v1,
        regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM parsed
), lines AS (
    SELECT *,
        CASE WHEN n_fields <> 6 THEN 'default'
             WHEN strpos(t, ':') > 0 THEN right(split_part(t, ':', 1), 2) END AS hour_v2,
        CASE WHEN n_fields <> 6 THEN 0 WHEN strpos(t, ':') > 0 THEN 1 END AS weight
    FROM keyed
)
"""


_RECORDS = records_sql()

# Collected log lines: one row per (file_name, line_no), file artefacts removed.
_LOG_LINES = r"""
WITH raw AS (
    SELECT file_name, line_no, any_value(line) AS line FROM log_files GROUP BY file_name, line_no
), nocr AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM raw
), clean AS (
    SELECT file_name, line_no,
        CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
    FROM nocr
), lines AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM clean
)
"""

TOPIC_TOTALS_SQL = _RECORDS + """
SELECT topic, count(*) AS times FROM lines WHERE topic IS NOT NULL GROUP BY topic
"""

HOUR_TOTALS_V1_SQL = _RECORDS + """
SELECT hour_v1 AS hour, count(*) AS times FROM lines WHERE hour_v1 IS NOT NULL GROUP BY hour_v1
"""

HOUR_TOTALS_V2_SQL = _RECORDS + """
SELECT hour_v2 AS hour, sum(weight)::BIGINT AS times FROM lines WHERE hour_v2 IS NOT NULL GROUP BY hour_v2
"""

TOPIC_SET_SQL = _RECORDS + """
SELECT DISTINCT topic FROM lines WHERE topic IS NOT NULL
"""

TOPIC_SET_SIZE_SQL = _RECORDS + """
SELECT count(DISTINCT topic) AS total_topics FROM lines
"""

LEADING_TOPICS_SQL = _RECORDS + """
SELECT topic, count(*) AS times FROM lines WHERE topic IS NOT NULL
GROUP BY topic ORDER BY times DESC, topic LIMIT 20
"""

DECODED_MESSAGES_SQL = _RECORDS + """
SELECT rec_id, line FROM lines
"""

PARSED_LINES_SQL = _RECORDS + r"""
SELECT rec_id, n_fields::INTEGER AS n_fields, f[1] AS log_time, f[2] AS user_id, f[3] AS topic,
    CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+') THEN try_cast(trim(f[4], ' ') AS INTEGER) END AS result_rank,
    CASE WHEN regexp_full_match(trim(f[5], ' '), '[+-]?[0-9]+') THEN try_cast(trim(f[5], ' ') AS INTEGER) END AS click_order,
    f[6] AS url
FROM lines
"""

RECORD_TOPICS_SQL = _RECORDS + """
SELECT rec_id, topic FROM lines
"""

RECORD_HOURS_V1_SQL = _RECORDS + """
SELECT rec_id, hour_v1 AS hour FROM lines
"""

RECORD_HOURS_V2_SQL = _RECORDS + """
SELECT rec_id, hour_v2 AS hour, weight::INTEGER AS weight FROM lines
"""

RECORD_WIDTHS_SQL = _RECORDS + """
SELECT rec_id, n_fields::INTEGER AS n_fields,
    CASE WHEN n_fields = 6 THEN 1 WHEN n_fields IS NOT NULL THEN 0 END::INTEGER AS weight,
    n_fields <> 6 AS is_default
FROM lines
"""

REJECTED_RECORDS_SQL = _RECORDS + """
, reasons AS (
    SELECT rec_id, line, 'topics' AS job,
        CASE WHEN line IS NULL THEN 'null_value' WHEN n_fields < 3 THEN 'too_few_fields' END AS reason
    FROM lines
    UNION ALL
    SELECT rec_id, line, 'hours_v1',
        CASE WHEN line IS NULL THEN 'null_value' WHEN strpos(f[1], ':') = 0 THEN 'no_colon' END
    FROM lines
    UNION ALL
    SELECT rec_id, line, 'hours_v2',
        CASE WHEN line IS NULL THEN 'null_value' WHEN n_fields = 6 AND strpos(t, ':') = 0 THEN 'no_colon' END
    FROM lines
)
SELECT rec_id, job, reason, line FROM reasons WHERE reason IS NOT NULL
"""

JOB_LINE_ACCOUNTING_SQL = _RECORDS + """
, flags AS (
    SELECT
        line IS NULL OR n_fields < 3 AS topics_rej,
        line IS NULL OR strpos(f[1], ':') = 0 AS v1_rej,
        line IS NULL OR (n_fields = 6 AND strpos(t, ':') = 0) AS v2_rej,
        line IS NOT NULL AND n_fields <> 6 AS v2_def
    FROM lines
), totals AS (
    SELECT count(*) AS records, count_if(topics_rej) AS t_rej, count_if(v1_rej) AS v1_rej,
           count_if(v2_rej) AS v2_rej, count_if(v2_def) AS v2_def
    FROM flags
)
SELECT 'topics' AS job, records, records - t_rej AS counted, 0::BIGINT AS default_lines, t_rej AS rejected FROM totals
UNION ALL SELECT 'hours_v1', records, records - v1_rej, 0::BIGINT, v1_rej FROM totals
UNION ALL SELECT 'hours_v2', records, records - v2_rej - v2_def, v2_def, v2_rej FROM totals
"""

DAILY_BATCH_TOPIC_TOTALS_SQL = _RECORDS + """
SELECT day AS batch_id, topic, count(*) AS times FROM lines WHERE topic IS NOT NULL GROUP BY 1, 2
"""

TOPIC_BY_HOUR_SQL = _RECORDS + """
SELECT hour_v2 AS hour, f[3] AS topic, count(*) AS times FROM lines
WHERE n_fields = 6 AND hour_v2 IS NOT NULL GROUP BY 1, 2
"""

TOPIC_PEAK_HOURS_SQL = _RECORDS + """
, m AS (
    SELECT f[3] AS topic, hour_v2 AS hour, count(*) AS times FROM lines
    WHERE n_fields = 6 AND hour_v2 IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY times DESC, hour) AS rn FROM m
)
SELECT topic, hour AS peak_hour, times AS views FROM r WHERE rn = 1
"""

TOPIC_SET_DRIFT_SQL = _RECORDS + """
, seen AS (SELECT DISTINCT topic FROM lines WHERE topic IS NOT NULL),
stored AS (SELECT DISTINCT topic FROM seen_topics)
SELECT topic, 'set_only' AS side FROM stored WHERE topic NOT IN (SELECT topic FROM seen)
UNION ALL
SELECT topic, 'records_only' FROM seen WHERE topic NOT IN (SELECT topic FROM stored)
"""

HOUR_KEY_MIGRATION_SQL = _RECORDS + """
SELECT hour_v1, hour_v2, count(*) AS records FROM lines GROUP BY 1, 2
"""

OVERLONG_TOPICS_SQL = _RECORDS + """
SELECT topic, length(topic)::INTEGER AS chars, count(*) AS times FROM lines
WHERE length(topic) > 200 GROUP BY topic
"""

TOPIC_TIME_SPAN_SQL = _RECORDS + """
SELECT topic, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen, count(*) AS times
FROM lines WHERE topic IS NOT NULL GROUP BY topic
"""

HOUR_UPSERT_PLAN_SQL = _RECORDS + """
, totals AS (
    SELECT hour_v2 AS hour, sum(weight)::BIGINT AS times FROM lines WHERE hour_v2 IS NOT NULL GROUP BY 1
)
SELECT hour, times,
    CASE WHEN hour IN (SELECT hour FROM hour_store WHERE hour IS NOT NULL) THEN 'update' ELSE 'insert' END AS action
FROM totals
"""

LEADERBOARD_CHANGES_SQL = _RECORDS + """
, fresh AS (
    SELECT topic, count(*) AS new_times FROM lines WHERE topic IS NOT NULL
    GROUP BY topic ORDER BY new_times DESC, topic LIMIT 20
), stored AS (
    SELECT topic, max(times)::BIGINT AS stored_times FROM topic_leaders GROUP BY topic
)
SELECT coalesce(s.topic, n.topic) AS topic, s.stored_times, n.new_times,
    CASE WHEN s.topic IS NULL THEN 'entered' WHEN n.topic IS NULL THEN 'left' ELSE 'stayed' END AS change
FROM stored s FULL OUTER JOIN fresh n ON s.topic = n.topic
"""

FEED_OFFSET_RANGES_SQL = """
SELECT feed, part_idx, count(DISTINCT msg_offset) AS records, count(*) AS deliveries,
    count(*) - count(DISTINCT msg_offset) AS redelivered,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM feed_records GROUP BY feed, part_idx
"""

REDELIVERED_RECORDS_SQL = """
SELECT rec_id, any_value(feed) AS feed, any_value(part_idx) AS part_idx,
    any_value(msg_offset) AS msg_offset, count(*) AS deliveries
FROM feed_records GROUP BY rec_id HAVING count(*) > 1
"""

LAGGING_RECORDS_SQL = """
WITH r AS (
    SELECT feed, part_idx, msg_offset, any_value(rec_id) AS rec_id, any_value(msg_ts) AS msg_ts
    FROM feed_records GROUP BY feed, part_idx, msg_offset
), m AS (
    SELECT *, max(msg_ts) OVER (PARTITION BY feed, part_idx ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM r
)
SELECT rec_id, feed, part_idx, msg_offset, msg_ts,
    (epoch_us(mark) - epoch_us(msg_ts)) AS lateness_us
FROM m WHERE mark IS NOT NULL AND epoch_us(mark) - epoch_us(msg_ts) > 600000000
"""

FOLDED_TOPIC_TOTALS_SQL = _RECORDS + r"""
, raw AS (SELECT topic, count(*) AS times FROM lines WHERE topic IS NOT NULL GROUP BY topic),
s1 AS (SELECT *, regexp_replace(topic, '^\s+|\s+$', '', 'g') AS s FROM raw),
s2 AS (
    SELECT *, CASE WHEN starts_with(s, '[') AND ends_with(s, ']') AND length(s) >= 2
        THEN regexp_replace(substr(s, 2, length(s) - 2), '^\s+|\s+$', '', 'g') ELSE s END AS u
    FROM s1
)
SELECT lower(regexp_replace(u, '\s+', ' ', 'g')) AS topic, sum(times)::BIGINT AS times, count(*) AS variants
FROM s2 GROUP BY 1
"""

STORED_LEADERS_SQL = """
SELECT topic, times::BIGINT AS times FROM topic_leaders
"""

STORED_HOURS_SQL = """
SELECT hour, times::BIGINT AS times FROM hour_store
"""

DEDUPLICATED_HOUR_STORE_SQL = """
SELECT hour, max(times)::BIGINT AS times FROM hour_store WHERE hour IS NOT NULL GROUP BY hour
"""

COLLECTED_LOG_LINES_SQL = _LOG_LINES + """
SELECT file_name, line_no, line FROM clean
"""

BACKFILL_TOPIC_TOTALS_SQL = _LOG_LINES + """
SELECT f[3] AS topic, count(*) AS times FROM lines WHERE len(f) >= 3 GROUP BY 1
"""

BACKFILL_HOUR_TOTALS_SQL = _LOG_LINES + r"""
, k AS (SELECT *, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM lines),
h AS (
    SELECT CASE WHEN len(f) <> 6 THEN 'default' WHEN strpos(t, ':') > 0 THEN right(split_part(t, ':', 1), 2) END AS hour,
           CASE WHEN len(f) <> 6 THEN 0 ELSE 1 END AS weight
    FROM k
)
SELECT hour, sum(weight)::BIGINT AS times FROM h WHERE hour IS NOT NULL GROUP BY hour
"""

TOTAL_TOPICS_REPORT_SQL = """
SELECT count(DISTINCT topic) AS total_topics,
    '{"totalTopics":' || count(DISTINCT topic) || '}' AS payload
FROM seen_topics
"""

TOP_TOPICS_REPORT_SQL = """
WITH l AS (
    SELECT coalesce(list(topic ORDER BY times DESC, topic), []) AS topics,
           coalesce(list(times::BIGINT ORDER BY times DESC, topic), []) AS topics_times
    FROM topic_leaders
), d AS (
    SELECT '2026-03-09' AS date
)
SELECT date, topics, topics_times,
    to_json({'date': date, 'topics': topics, 'topicsTimes': topics_times})::VARCHAR AS payload
FROM l, d
"""

HOUR_TOTALS_REPORT_SQL = """
WITH l AS (
    SELECT coalesce(list(hour ORDER BY hour ASC NULLS LAST, times DESC NULLS LAST), []) AS hour_list,
           coalesce(list(times::BIGINT ORDER BY hour ASC NULLS LAST, times DESC NULLS LAST), []) AS topic_num_list
    FROM hour_store
)
SELECT hour_list, topic_num_list,
    to_json({'hourList': hour_list, 'topicNumList': topic_num_list})::VARCHAR AS payload
FROM l
"""

DAILY_TOPIC_TRENDS_SQL = _RECORDS + """
, daily AS (
    SELECT topic, CAST(timezone('UTC', msg_ts) AS DATE) AS day, count(*) AS views
    FROM lines WHERE topic IS NOT NULL GROUP BY 1, 2
)
SELECT d.day, d.topic, d.views, coalesce(p.views, 0)::BIGINT AS prev_views,
    (d.views - coalesce(p.views, 0))::BIGINT AS change
FROM daily d LEFT JOIN daily p ON p.topic = d.topic AND p.day = d.day - 1
"""

TOPIC_USER_REACH_SQL = _RECORDS + """
SELECT topic, count(*) AS views, count(DISTINCT f[2]) AS users
FROM lines WHERE topic IS NOT NULL GROUP BY topic
"""

USER_SESSIONS_SQL = _RECORDS + """
, searches AS (
    SELECT f[2] AS user_id, topic, msg_ts,
        CASE WHEN msg_ts - lag(msg_ts) OVER (PARTITION BY f[2] ORDER BY msg_ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM lines WHERE topic IS NOT NULL AND f[2] <> ''
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY msg_ts) AS session FROM searches
)
SELECT user_id, min(msg_ts) AS session_start, max(msg_ts) AS session_end, count(*) AS searches, count(DISTINCT topic) AS topics
FROM numbered GROUP BY user_id, session
"""

RELATED_TOPICS_SQL = _RECORDS + """
, searches AS (
    SELECT f[2] AS user_id, topic, msg_ts, lead(topic) OVER w AS next_topic, lead(msg_ts) OVER w AS next_ts
    FROM lines WHERE topic IS NOT NULL AND f[2] <> '' WINDOW w AS (PARTITION BY f[2] ORDER BY msg_ts, rec_id)
), moves AS (
    SELECT topic, next_topic, count(DISTINCT user_id) AS users
    FROM searches WHERE next_ts - msg_ts <= INTERVAL 30 MINUTE AND next_topic <> topic GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY users DESC, next_topic) AS rank FROM moves
)
SELECT topic, rank::INT AS rank, next_topic, users FROM ranked WHERE rank <= 5
"""

SITE_CLICKS_SQL = _RECORDS + r"""
, clicks AS (
    SELECT translate(regexp_replace(regexp_extract(f[6], '^[^/?#:]*'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
        topic, CASE WHEN regexp_matches(trim(f[4]), '^0*([1-9]|10)$') THEN trim(f[4])::INT END AS rank
    FROM lines WHERE n_fields >= 6
)
SELECT site, count(*) AS clicks, count(DISTINCT topic) AS topics, avg(rank) AS mean_rank
FROM clicks WHERE site <> '' GROUP BY site
"""

DISTINCT_TOPICS_OF_SPANS_SQL = _RECORDS + """
, days AS (SELECT DISTINCT CAST(timezone('UTC', msg_ts) AS DATE) AS day, topic FROM lines WHERE topic IS NOT NULL),
spans AS (SELECT a.day AS first_day, b.day AS last_day FROM (SELECT DISTINCT day FROM days) a JOIN (SELECT DISTINCT day FROM days) b ON a.day <= b.day)
SELECT first_day, last_day, count(DISTINCT topic) AS topics FROM spans JOIN days ON day BETWEEN first_day AND last_day GROUP BY 1, 2
"""

SEARCH_SUGGESTIONS_SQL = _RECORDS + r"""
, bare AS (SELECT regexp_replace(topic, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b FROM lines WHERE topic IS NOT NULL),
folded AS (
    SELECT lower(CASE WHEN len(b) > 1 AND b[1] = '[' AND b[-1] = ']' THEN regexp_replace(b[2:-2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE b END) AS topic
    FROM bare
), counts AS (SELECT topic, count(*) AS times FROM folded WHERE topic <> '' GROUP BY topic),
typed AS (SELECT left(topic, n) AS typed, topic, times FROM counts, range(1, 21) r(n) WHERE n <= len(topic))
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY times DESC, topic)::INTEGER AS rank, topic, times FROM typed
QUALIFY rank <= 10
"""
