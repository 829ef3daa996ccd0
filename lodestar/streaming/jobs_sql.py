"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from lodestar.plans.delivery_sql import DELIVERY_ORDERS_MERGE_SQL

FEED_EVENTS_STREAM_INGEST_SQL = """
SELECT event_id, user_id, ts, received_at, event, post_id, test_name, upper(trim(test_group)) AS test_group, device,
       CAST(ts AS DATE) AS event_day, epoch_us(received_at) - epoch_us(ts) > 3600000000 AS is_late,
       ts > received_at AS clock_skew
FROM (SELECT DISTINCT ON (event_id) * FROM feed_events)"""

FEED_DAILY_GROUP_STREAM_SQL = """
SELECT CAST(ts AS DATE) AS event_day, upper(trim(test_group)) AS test_group, count(*) AS events,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE event = 'view') AS views
FROM (SELECT DISTINCT ON (event_id) * FROM feed_events) GROUP BY ALL"""

APP_HOURLY_SESSIONS_STREAM_SQL = """
SELECT date_trunc('hour', session_start) AS hour, lower(trim(channel)) AS channel, count(*) AS sessions,
       count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM app_visits WHERE user_id <> 900000000000000001) GROUP BY ALL"""

DELIVERY_ORDERS_STREAM_MERGE_SQL = DELIVERY_ORDERS_MERGE_SQL
