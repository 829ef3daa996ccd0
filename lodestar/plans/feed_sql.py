"""Reference SQL (DuckDB dialect) stating what the feed jobs return."""

_EVENTS = "ev AS (SELECT DISTINCT ON (event_id) * FROM feed_events)"

FEED_SESSIONS_SQL = f"""
WITH {_EVENTS},
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS new_session
      FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000) AS BIGINT) AS duration_s,
       count(*) AS depth, count(*) FILTER (WHERE event = 'view') AS views
FROM s GROUP BY user_id, sid"""

FEED_TOP_POSTS_SQL = f"""
WITH {_EVENTS},
v AS (SELECT CAST(ts AS DATE) AS event_day, post_id, count(*) AS views, count(DISTINCT user_id) AS viewers
      FROM ev WHERE event = 'view' AND post_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY views DESC, post_id) AS rank FROM v)
SELECT event_day, CAST(rank AS INTEGER) AS rank, post_id, views, viewers FROM r WHERE rank <= 10"""

AB_ASSIGN_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM feed_events),
b AS (SELECT user_id, CAST(CAST(('0x' || substr(md5('exp1:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS INTEGER) AS bucket FROM u)
SELECT user_id, bucket, CASE WHEN bucket < 5000 THEN 'A' ELSE 'B' END AS arm FROM b"""

FEED_AB_DESIGN_SQL = f"""
WITH {_EVENTS},
h AS (SELECT user_id, count(*) FILTER (WHERE event = 'view') AS y FROM ev WHERE ts < TIMESTAMP '2024-03-04' GROUP BY 1),
f AS (SELECT count(*) AS new_users FROM (SELECT user_id, min(ts) AS t FROM ev GROUP BY 1) WHERE t < TIMESTAMP '2024-03-04'),
b AS (SELECT count(*) AS n_hist, avg(y) AS mean, var_samp(y) AS var, (SELECT new_users FROM f) / 28.0 AS new_per_day FROM h),
l AS (SELECT unnest([0.01, 0.02, 0.03, 0.05, 0.1]) AS mde),
n AS (SELECT CAST(mde AS DOUBLE) AS mde, n_hist, mean, var, new_per_day,
             CAST(ceil(power(1.959964 + 0.841621, 2) * 2 * var / power(mde * mean, 2)) AS BIGINT) AS n_per_group
      FROM l, b)
SELECT *, CAST(ceil(2 * n_per_group / new_per_day) AS BIGINT) AS days FROM n"""

FEED_AB_DESIGN_RATE_SQL = """
WITH h AS (SELECT user_id, bool_or(event IN ('like', 'share')) AS goal FROM feed_events
           WHERE ts < TIMESTAMP '2024-03-04' GROUP BY 1),
b AS (SELECT count(*) AS n_hist, count(*) FILTER (WHERE goal) / count(*) AS rate, count(*) / 28.0 AS new_per_day FROM h),
l AS (SELECT CAST(unnest([0.01, 0.02, 0.03, 0.05, 0.1]) AS DOUBLE) AS mde),
t AS (SELECT mde, n_hist, rate, rate + mde * rate AS target, new_per_day FROM l, b),
n AS (SELECT *, CASE WHEN rate > 0 AND target <= 1 THEN CAST(ceil(power(1.959964 + 0.841621, 2)
                 * (rate * (1 - rate) + target * (1 - target)) / power(mde * rate, 2)) AS BIGINT) END AS n_per_group FROM t)
SELECT *, CAST(ceil(2 * n_per_group / new_per_day) AS BIGINT) AS days FROM n"""

FEED_DAILY_USERS_EXACT_SQL = """
SELECT CAST(ts AS DATE) AS event_day, device, count(DISTINCT user_id) AS users FROM feed_events GROUP BY ALL"""

FEED_ENGAGEMENT_CONVERSION_SQL = f"""
WITH {_EVENTS}
SELECT CAST(date_trunc('day', ts) AS DATE) AS period_start, device, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE event IN ('like', 'share', 'comment')) AS converted,
       count(DISTINCT user_id) FILTER (WHERE event IN ('like', 'share', 'comment')) / count(DISTINCT user_id) AS conversion
FROM ev GROUP BY ALL"""

FEED_RETENTION_BY_GROUP_SQL = """
WITH t AS (SELECT user_id, upper(trim(test_group)) AS g, CAST(ts AS DATE) AS d FROM feed_events
           WHERE test_name = 'recsys_v2' AND upper(trim(test_group)) IS NOT NULL),
pu AS (SELECT user_id, bool_or(g = 'A') AS in_a, bool_or(g = 'B') AS in_b, min(d) AS day0 FROM t GROUP BY 1),
u AS (SELECT user_id, CASE WHEN in_a THEN 'A' ELSE 'B' END AS grp, day0 FROM pu
      WHERE in_a <> in_b AND day0 + INTERVAL 6 DAY <= DATE '2024-03-31'),
act AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM feed_events),
r AS (SELECT u.grp, date_diff('day', u.day0, act.day) AS age, count(*) AS retained
      FROM act JOIN u USING (user_id) WHERE date_diff('day', u.day0, act.day) BETWEEN 0 AND 6 GROUP BY ALL),
s AS (SELECT grp, count(*) AS users FROM u GROUP BY 1),
spine AS (SELECT s.grp, CAST(a.age AS INTEGER) AS age, s.users FROM s, range(7) a(age))
SELECT spine.grp, spine.age, spine.users, coalesce(r.retained, 0) AS retained,
       coalesce(r.retained, 0) / spine.users AS retention
FROM spine LEFT JOIN r ON r.grp = spine.grp AND r.age = spine.age"""
