"""Reference SQL (DuckDB dialect) stating what the app jobs return.

Tests run these over the same tables, registered as views under their
names, and compare with the Spark jobs.
"""

# Canonical region spelling and normalized channel, as in the jobs.
_REGION = """CASE lower(trim(region)) WHEN 'united states' THEN 'United States' WHEN 'uk' THEN 'UK'
  WHEN 'france' THEN 'France' WHEN 'germany' THEN 'Germany' ELSE trim(region) END"""

_PROFILES = f"""
s AS (SELECT user_id, session_start, {_REGION} AS region, device, lower(trim(channel)) AS channel FROM app_visits),
f AS (SELECT user_id, min(session_start) AS first_ts FROM s GROUP BY 1),
a AS (SELECT s.user_id, min(region) AS region, min(device) AS device, min(channel) AS channel
      FROM s JOIN f ON s.user_id = f.user_id AND s.session_start = f.first_ts GROUP BY 1),
p AS (SELECT user_id, min(event_dt) AS first_purchase_ts FROM app_orders WHERE revenue > 0 GROUP BY 1),
profiles AS (
  SELECT f.user_id, f.first_ts, CAST(f.first_ts AS DATE) AS cohort_day,
         CAST(date_trunc('month', f.first_ts) AS DATE) AS cohort_month,
         a.region, a.device, a.channel, p.first_purchase_ts IS NOT NULL AS payer, p.first_purchase_ts
  FROM f JOIN a USING (user_id) LEFT JOIN p USING (user_id))"""

_COHORT_USERS = """
cu AS (SELECT * FROM profiles WHERE user_id <> 900000000000000001
       AND cohort_day + INTERVAL 27 DAY <= DATE '2024-10-31')"""

APP_USER_PROFILES_SQL = f"WITH {_PROFILES} SELECT * FROM profiles"

APP_UNIT_ECONOMICS_SQL = f"""
WITH {_PROFILES}, {_COHORT_USERS},
pur AS (SELECT DISTINCT * FROM app_orders WHERE revenue > 0),
rev AS (SELECT cu.cohort_month, cu.channel,
               greatest(date_diff('day', cu.cohort_day, CAST(pur.event_dt AS DATE)), 0) AS age,
               sum(pur.revenue) AS revenue
        FROM pur JOIN cu USING (user_id) GROUP BY ALL),
sizes AS (SELECT cohort_month, channel, count(*) AS cohort_size FROM cu GROUP BY ALL),
spine AS (SELECT sizes.*, g.age FROM sizes, (SELECT range AS age FROM range(28)) g),
cum AS (SELECT spine.*, sum(coalesce(rev.revenue, 0)) OVER (PARTITION BY spine.cohort_month, spine.channel
              ORDER BY spine.age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_rev
        FROM spine LEFT JOIN rev ON spine.cohort_month = rev.cohort_month
             AND spine.channel IS NOT DISTINCT FROM rev.channel AND spine.age = rev.age),
costs AS (SELECT dt, lower(trim(channel)) AS channel, arg_max(costs, loaded_at) AS costs
          FROM ad_costs GROUP BY ALL),
spend AS (SELECT CAST(date_trunc('month', dt) AS DATE) AS cohort_month, channel, sum(costs) AS spend
          FROM costs WHERE dt <= DATE '2024-10-04' GROUP BY ALL),
m AS (SELECT cum.cohort_month, cum.channel, CAST(cum.age AS INTEGER) AS age, cum.cohort_size,
             CAST(cum.cum_rev AS DOUBLE) / cum.cohort_size AS ltv,
             CASE WHEN cum.channel IS NULL OR cum.channel = 'organic' THEN 0.0
                  ELSE coalesce(spend.spend, 0.0) / cum.cohort_size END AS cac
      FROM cum LEFT JOIN spend ON cum.cohort_month = spend.cohort_month AND cum.channel = spend.channel)
SELECT cohort_month, channel, age, cohort_size, ltv, cac,
       CASE WHEN cac <> 0 THEN ltv / cac - 1 END AS roi,
       CAST(min(CASE WHEN cac > 0 AND ltv >= cac THEN age END)
            OVER (PARTITION BY cohort_month, channel) AS INTEGER) AS payback_age
FROM m"""

APP_RETENTION_SQL = f"""
WITH {_PROFILES}, {_COHORT_USERS},
d AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS day FROM app_visits),
ret AS (SELECT cu.cohort_month, cu.payer, date_diff('day', cu.cohort_day, d.day) AS age, count(*) AS retained
        FROM d JOIN cu USING (user_id) WHERE date_diff('day', cu.cohort_day, d.day) BETWEEN 0 AND 27 GROUP BY ALL),
sizes AS (SELECT cohort_month, payer, count(*) AS cohort_size FROM cu GROUP BY ALL)
SELECT sizes.cohort_month, sizes.payer, CAST(g.age AS INTEGER) AS age, sizes.cohort_size,
       coalesce(ret.retained, 0) AS retained, coalesce(ret.retained, 0) / sizes.cohort_size AS retention
FROM sizes CROSS JOIN (SELECT range AS age FROM range(28)) g
LEFT JOIN ret ON ret.cohort_month = sizes.cohort_month AND ret.payer = sizes.payer AND ret.age = g.age"""

APP_CONVERSION_CURVE_SQL = f"""
WITH {_PROFILES}, {_COHORT_USERS},
c AS (SELECT cohort_month, channel,
             CASE WHEN first_purchase_ts IS NOT NULL
                  THEN greatest(date_diff('day', cohort_day, CAST(first_purchase_ts AS DATE)), 0) END AS conv_age
      FROM cu)
SELECT cohort_month, channel, CAST(g.age AS INTEGER) AS age, count(*) AS cohort_size,
       count(*) FILTER (WHERE conv_age <= g.age) AS converted,
       count(*) FILTER (WHERE conv_age <= g.age) / count(*) AS conversion
FROM c CROSS JOIN (SELECT range AS age FROM range(28)) g GROUP BY ALL"""

APP_RETENTION_DRIVERS_SQL = f"""
WITH {_PROFILES}, {_COHORT_USERS},
d AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS day FROM app_visits),
r AS (SELECT DISTINCT cu.user_id FROM cu JOIN d USING (user_id)
      WHERE date_diff('day', cu.cohort_day, d.day) BETWEEN 1 AND 27),
u AS (SELECT cu.*, r.user_id IS NOT NULL AS returned FROM cu LEFT JOIN r USING (user_id)),
l AS (SELECT 'region' AS attribute, region AS value, returned FROM u
      UNION ALL SELECT 'device', device, returned FROM u
      UNION ALL SELECT 'channel', channel, returned FROM u),
o AS (SELECT avg(CASE WHEN returned THEN 1.0 ELSE 0.0 END) AS rate FROM u)
SELECT attribute, value, count(*) AS users, count(*) FILTER (WHERE returned) AS returned,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate,
       CASE WHEN (SELECT rate FROM o) <> 0 THEN (count(*) FILTER (WHERE returned) / count(*)) / (SELECT rate FROM o) END AS lift
FROM l GROUP BY ALL"""

APP_REVENUE_DECOMPOSITION_SQL = """
WITH o AS (SELECT DISTINCT * FROM app_orders),
r AS (SELECT user_id, CAST(date_trunc('month', event_dt) AS DATE) AS month, sum(revenue) AS r FROM o GROUP BY ALL),
fm AS (SELECT user_id, min(month) AS first_month FROM r GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
pairs AS (SELECT months.month, u.user_id, cur.r AS cur, prev.r AS prev, fm.first_month
          FROM months CROSS JOIN (SELECT DISTINCT user_id FROM r) u
          LEFT JOIN r cur ON cur.user_id = u.user_id AND cur.month = months.month
          LEFT JOIN r prev ON prev.user_id = u.user_id AND prev.month = months.month - INTERVAL 1 MONTH
          JOIN fm ON fm.user_id = u.user_id
          WHERE cur.r IS NOT NULL OR prev.r IS NOT NULL),
agg AS (SELECT month, coalesce(sum(cur), 0) AS revenue, coalesce(sum(prev), 0) AS prev_revenue,
          coalesce(sum(CASE WHEN month = first_month THEN cur END), 0) AS new,
          coalesce(sum(CASE WHEN month <> first_month AND cur IS NOT NULL AND prev IS NULL THEN cur END), 0) AS reactivated,
          coalesce(sum(CASE WHEN cur IS NOT NULL AND prev IS NOT NULL AND cur > prev THEN cur - prev END), 0) AS expansion,
          coalesce(sum(CASE WHEN cur IS NOT NULL AND prev IS NOT NULL AND cur < prev THEN cur - prev END), 0) AS contraction,
          coalesce(sum(CASE WHEN cur IS NULL AND prev IS NOT NULL THEN -prev END), 0) AS lapsed
        FROM pairs GROUP BY month)
SELECT months.month,
  CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(prev_revenue, 0) AS DECIMAL(18,2)) AS prev_revenue,
  CAST(coalesce(revenue, 0) - coalesce(prev_revenue, 0) AS DECIMAL(18,2)) AS change,
  CAST(coalesce(new, 0) AS DECIMAL(18,2)) AS new, CAST(coalesce(reactivated, 0) AS DECIMAL(18,2)) AS reactivated,
  CAST(coalesce(expansion, 0) AS DECIMAL(18,2)) AS expansion, CAST(coalesce(contraction, 0) AS DECIMAL(18,2)) AS contraction,
  CAST(coalesce(lapsed, 0) AS DECIMAL(18,2)) AS lapsed
FROM months LEFT JOIN agg USING (month)"""

APP_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_REGION} AS region, CAST(session_start AS DATE) AS day
           FROM app_visits WHERE user_id <> 900000000000000001),
p AS (SELECT user_id, region, 'day' AS grain, day AS period_start FROM d
      UNION ALL SELECT user_id, region, 'week', CAST(date_trunc('week', day) AS DATE) FROM d
      UNION ALL SELECT user_id, region, 'month', CAST(date_trunc('month', day) AS DATE) FROM d),
c AS (SELECT grain, period_start, region, count(DISTINCT user_id) AS active_users FROM p GROUP BY ALL
      UNION ALL SELECT grain, period_start, NULL, count(DISTINCT user_id) FROM p GROUP BY ALL)
SELECT c.grain, c.period_start, c.region, c.active_users,
       CASE WHEN c.grain = 'day' THEN c.active_users / m.active_users END AS sticky
FROM c LEFT JOIN c m ON m.grain = 'month' AND c.grain = 'day'
     AND m.period_start = CAST(date_trunc('month', c.period_start) AS DATE)
     AND m.region IS NOT DISTINCT FROM c.region"""

APP_VISITS_INGEST_SQL = f"""
SELECT user_id, {_REGION} AS region, device, channel, session_start, session_end,
       CAST(floor((epoch_us(session_end) - epoch_us(session_start)) / 1000000) AS BIGINT) AS duration_s,
       CAST(session_start AS DATE) AS session_day
FROM (SELECT DISTINCT * FROM app_visits)
WHERE session_end IS NOT NULL AND session_end >= session_start"""

APP_ORDERS_INGEST_SQL = """
SELECT user_id, event_dt, revenue, CAST(event_dt AS DATE) AS event_day, revenue = 0 AS is_zero
FROM (SELECT DISTINCT * FROM app_orders)
WHERE revenue >= 0 AND user_id IN (SELECT user_id FROM app_visits)"""

AD_COSTS_UPSERT_SQL = """
SELECT dt, lower(trim(channel)) AS channel, arg_max(costs, loaded_at) AS costs, max(loaded_at) AS loaded_at,
       count(DISTINCT loaded_at) > 1 AS restated
FROM ad_costs GROUP BY ALL"""

APP_CAC_BY_CHANNEL_MONTH_SQL = f"""
WITH {_PROFILES},
u AS (SELECT cohort_month, channel, count(*) AS new_users FROM profiles
      WHERE user_id <> 900000000000000001 AND channel IS NOT NULL AND channel <> 'organic' GROUP BY ALL),
costs AS (SELECT dt, lower(trim(channel)) AS channel, arg_max(costs, loaded_at) AS costs
          FROM ad_costs GROUP BY ALL),
sp AS (SELECT CAST(date_trunc('month', dt) AS DATE) AS cohort_month, channel, sum(costs) AS spend
       FROM costs WHERE channel IS NOT NULL AND channel <> 'organic' GROUP BY ALL)
SELECT coalesce(u.cohort_month, sp.cohort_month) AS cohort_month, coalesce(u.channel, sp.channel) AS channel,
       coalesce(sp.spend, 0.0) AS spend, coalesce(u.new_users, 0) AS new_users,
       CASE WHEN coalesce(u.new_users, 0) > 0 THEN coalesce(sp.spend, 0.0) / u.new_users END AS cac
FROM u FULL OUTER JOIN sp ON u.cohort_month = sp.cohort_month AND u.channel = sp.channel"""

APP_CHANNEL_ROI_BY_MONTH_SQL = f"""
WITH {_PROFILES}, {_COHORT_USERS},
pur AS (SELECT DISTINCT * FROM app_orders WHERE revenue > 0),
u AS (SELECT channel, cohort_month, count(*) AS users FROM cu GROUP BY ALL),
r AS (SELECT channel, cohort_month, sum(revenue) AS revenue FROM cu JOIN pur USING (user_id)
      WHERE CAST(event_dt AS DATE) <= cohort_day + INTERVAL 27 DAY GROUP BY ALL),
costs AS (SELECT dt, lower(trim(channel)) AS channel, arg_max(costs, loaded_at) AS costs FROM ad_costs GROUP BY ALL),
c AS (SELECT channel, CAST(date_trunc('month', dt) AS DATE) AS cohort_month, sum(costs) AS costs
      FROM costs WHERE dt <= DATE '2024-10-04' GROUP BY ALL),
t AS (SELECT channel, cohort_month, coalesce(users, 0) AS users, coalesce(costs, 0.0) AS costs,
             CAST(coalesce(revenue, 0) AS DECIMAL(18, 2)) AS revenue
      FROM u LEFT JOIN r USING (channel, cohort_month) FULL JOIN c USING (channel, cohort_month)
      WHERE channel <> 'organic'),
v AS (SELECT *, CAST(revenue AS DOUBLE) / nullif(users, 0) AS ltv, costs / nullif(users, 0) AS cac FROM t),
w AS (SELECT *, ltv / nullif(cac, 0) - 1 AS roi FROM v)
SELECT w.*, w.roi - b.roi AS roi_change
FROM w LEFT JOIN w b ON b.channel = w.channel AND b.cohort_month + INTERVAL 1 MONTH = w.cohort_month"""
