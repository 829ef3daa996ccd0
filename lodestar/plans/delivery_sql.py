"""Reference SQL (DuckDB dialect) stating what the delivery jobs return."""

_CURRENT = """
dv AS (SELECT DISTINCT * FROM delivery_orders),
rk AS (SELECT *,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
           CASE status WHEN 'created' THEN 0 WHEN 'delivered' THEN 1 WHEN 'cancelled' THEN 2 ELSE -1 END DESC) AS rn,
         min(updated_at) OVER (PARTITION BY order_id) AS first_seen,
         last_value(amount IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY updated_at
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_amount
       FROM dv),
cur AS (SELECT order_id, updated_at, status, user_id, partner_id, city, created_at,
               coalesce(amount, last_amount) AS amount, delivery_fee, commission,
               list_transform(dishes, lambda x: lower(trim(x))) AS dishes, rating, first_seen
        FROM rk WHERE rn = 1),
dl AS (SELECT * FROM cur WHERE status = 'delivered')"""

DELIVERY_ORDERS_MERGE_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

DELIVERY_COHORT_RETENTION_SQL = f"""
WITH {_CURRENT},
f AS (SELECT user_id, arg_min(city, (created_at, order_id)) AS city,
             CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month FROM dl GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM dl),
sizes AS (SELECT city, cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL),
spine AS (SELECT city, cohort_month, cohort_size, CAST(o AS INTEGER) AS month_offset
          FROM sizes, range(0, date_diff('month', cohort_month, DATE '2021-06-01') + 1) t(o)),
act AS (SELECT f.city, f.cohort_month, date_diff('month', f.cohort_month, a.month) AS month_offset, count(*) AS active
        FROM a JOIN f USING (user_id) GROUP BY ALL)
SELECT spine.city, spine.cohort_month, spine.month_offset, spine.cohort_size, coalesce(act.active, 0) AS active,
       coalesce(act.active, 0) / spine.cohort_size AS retention
FROM spine LEFT JOIN act USING (city, cohort_month, month_offset)"""

DELIVERY_PARTNER_SCORECARD_SQL = f"""
WITH {_CURRENT},
pu AS (SELECT partner_id, user_id, count(*) FILTER (WHERE status = 'delivered') AS d FROM cur GROUP BY ALL),
rep AS (SELECT partner_id, count(*) FILTER (WHERE d > 0) AS buyers, count(*) FILTER (WHERE d >= 2) AS rb FROM pu GROUP BY ALL),
p AS (SELECT partner_id, count(*) FILTER (WHERE status = 'delivered') AS orders,
             count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate,
             CAST(coalesce(sum(amount) FILTER (WHERE status = 'delivered'), 0) AS DECIMAL(18,2)) AS revenue,
             coalesce(sum(CAST(amount AS DOUBLE) * commission) FILTER (WHERE status = 'delivered'), 0) AS commission_income,
             avg(rating) AS mean_rating
      FROM cur GROUP BY ALL)
SELECT p.partner_id, e.name, e.category, p.orders, p.cancel_rate, rep.buyers,
       CASE WHEN rep.buyers > 0 THEN rep.rb / rep.buyers END AS repeat_share, p.revenue, p.commission_income,
       p.mean_rating, CAST(p.revenue AS DOUBLE) / sum(CAST(p.revenue AS DOUBLE)) OVER () AS revenue_share,
       CAST(rank() OVER (ORDER BY p.revenue DESC) AS INTEGER) AS rank
FROM p JOIN rep USING (partner_id) LEFT JOIN eateries e ON e.venue_id = p.partner_id"""

DELIVERY_REPEAT_INTERVALS_SQL = f"""
WITH {_CURRENT},
s AS (SELECT user_id, (epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, order_id))) / 86400000000.0 AS days
      FROM dl),
u AS (SELECT user_id, arg_min(city, (created_at, order_id)) AS city, count(*) AS n FROM dl GROUP BY 1),
b AS (SELECT city, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers FROM u GROUP BY 1),
i AS (SELECT u.city, count(*) AS intervals, avg(days) AS mean_days, median(days) AS median_days
      FROM s JOIN u USING (user_id) WHERE days IS NOT NULL GROUP BY 1)
SELECT b.city, b.buyers, b.repeat_buyers, b.repeat_buyers / b.buyers AS repeat_share,
       coalesce(i.intervals, 0) AS intervals, i.mean_days, i.median_days
FROM b LEFT JOIN i USING (city)"""

DELIVERY_CITY_DASHBOARD_SQL = f"""
WITH {_CURRENT},
fd AS (SELECT user_id, min(CAST(created_at AS DATE)) AS first_day FROM dl GROUP BY 1),
c AS (SELECT cur.*, CAST(created_at AS DATE) AS day, fd.first_day FROM cur LEFT JOIN fd USING (user_id)
      WHERE city = 'Велмара' AND CAST(created_at AS DATE) BETWEEN DATE '2021-05-01' AND DATE '2021-06-30'),
d AS (SELECT day, count(*) AS orders, count(*) FILTER (WHERE status = 'delivered') AS delivered,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
             count(DISTINCT user_id) FILTER (WHERE status = 'delivered') AS buyers,
             count(DISTINCT user_id) FILTER (WHERE status = 'delivered' AND first_day = day) AS new_buyers,
             sum(amount) FILTER (WHERE status = 'delivered') AS revenue,
             sum(CAST(amount AS DOUBLE) * commission) FILTER (WHERE status = 'delivered') AS commission_income
      FROM c GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(DATE '2021-05-01', DATE '2021-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT days.day, coalesce(orders, 0) AS orders, coalesce(delivered, 0) AS delivered, coalesce(cancelled, 0) AS cancelled,
       coalesce(buyers, 0) AS buyers, coalesce(new_buyers, 0) AS new_buyers,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN delivered > 0 THEN CAST(revenue AS DOUBLE) / delivered END AS avg_check,
       coalesce(commission_income, 0) AS commission_income
FROM days LEFT JOIN d USING (day)"""

DELIVERY_ORDER_VALUE_SQL = f"""
WITH {_CURRENT},
m AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM dl),
g AS (SELECT month, city, count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(amount) AS revenue FROM m GROUP BY ALL
      UNION ALL SELECT month, NULL, count(*), count(DISTINCT user_id), sum(amount) FROM m GROUP BY month)
SELECT month, city, orders, buyers, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(revenue AS DOUBLE) / orders AS aov, CAST(revenue AS DOUBLE) / buyers AS revenue_per_buyer FROM g"""

DELIVERY_REVENUE_TREND_SQL = f"""
WITH {_CURRENT},
w AS (SELECT city, CAST(date_trunc('week', created_at) AS DATE) AS week, sum(amount) AS revenue FROM dl GROUP BY ALL),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM w),
s AS (SELECT c.city, weeks.week, coalesce(w.revenue, 0) AS revenue
      FROM (SELECT DISTINCT city FROM w) c CROSS JOIN weeks LEFT JOIN w ON w.city = c.city AND w.week = weeks.week)
SELECT city, week, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN lag(revenue) OVER (PARTITION BY city ORDER BY week) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER (PARTITION BY city ORDER BY week) AS DOUBLE) - 1 END AS growth,
       avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY city ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing_mean
FROM s"""

DELIVERY_DISH_POPULARITY_SQL = f"""
WITH {_CURRENT},
d AS (SELECT city, order_id, unnest(list_distinct(dishes)) AS dish FROM dl),
c AS (SELECT city, dish, count(*) AS orders FROM d GROUP BY ALL),
t AS (SELECT city, count(*) AS n FROM dl GROUP BY 1),
r AS (SELECT c.*, row_number() OVER (PARTITION BY city ORDER BY orders DESC, dish) AS rank FROM c)
SELECT r.city, CAST(rank AS INTEGER) AS rank, dish, orders, orders / t.n AS share FROM r JOIN t USING (city) WHERE rank <= 5"""

DELIVERY_CITY_MONTH_CROSSTAB_SQL = f"""
WITH {_CURRENT},
m AS (SELECT city, month(created_at) AS mo, amount FROM dl WHERE year(created_at) = 2021)
SELECT city,
  CAST(coalesce(sum(amount) FILTER (WHERE mo = 1), 0) AS DECIMAL(18,2)) AS m2021_01,
  CAST(coalesce(sum(amount) FILTER (WHERE mo = 2), 0) AS DECIMAL(18,2)) AS m2021_02,
  CAST(coalesce(sum(amount) FILTER (WHERE mo = 3), 0) AS DECIMAL(18,2)) AS m2021_03,
  CAST(coalesce(sum(amount) FILTER (WHERE mo = 4), 0) AS DECIMAL(18,2)) AS m2021_04,
  CAST(coalesce(sum(amount) FILTER (WHERE mo = 5), 0) AS DECIMAL(18,2)) AS m2021_05,
  CAST(coalesce(sum(amount) FILTER (WHERE mo = 6), 0) AS DECIMAL(18,2)) AS m2021_06,
  CAST(coalesce(sum(amount) FILTER (WHERE mo BETWEEN 1 AND 6), 0) AS DECIMAL(18,2)) AS total
FROM m GROUP BY city"""

DELIVERY_PARTNER_CHURN_SQL = f"""
WITH {_CURRENT},
m AS (SELECT partner_id, CAST(date_trunc('month', created_at) AS DATE) AS month, amount FROM dl
      WHERE CAST(date_trunc('month', created_at) AS DATE) BETWEEN DATE '2021-04-01' AND DATE '2021-06-01'),
p AS (SELECT partner_id,
             count(*) FILTER (WHERE month = DATE '2021-04-01') AS orders_m2,
             count(*) FILTER (WHERE month = DATE '2021-05-01') AS orders_m1,
             count(*) FILTER (WHERE month = DATE '2021-06-01') AS orders_m0,
             CAST(coalesce(sum(amount) FILTER (WHERE month = DATE '2021-04-01'), 0) AS DECIMAL(18,2)) AS revenue_m2,
             CAST(coalesce(sum(amount) FILTER (WHERE month = DATE '2021-06-01'), 0) AS DECIMAL(18,2)) AS revenue_m0
      FROM m GROUP BY 1)
SELECT p.partner_id, e.name, e.category, orders_m2, orders_m1, orders_m0, revenue_m2, revenue_m0,
       CAST(revenue_m2 - revenue_m0 AS DECIMAL(18,2)) AS revenue_drop,
       CASE WHEN revenue_m2 <> 0 THEN CAST(revenue_m2 - revenue_m0 AS DOUBLE) / CAST(revenue_m2 AS DOUBLE) END AS drop_share
FROM p LEFT JOIN eateries e ON e.venue_id = p.partner_id
WHERE orders_m2 > orders_m1 AND orders_m1 > orders_m0"""

DELIVERY_DISH_PAIRS_SQL = f"""
WITH {_CURRENT},
d AS (SELECT DISTINCT order_id, unnest(dishes) AS dish FROM dl),
o AS (SELECT * FROM d WHERE dish <> ''),
n AS (SELECT dish, count(*) AS n FROM o GROUP BY 1),
p AS (SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS orders FROM o a JOIN o b USING (order_id)
      WHERE a.dish < b.dish GROUP BY ALL),
t AS (SELECT count(*) AS t FROM dl)
SELECT p.*, orders / t AS support, orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
       (orders / a.n) / (b.n / t) AS lift
FROM p JOIN n a ON a.dish = dish_a JOIN n b ON b.dish = dish_b, t"""

DELIVERY_CUSTOMER_RFM_SQL = f"""
WITH {_CURRENT},
c AS (SELECT user_id, CAST(date_diff('day', CAST(max(created_at) AS DATE), DATE '2021-06-30') AS INTEGER) AS recency_days,
             count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS spend FROM dl GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS f,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS m
FROM c"""
