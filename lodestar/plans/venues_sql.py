"""Reference SQL (DuckDB dialect) stating what the venue jobs return."""

_BILL = """
b AS (SELECT venue_id, avg_bill AS t,
             CASE WHEN starts_with(avg_bill, 'Средний счёт') THEN 'check'
                  WHEN starts_with(avg_bill, 'Цена чашки капучино') THEN 'cup' END AS bill_kind,
             regexp_matches(avg_bill, '(\\d+)\\s*[–-]\\s*(\\d+)') AS has_range,
             regexp_matches(avg_bill, 'от\\s*(\\d+)') AS has_from,
             regexp_matches(avg_bill, '(\\d+)') AS has_one
      FROM eateries),
bp AS (SELECT venue_id, bill_kind,
              CAST(CASE WHEN has_range THEN regexp_extract(t, '(\\d+)\\s*[–-]\\s*(\\d+)', 1)
                        WHEN has_from THEN regexp_extract(t, 'от\\s*(\\d+)', 1)
                        WHEN has_one THEN regexp_extract(t, '(\\d+)', 1) END AS INTEGER) AS price_low,
              CAST(CASE WHEN has_range THEN regexp_extract(t, '(\\d+)\\s*[–-]\\s*(\\d+)', 2)
                        WHEN has_from THEN NULL
                        WHEN has_one THEN regexp_extract(t, '(\\d+)', 1) END AS INTEGER) AS price_high
       FROM b),
bills AS (SELECT *, CASE WHEN price_high IS NOT NULL THEN (price_low + price_high) / 2.0
                         ELSE CAST(price_low AS DOUBLE) END AS price_mid FROM bp)"""

_KEY = "replace(lower(regexp_replace(trim({c}), '\\s+', ' ', 'g')), 'ё', 'е')"

_DEDUPE = f"""
k AS (SELECT *, {_KEY.format(c='name')} AS kn, {_KEY.format(c='address')} AS ka FROM eateries),
dd AS (SELECT * EXCLUDE (kn, ka, rn), cnt AS dup_count FROM (
         SELECT *, row_number() OVER (PARTITION BY kn, ka ORDER BY venue_id) AS rn,
                count(*) OVER (PARTITION BY kn, ka) AS cnt FROM k) WHERE rn = 1)"""

VENUE_BILL_PARSE_SQL = f"WITH {_BILL} SELECT * FROM bills"

VENUE_DEDUPE_SQL = f"WITH {_DEDUPE} SELECT * EXCLUDE (cnt) FROM dd"

VENUE_CATEGORY_SHARES_SQL = """
SELECT district, category, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM eateries GROUP BY district, category"""

VENUE_MARKET_STRUCTURE_SQL = f"""
WITH {_BILL}, {_DEDUPE},
r AS (SELECT dd.*, bills.price_mid FROM dd LEFT JOIN bills USING (venue_id)),
g AS (SELECT district, category, CAST(grouping(district, category) AS INTEGER) AS level, count(*) AS venues,
             count(*) FILTER (WHERE chain = 1) / count(chain) AS chain_share, avg(rating) AS mean_rating,
             quantile_cont(price_mid, 0.5) AS median_bill
      FROM r GROUP BY CUBE (district, category))
SELECT district, category, level, venues, venues / (SELECT count(*) FROM r) AS share, chain_share, mean_rating, median_bill
FROM g"""

VENUE_CHAIN_SHARE_BY_CATEGORY_SQL = f"""
WITH {_DEDUPE},
g AS (SELECT unnest([category, NULL]) AS category, chain, seats FROM dd)
SELECT category, count(*) AS venues, count(*) FILTER (WHERE chain = 1) AS chains,
       count(*) FILTER (WHERE chain = 1) / count(chain) AS chain_share,
       median(seats) FILTER (WHERE chain = 1) AS chain_seats, median(seats) FILTER (WHERE chain = 0) AS other_seats
FROM g GROUP BY category"""
