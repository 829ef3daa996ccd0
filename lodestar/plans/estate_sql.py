"""Reference SQL (DuckDB dialect) stating what the real-estate jobs return."""

_ADS = "ads AS (SELECT DISTINCT * FROM estate_ads)"

ESTATE_QUALITY_CHECK_SQL = f"""
WITH {_ADS},
l AS (SELECT ad_id, 'ceiling_height' AS "column", ceiling_height AS value, 2.0 AS lower, 5.0 AS upper FROM ads
      UNION ALL SELECT ad_id, 'total_area', total_area, 10.0, 900.0 FROM ads
      UNION ALL SELECT ad_id, 'last_price', last_price, 100000.0, 1e9 FROM ads
      UNION ALL SELECT ad_id, 'rooms', CAST(rooms AS DOUBLE), 0.0, 19.0 FROM ads
      UNION ALL SELECT ad_id, 'floor', CAST(floor AS DOUBLE), 1.0, CAST(floors_total AS DOUBLE) FROM ads)
SELECT ad_id, "column", value,
       CASE WHEN "column" = 'ceiling_height' AND value / 10 BETWEEN 2.0 AND 5.0 THEN 'fixed' ELSE 'flagged' END AS action,
       CASE WHEN "column" = 'ceiling_height' AND value / 10 BETWEEN 2.0 AND 5.0 THEN value / 10 END AS fixed_value
FROM l WHERE value IS NOT NULL AND (value < lower OR (upper IS NOT NULL AND value > upper))"""

ESTATE_SEGMENT_ATTRACTIVENESS_SQL = f"""
WITH {_ADS},
r AS (SELECT CASE WHEN locality = 'Невоград' THEN 'city' ELSE 'region' END AS area,
             CASE WHEN total_area < 35 THEN 'lt35' WHEN total_area < 50 THEN '35_50' WHEN total_area < 70 THEN '50_70'
                  WHEN total_area < 100 THEN '70_100' ELSE 'ge100' END AS band,
             days_exposition, rooms, last_price / total_area AS ppm FROM ads WHERE locality IS NOT NULL),
g AS (SELECT area, band, count(*) AS ads, count(days_exposition) / count(*) AS closed_share,
             quantile_cont(days_exposition, 0.5) AS median_days, quantile_cont(ppm, 0.5) AS median_ppm,
             avg(rooms) AS mean_rooms FROM r GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY area ORDER BY closed_share DESC, median_days ASC NULLS LAST) AS INTEGER) AS rank
FROM g"""

ESTATE_PROFILE_SQL = """
WITH l AS (SELECT 'ad_id' AS "column", CAST(ad_id AS VARCHAR) AS s, CAST(ad_id AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'first_day_exposition' AS "column", CAST(first_day_exposition AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'days_exposition' AS "column", CAST(days_exposition AS VARCHAR) AS s, CAST(days_exposition AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'last_price' AS "column", CAST(last_price AS VARCHAR) AS s, CAST(last_price AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'total_area' AS "column", CAST(total_area AS VARCHAR) AS s, CAST(total_area AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'living_area' AS "column", CAST(living_area AS VARCHAR) AS s, CAST(living_area AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'rooms' AS "column", CAST(rooms AS VARCHAR) AS s, CAST(rooms AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'ceiling_height' AS "column", CAST(ceiling_height AS VARCHAR) AS s, CAST(ceiling_height AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'floor' AS "column", CAST(floor AS VARCHAR) AS s, CAST(floor AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'floors_total' AS "column", CAST(floors_total AS VARCHAR) AS s, CAST(floors_total AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'is_apartment' AS "column", CAST(is_apartment AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'locality' AS "column", CAST(locality AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'airports_nearest' AS "column", CAST(airports_nearest AS VARCHAR) AS s, CAST(airports_nearest AS DOUBLE) AS x FROM estate_ads
      UNION ALL SELECT 'parks_around' AS "column", CAST(parks_around AS VARCHAR) AS s, CAST(parks_around AS DOUBLE) AS x FROM estate_ads)
SELECT "column", count(*) AS rows, count(*) FILTER (WHERE s IS NULL) / count(*) AS null_share,
       count(DISTINCT s) AS distinct, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev
FROM l GROUP BY 1"""

ESTATE_PRICE_HISTOGRAM_SQL = f"""
WITH {_ADS},
r AS (SELECT CASE WHEN locality = 'Невоград' THEN 'city' ELSE 'region' END AS area, last_price / total_area AS x
      FROM ads WHERE locality IS NOT NULL AND last_price / total_area IS NOT NULL),
b AS (SELECT area, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM r GROUP BY area),
bins AS (SELECT b.*, CAST(g.bin AS INTEGER) AS bin FROM b, range(1, 21) g(bin) WHERE hi > lo OR g.bin = 1),
c AS (SELECT r.area, CASE WHEN b.hi > b.lo THEN CAST(least(floor((x - b.lo) / b.w) + 1, 20) AS INTEGER) ELSE 1 END AS bin,
             count(*) AS n FROM r JOIN b USING (area) GROUP BY ALL)
SELECT bins.area, bins.bin, lo + (bins.bin - 1) * w AS lower, CASE WHEN hi > lo THEN lo + bins.bin * w ELSE hi END AS upper,
       coalesce(c.n, 0) AS count
FROM bins LEFT JOIN c ON c.area = bins.area AND c.bin = bins.bin"""

ESTATE_IMPUTE_CEILING_SQL = f"""
WITH {_ADS},
v AS (SELECT ad_id, floors_total, CASE WHEN ceiling_height BETWEEN 2.0 AND 5.0 THEN ceiling_height END AS valid FROM ads),
g AS (SELECT floors_total, quantile_cont(valid, 0.5) AS gm FROM v GROUP BY floors_total),
o AS (SELECT quantile_cont(valid, 0.5) AS om FROM v)
SELECT ad_id, coalesce(valid, g.gm, o.om) AS ceiling_height, valid IS NULL AS was_imputed
FROM v LEFT JOIN g ON v.floors_total IS NOT DISTINCT FROM g.floors_total, o"""

ESTATE_LISTING_DEDUPE_SQL = """
WITH k AS (SELECT *, replace(lower(regexp_replace(trim(locality), '\\s+', ' ', 'g')), 'ё', 'е') AS kl FROM estate_ads),
r AS (SELECT *, row_number() OVER w AS rn, count(*) OVER w AS copies FROM k
      WINDOW w AS (PARTITION BY kl, total_area, rooms, floor, floors_total, first_day_exposition ORDER BY ad_id, last_price, days_exposition))
SELECT ad_id, last_price, days_exposition, copies FROM r WHERE rn = 1"""

ESTATE_PRICE_TREND_SQL = f"""
WITH {_ADS},
r AS (SELECT CASE WHEN locality = 'Невоград' THEN 'city' ELSE 'region' END AS area,
             CAST(date_trunc('month', first_day_exposition) AS DATE) AS month,
             CASE WHEN total_area <> 0 THEN last_price / total_area END AS ppm
      FROM ads WHERE locality IS NOT NULL AND first_day_exposition IS NOT NULL),
g AS (SELECT area, month, count(*) AS listings, quantile_cont(ppm, 0.5) AS median_ppm FROM r GROUP BY ALL)
SELECT g.area, g.month, g.listings, g.median_ppm,
       CASE WHEN p.median_ppm <> 0 THEN g.median_ppm / p.median_ppm - 1 END AS growth
FROM g LEFT JOIN g p ON p.area = g.area AND p.month = g.month - INTERVAL 1 MONTH"""
