"""Reference SQL (DuckDB dialect) stating what the games jobs return."""

_GENRE = """CASE lower(trim(genre)) WHEN 'action' THEN 'Action' WHEN 'sports' THEN 'Sports' WHEN 'misc' THEN 'Misc'
  WHEN 'role-playing' THEN 'Role-Playing' WHEN 'shooter' THEN 'Shooter' WHEN 'adventure' THEN 'Adventure'
  WHEN 'racing' THEN 'Racing' WHEN 'platform' THEN 'Platform' WHEN 'simulation' THEN 'Simulation'
  WHEN 'fighting' THEN 'Fighting' WHEN 'strategy' THEN 'Strategy' WHEN 'puzzle' THEN 'Puzzle' ELSE trim(genre) END"""

_CLEAN = f"""
clean AS (SELECT regexp_replace(trim(name), '\\s+', ' ', 'g') AS name, platform, CAST(trunc(year_of_release) AS INTEGER) AS year,
                 {_GENRE} AS genre, na_sales, eu_sales, jp_sales, other_sales,
                 na_sales + eu_sales + jp_sales + other_sales AS global_sales, critic_score,
                 TRY_CAST(user_score AS DOUBLE) AS user_score, coalesce(lower(trim(user_score)) = 'tbd', false) AS user_tbd, rating
          FROM (SELECT DISTINCT * FROM game_titles))"""

GAME_TITLES_CLEAN_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

GAME_PLATFORM_TRENDS_SQL = f"""
WITH {_CLEAN},
r AS (SELECT * FROM clean WHERE year IS NOT NULL),
t AS (SELECT platform, year, sum(global_sales) AS sales, count(*) AS titles FROM r GROUP BY ALL),
s AS (SELECT p.platform, y.year, coalesce(t.sales, 0) AS sales, coalesce(t.titles, 0) AS titles
      FROM (SELECT DISTINCT platform FROM r) p
      CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range((SELECT min(year) FROM r), (SELECT max(year) FROM r) + 1)) y
      LEFT JOIN t ON t.platform = p.platform AND t.year = y.year)
SELECT platform, year, CAST(sales AS DOUBLE) AS sales, titles,
       CASE WHEN lag(sales) OVER w <> 0 THEN sales / lag(sales) OVER w - 1 END AS growth,
       avg(sales) OVER (PARTITION BY platform ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing_mean
FROM s WINDOW w AS (PARTITION BY platform ORDER BY year)"""

GAME_GENRE_CROSSTAB_SQL = f"""
WITH {_CLEAN}
SELECT genre,
  coalesce(sum(global_sales) FILTER (WHERE year = 2012), 0) AS y2012,
  coalesce(sum(global_sales) FILTER (WHERE year = 2013), 0) AS y2013,
  coalesce(sum(global_sales) FILTER (WHERE year = 2014), 0) AS y2014,
  coalesce(sum(global_sales) FILTER (WHERE year = 2015), 0) AS y2015,
  coalesce(sum(global_sales) FILTER (WHERE year = 2016), 0) AS y2016,
  coalesce(sum(global_sales) FILTER (WHERE year BETWEEN 2012 AND 2016), 0) AS total
FROM clean WHERE genre IS NOT NULL AND year IS NOT NULL GROUP BY genre"""

GAME_TOP_TITLES_SQL = """
WITH g AS (SELECT DISTINCT * FROM game_titles WHERE name IS NOT NULL),
k AS (SELECT platform, lower(regexp_replace(trim(name), '\\s+', ' ', 'g')) AS key, trim(name) AS spelling,
             na_sales + eu_sales + jp_sales + other_sales AS sales FROM g),
t AS (SELECT platform, key, sum(sales) AS sales, min(spelling) AS name FROM k GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY sales DESC, key) AS rank FROM t)
SELECT platform, CAST(rank AS INTEGER) AS rank, name, sales FROM r WHERE rank <= 5"""

GAME_SCORE_CORRELATION_SQL = f"""
WITH {_CLEAN},
l AS (SELECT platform, 'critic_score' AS col_a, 'user_score' AS col_b, critic_score AS x, user_score AS y FROM clean
      UNION ALL SELECT platform, 'critic_score', 'sales', critic_score, global_sales FROM clean
      UNION ALL SELECT platform, 'user_score', 'sales', user_score, global_sales FROM clean),
p AS (SELECT *, x IS NOT NULL AND y IS NOT NULL AS both_present FROM l),
g AS (SELECT platform, col_a, col_b, count(*) FILTER (WHERE both_present) AS n, regr_sxy(y, x) AS sxy,
             regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM p GROUP BY ALL
      UNION ALL SELECT NULL, col_a, col_b, count(*) FILTER (WHERE both_present), regr_sxy(y, x), regr_sxx(y, x),
             regr_syy(y, x) FROM p GROUP BY col_a, col_b)
SELECT platform, col_a, col_b, n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM g"""

GAME_SALES_ROLLUP_SQL = f"""
WITH {_CLEAN},
g AS (SELECT platform, genre, rating, grouping(platform, genre, rating) AS gid, count(*) AS titles, sum(global_sales) AS sales
      FROM clean GROUP BY ROLLUP (platform, genre, rating))
SELECT platform, genre, rating, CAST(CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       titles, sales, sales / titles AS mean_sales FROM g"""

GAME_REGION_SHARES_SQL = f"""
WITH {_CLEAN},
r AS (SELECT * FROM clean WHERE year BETWEEN 2012 AND 2016),
cells AS (
  SELECT 'na' AS market, 'platform' AS dimension, platform AS value, na_sales AS sales FROM r
  UNION ALL SELECT 'na', 'genre', genre, na_sales FROM r
  UNION ALL SELECT 'eu', 'platform', platform, eu_sales FROM r
  UNION ALL SELECT 'eu', 'genre', genre, eu_sales FROM r
  UNION ALL SELECT 'jp', 'platform', platform, jp_sales FROM r
  UNION ALL SELECT 'jp', 'genre', genre, jp_sales FROM r),
v AS (SELECT market, dimension, value, sum(sales) AS sales FROM cells GROUP BY ALL)
SELECT market, dimension, value, CAST(sales AS DOUBLE) AS sales,
       CASE WHEN sum(sales) OVER (PARTITION BY market, dimension) <> 0
            THEN sales / sum(sales) OVER (PARTITION BY market, dimension) END AS share,
       CAST(row_number() OVER (PARTITION BY market, dimension ORDER BY sales DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM v"""

GAME_RATING_REGION_SALES_SQL = """
WITH t AS (SELECT DISTINCT * FROM game_titles WHERE year_of_release BETWEEN 2012 AND 2016),
m AS (SELECT nullif(upper(trim(rating)), '') AS rating, unnest(['na', 'eu', 'jp']) AS market,
             unnest([na_sales, eu_sales, jp_sales]) AS s FROM t),
r AS (SELECT market, rating, count(*) AS titles, sum(s) AS sales FROM m GROUP BY ALL)
SELECT *, sales / nullif(sum(sales) OVER w, 0) AS share, sales / titles AS mean_sales,
       (sales / titles) / nullif(sum(sales) OVER w / sum(titles) OVER w, 0) AS lift
FROM r WINDOW w AS (PARTITION BY market)"""
