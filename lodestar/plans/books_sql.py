"""Reference SQL (DuckDB dialect) stating what the book-shop jobs return."""

_LATEST = """
lt AS (SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
              arg_max(status, (fetched_at, page_id)) AS status, arg_max(html, (fetched_at, page_id)) AS html,
              count(*) AS fetches
       FROM book_pages GROUP BY url)"""

_RECORDS = _LATEST + r""",
pg AS (SELECT url, regexp_replace(regexp_replace(regexp_replace(html, '(?is)<script\b.*?</script\s*>', '', 'g'),
                                                 '(?is)<style\b.*?</style\s*>', '', 'g'), '(?s)<!--.*?-->', '', 'g') AS h
       FROM lt WHERE status = 200 AND ends_with(url, '/index.html') AND contains(url, '/catalogue/')
             AND NOT regexp_matches(url, 'page-\d+\.html$')),
f AS (SELECT url, h,
             CASE WHEN regexp_matches(h, '(?is)<h1\b[^>]*>(.*?)</h1>') THEN regexp_extract(h, '(?is)<h1\b[^>]*>(.*?)</h1>', 1) END AS t,
             CASE WHEN regexp_matches(h, '(?is)<[a-z0-9]+[^>]*class\s*=\s*["''][^"'']*\bprice_color\b[^"'']*["''][^>]*>(.*?)<')
                  THEN regexp_replace(regexp_extract(h, '(?is)<[a-z0-9]+[^>]*class\s*=\s*["''][^"'']*\bprice_color\b[^"'']*["''][^>]*>(.*?)<', 1), '\s', '', 'g') END AS pt,
             regexp_extract_all(coalesce(CASE WHEN regexp_matches(h, '(?is)<ul[^>]*class\s*=\s*["''][^"'']*breadcrumb[^"'']*["''][^>]*>(.*?)</ul>')
                  THEN regexp_extract(h, '(?is)<ul[^>]*class\s*=\s*["''][^"'']*breadcrumb[^"'']*["''][^>]*>(.*?)</ul>', 1) END, ''),
                  '(?is)<a\b[^>]*>(.*?)</a>', 1) AS crumbs,
             CASE WHEN regexp_matches(h, '(?is)<th>\s*UPC\s*</th>\s*<td[^>]*>(.*?)</td>') THEN regexp_extract(h, '(?is)<th>\s*UPC\s*</th>\s*<td[^>]*>(.*?)</td>', 1) END AS u
      FROM pg),
records AS (
  SELECT url,
         trim(replace(replace(replace(replace(replace(regexp_replace(t, '<[^>]*>', '', 'g'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&')) AS title,
         CAST(CASE WHEN regexp_matches(pt, '(\d+(?:\.\d+)?)') THEN regexp_extract(pt, '(\d+(?:\.\d+)?)', 1) END AS DECIMAL(10,2)) AS price,
         CASE WHEN regexp_matches(h, 'In stock \((\d+) available\)') THEN CAST(regexp_extract(h, 'In stock \((\d+) available\)', 1) AS INTEGER)
              WHEN contains(h, 'Out of stock') THEN 0 END AS in_stock,
         CASE regexp_extract(h, 'star-rating\s+(One|Two|Three|Four|Five)\b', 1)
              WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 END AS rating,
         CASE WHEN len(crumbs) >= 2 THEN trim(replace(replace(replace(replace(replace(regexp_replace(crumbs[2], '<[^>]*>', '', 'g'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&')) END AS category,
         trim(replace(replace(replace(replace(replace(regexp_replace(u, '<[^>]*>', '', 'g'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&')) AS upc
  FROM f)"""

BOOK_PAGES_LATEST_SQL = f"WITH {_LATEST} SELECT url, page_id, fetched_at, status, html, fetches FROM lt"

BOOK_CATALOGUE_SCRAPE_SQL = f"WITH {_RECORDS} SELECT * FROM records"

BOOK_CATEGORY_SUMMARY_SQL = f"""
WITH {_RECORDS}
SELECT category, count(*) AS books, count(price) AS priced, avg(CAST(price AS DOUBLE)) AS mean_price,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,
       count(*) FILTER (WHERE in_stock > 0) / count(*) AS in_stock_share, avg(rating) AS mean_rating
FROM records GROUP BY category"""
