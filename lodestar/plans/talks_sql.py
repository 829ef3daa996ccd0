"""Reference SQL (DuckDB dialect) stating what the talk jobs return."""

TALK_STATISTICS_SQL = """
WITH t AS (SELECT DISTINCT * FROM talks),
g AS (SELECT *, unnest(list_append(list_distinct(list_filter(list_transform(tags, lambda x: lower(trim(x))),
                                                             lambda x: x IS NOT NULL AND x <> '')), NULL)) AS topic FROM t)
SELECT topic, CAST(year(published_at) AS INTEGER) AS year, count(*) AS talks, count(DISTINCT lower(trim(speaker))) AS speakers,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views, median(views) AS median_views, median(duration_s / 60) AS median_minutes,
       1000 * sum(comments) FILTER (WHERE views IS NOT NULL) / nullif(sum(views) FILTER (WHERE comments IS NOT NULL), 0)
         AS comments_per_1000,
       arg_max(talk_id, (views, -talk_id)) FILTER (WHERE views IS NOT NULL) AS top_talk_id
FROM g GROUP BY ALL"""
