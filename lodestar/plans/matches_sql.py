"""Reference SQL (DuckDB dialect) stating what the match jobs return."""

MATCH_HERO_PAIRS_SQL = """
WITH h AS (SELECT match_id, side, lower(trim(hero)) AS hero, bool_or(won) AS won
           FROM match_players WHERE won IS NOT NULL GROUP BY ALL),
own AS (SELECT hero, avg(CAST(won AS INTEGER)) AS rate FROM h GROUP BY 1),
p AS (SELECT a.hero AS hero_a, b.hero AS hero_b, count(*) AS matches, count(*) FILTER (WHERE a.won AND b.won) AS wins
      FROM h a JOIN h b USING (match_id, side) WHERE a.hero < b.hero GROUP BY ALL)
SELECT p.*, wins / matches AS win_rate, (a.rate + b.rate) / 2 AS expected, wins / matches - (a.rate + b.rate) / 2 AS synergy
FROM p JOIN own a ON a.hero = hero_a JOIN own b ON b.hero = hero_b"""
