"""Reference SQL (DuckDB dialect) stating what the forest-game jobs return."""

_PURCHASES = "pu AS (SELECT DISTINCT ON (transaction_id) * FROM forest_purchases)"

FOREST_PAYER_SHARE_SQL = f"""
WITH {_PURCHASES},
f AS (SELECT p.*, p.player_id IN (SELECT player_id FROM pu WHERE amount > 0) AS is_payer FROM forest_players p),
l AS (SELECT 'race' AS attribute, race AS value, is_payer FROM f
      UNION ALL SELECT 'char_class', char_class, is_payer FROM f
      UNION ALL SELECT 'all', NULL, is_payer FROM f),
o AS (SELECT count(*) FILTER (WHERE is_payer) / count(*) AS s FROM f)
SELECT attribute, value, count(*) AS players, count(*) FILTER (WHERE is_payer) AS payers,
       count(*) FILTER (WHERE is_payer) / count(*) AS payer_share,
       CASE WHEN (SELECT s FROM o) <> 0 THEN (count(*) FILTER (WHERE is_payer) / count(*)) / (SELECT s FROM o) END AS lift
FROM l GROUP BY ALL"""

FOREST_PAYER_RACE_CLASS_SQL = """
WITH f AS (SELECT race, char_class, player_id IN (SELECT player_id FROM forest_purchases WHERE amount > 0) AS pays
           FROM forest_players),
s AS (SELECT (SELECT count(*) FILTER (WHERE pays) / count(*) FROM f) AS total),
r AS (SELECT race, count(*) FILTER (WHERE pays) / count(*) AS share FROM f GROUP BY 1),
c AS (SELECT char_class, count(*) FILTER (WHERE pays) / count(*) AS share FROM f GROUP BY 1),
b AS (SELECT race, char_class, count(*) AS players, count(*) FILTER (WHERE pays) AS payers FROM f GROUP BY ALL)
SELECT b.*, payers / players AS payer_share, payers / players / nullif(total, 0) AS lift,
       r.share * c.share / nullif(total, 0) AS expected,
       payers / players - r.share * c.share / nullif(total, 0) AS surplus
FROM b JOIN r ON b.race IS NOT DISTINCT FROM r.race JOIN c ON b.char_class IS NOT DISTINCT FROM c.char_class, s"""

FOREST_PURCHASE_ACTIVITY_SQL = f"""
WITH {_PURCHASES},
k AS (SELECT pu.*, p.race FROM pu JOIN forest_players p USING (player_id)),
a AS (SELECT race, count(DISTINCT player_id) FILTER (WHERE amount > 0) AS payers,
             count(*) FILTER (WHERE amount > 0) AS purchases,
             coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS spend,
             avg(amount) FILTER (WHERE amount > 0) AS mean_amount,
             quantile_cont(amount, 0.5) FILTER (WHERE amount > 0) AS median_amount,
             count(*) FILTER (WHERE amount = 0) AS zero_purchases FROM k GROUP BY race)
SELECT r.race, coalesce(payers, 0) AS payers, coalesce(purchases, 0) AS purchases,
       CASE WHEN payers > 0 THEN purchases / payers END AS purchases_per_payer, coalesce(spend, 0) AS spend,
       CASE WHEN payers > 0 THEN spend / payers END AS spend_per_payer, mean_amount, median_amount,
       coalesce(zero_purchases, 0) AS zero_purchases
FROM (SELECT DISTINCT race FROM forest_players) r LEFT JOIN a USING (race)"""

FOREST_ITEM_POPULARITY_SQL = f"""
WITH {_PURCHASES},
p AS (SELECT * FROM pu WHERE amount > 0),
i AS (SELECT item_code, count(*) AS purchases, count(DISTINCT player_id) AS buyers FROM p GROUP BY 1)
SELECT item_code, purchases, purchases / (SELECT count(*) FROM p) AS purchase_share, buyers,
       buyers / (SELECT count(DISTINCT player_id) FROM p) AS buyer_share,
       CAST(row_number() OVER (ORDER BY purchases DESC, item_code) AS INTEGER) AS rank FROM i"""

FOREST_AMOUNT_OUTLIERS_SQL = f"""
WITH {_PURCHASES},
p AS (SELECT * FROM pu WHERE amount > 0),
b AS (SELECT quantile_cont(amount, 0.01) AS lo, quantile_cont(amount, 0.99) AS hi FROM p)
SELECT transaction_id, player_id, amount, lo, hi FROM p, b WHERE amount BETWEEN lo AND hi"""

FOREST_PAYER_FLAG_AUDIT_SQL = f"""
WITH {_PURCHASES},
s AS (SELECT player_id, count(*) FILTER (WHERE amount > 0) AS paid_purchases,
             sum(amount) FILTER (WHERE amount > 0) AS spend FROM pu GROUP BY 1)
SELECT p.player_id, p.payer AS payer_flag, coalesce(s.paid_purchases, 0) AS paid_purchases,
       coalesce(s.spend, 0) AS spend
FROM forest_players p LEFT JOIN s USING (player_id)
WHERE p.payer <> CASE WHEN coalesce(s.paid_purchases, 0) > 0 THEN 1 ELSE 0 END"""

FOREST_FIRST_PURCHASE_DELAY_SQL = """
WITH e AS (SELECT a.player_id, a.registered_at, p.race FROM forest_accounts a JOIN forest_players p USING (player_id)
           WHERE a.registered_at >= TIMESTAMP '2022-01-01'),
f AS (SELECT e.player_id, min(ts) AS ts FROM e JOIN forest_purchases USING (player_id)
      WHERE amount > 0 AND ts >= registered_at GROUP BY 1),
h AS (SELECT race, registered_at, ts, unnest([1, 7, 30, 90]) AS days FROM e LEFT JOIN f USING (player_id)),
c AS (SELECT race, days, count(*) FILTER (WHERE registered_at + to_days(days) <= TIMESTAMP '2023-01-01') AS players,
             count(*) FILTER (WHERE registered_at + to_days(days) <= TIMESTAMP '2023-01-01'
                              AND ts <= registered_at + to_days(days)) AS buyers FROM h GROUP BY ALL)
SELECT *, CASE WHEN players > 0 THEN buyers / players END AS share FROM c"""
