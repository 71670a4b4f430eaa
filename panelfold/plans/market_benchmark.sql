-- Equal-weighted mean target per month over the current panel.
WITH panel AS (
  SELECT last_day(eom) AS eom,
         CASE WHEN isfinite(ret_exc_lead1m) THEN ret_exc_lead1m END AS y,
         row_number() OVER (PARTITION BY id, last_day(eom) ORDER BY ingested_at DESC, eom DESC) AS rn
  FROM stock_months
)
SELECT eom, count(*) AS n, avg(y) AS ret
FROM panel WHERE rn = 1 AND y IS NOT NULL GROUP BY eom
