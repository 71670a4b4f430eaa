-- Mean squared error of each model's current forecasts against realised targets.
WITH fc AS (
  SELECT model, id, last_day(eom) AS eom, pred, made_at,
         row_number() OVER (PARTITION BY model, id, last_day(eom) ORDER BY made_at DESC) AS rn
  FROM forecasts
), current_fc AS (
  SELECT model, id, eom, CASE WHEN isfinite(pred) THEN pred END AS pred FROM fc WHERE rn = 1
), panel AS (
  SELECT id, last_day(eom) AS eom,
         CASE WHEN isfinite(ret_exc_lead1m) THEN ret_exc_lead1m END AS y,
         row_number() OVER (PARTITION BY id, last_day(eom) ORDER BY ingested_at DESC, eom DESC) AS rn
  FROM stock_months
), scored AS (
  SELECT f.model, f.id, f.eom, f.pred, p.y
  FROM current_fc f JOIN panel p ON p.id = f.id AND p.eom = f.eom AND p.rn = 1
  WHERE f.pred IS NOT NULL AND p.y IS NOT NULL
)
SELECT model, count(*) AS n, avg((y - pred) * (y - pred)) AS mse
FROM scored GROUP BY model
