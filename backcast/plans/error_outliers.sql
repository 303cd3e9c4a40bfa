-- Saved MAPE scores beyond their run's and model's box-plot whiskers
-- (distinct rows with a merchant and a usable MAPE).
WITH x AS (
  SELECT DISTINCT run_id, scored_at, merchant_id, "Model", "MAPE", "sMAPE", "MAE", "RMSE", "MASE"
  FROM backtest_scores WHERE merchant_id IS NOT NULL
), v AS (
  SELECT run_id, "Model", merchant_id, "MAPE" AS x FROM x
  WHERE "MAPE" IS NOT NULL AND NOT CAST("MAPE" AS VARCHAR) ILIKE '%nan%'
), q AS (
  SELECT run_id, "Model", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY run_id, "Model"
), w AS (
  SELECT q.run_id, q."Model",
         least(min(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END), any_value(q.q1)) AS lo,
         greatest(max(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END), any_value(q.q3)) AS hi
  FROM q JOIN v USING (run_id, "Model") GROUP BY q.run_id, q."Model"
)
SELECT v.run_id, v."Model", v.merchant_id, v.x AS value,
       CASE WHEN v.x < w.lo THEN 'low' ELSE 'high' END AS side
FROM v JOIN w USING (run_id, "Model")
WHERE v.x < w.lo OR v.x > w.hi
