-- Per run and model of the saved scores (distinct rows with a merchant and a
-- usable MAPE): mean, interpolated quartiles, box-plot whiskers, outliers
-- and a one-decimal label.
WITH x AS (
  SELECT DISTINCT run_id, scored_at, merchant_id, "Model", "MAPE", "sMAPE", "MAE", "RMSE", "MASE"
  FROM backtest_scores WHERE merchant_id IS NOT NULL
), v AS (
  SELECT run_id, "Model", "MAPE" AS x FROM x WHERE "MAPE" IS NOT NULL AND NOT CAST("MAPE" AS VARCHAR) ILIKE '%nan%'
), q AS (
  SELECT run_id, "Model", count(*) AS n, avg(x) AS mean_value,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY run_id, "Model"
), w AS (
  SELECT q.run_id, q."Model",
         least(min(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END), any_value(q.q1)) AS whisker_low,
         greatest(max(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END), any_value(q.q3)) AS whisker_high
  FROM q JOIN v USING (run_id, "Model") GROUP BY q.run_id, q."Model"
)
SELECT q.run_id, q."Model", q.n, q.mean_value, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM v WHERE v.run_id = q.run_id AND v."Model" = q."Model"
          AND (v.x < w.whisker_low OR v.x > w.whisker_high)) AS n_outliers,
       printf('%.1f', round(q.mean_value, 1)) || '%' AS label
FROM q JOIN w USING (run_id, "Model")
