-- Box statistics of MAPE across merchants per baseline: linearly
-- interpolated quartiles and whiskers at the furthest values within 1.5 IQR.
WITH x AS (
  SELECT "Model", "MAPE" AS x FROM baseline_leaderboard
  WHERE "MAPE" IS NOT NULL AND NOT isnan("MAPE")
), q AS (
  SELECT "Model", count(*) AS n, avg(x) AS mean_value,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM x GROUP BY "Model"
), w AS (
  SELECT q."Model",
         min(CASE WHEN x.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN x.x END) AS wl,
         max(CASE WHEN x.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN x.x END) AS wh
  FROM q JOIN x USING ("Model") GROUP BY q."Model"
)
SELECT "Model", n, mean_value, q1, median, q3,
       least(wl, q1) AS whisker_low, greatest(wh, q3) AS whisker_high
FROM q JOIN w USING ("Model")
