-- Relative MAPE reduction of each baseline against Seasonal Naive.
WITH per AS (
  SELECT "Model", avg(CASE WHEN NOT isnan("MAPE") THEN "MAPE" END) AS mean_value
  FROM baseline_leaderboard GROUP BY "Model"
), base AS (
  SELECT max(CASE WHEN "Model" = 'Seasonal Naive' THEN mean_value END) AS b FROM per
)
SELECT "Model", mean_value,
       CASE WHEN "Model" = 'Seasonal Naive' THEN 0.0
            WHEN b IS NOT NULL AND b <> 0 THEN 100.0 * (b - mean_value) / b END AS improvement_pct
FROM per, base
