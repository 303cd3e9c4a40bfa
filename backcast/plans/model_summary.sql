-- Mean MAPE per baseline across merchants, ranked best first (ties by model
-- order), labelled with one decimal and a percent sign.
WITH per AS (
  SELECT "Model", model_order,
         avg(CASE WHEN NOT isnan("MAPE") THEN "MAPE" END) AS mean_value
  FROM baseline_leaderboard GROUP BY "Model", model_order
)
SELECT "Model", mean_value,
       CAST(row_number() OVER (ORDER BY mean_value ASC NULLS LAST, model_order) AS INTEGER) AS rank,
       CASE WHEN mean_value IS NOT NULL THEN printf('%.1f', round(mean_value, 1)) || '%' END AS label
FROM per
