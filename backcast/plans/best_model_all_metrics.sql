-- The winning baseline of every merchant under each metric, ties to the
-- lower model order (values equal to 12 significant digits tie).
WITH long AS (
  SELECT merchant_id, "Model", model_order, 'MAPE' AS "Best_By", "MAPE" AS value FROM baseline_leaderboard
  UNION ALL SELECT merchant_id, "Model", model_order, 'sMAPE', "sMAPE" FROM baseline_leaderboard
  UNION ALL SELECT merchant_id, "Model", model_order, 'MAE', "MAE" FROM baseline_leaderboard
  UNION ALL SELECT merchant_id, "Model", model_order, 'RMSE', "RMSE" FROM baseline_leaderboard
  UNION ALL SELECT merchant_id, "Model", model_order, 'MASE', "MASE" FROM baseline_leaderboard
)
SELECT merchant_id, "Best_By", "Model", value FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id, "Best_By" ORDER BY CAST(printf('%.11e', value) AS DOUBLE), model_order) AS rn
  FROM long WHERE value IS NOT NULL AND NOT isnan(value)
) WHERE rn = 1
