-- Issues of saved score rows, one row per row and issue; an exact repeat is
-- checked like its first copy and each extra copy is also 'repeated'.
WITH s AS (
  SELECT run_id, scored_at, merchant_id, "Model",
         CASE WHEN CAST("MAPE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "MAPE" END AS mape,
         CASE WHEN CAST("sMAPE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "sMAPE" END AS smape,
         CASE WHEN CAST("MAE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "MAE" END AS mae,
         CASE WHEN CAST("RMSE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "RMSE" END AS rmse,
         CASE WHEN CAST("MASE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "MASE" END AS mase,
         row_number() OVER (
           PARTITION BY run_id, scored_at, merchant_id, "Model",
                        CAST("MAPE" AS VARCHAR), CAST("sMAPE" AS VARCHAR), CAST("MAE" AS VARCHAR),
                        CAST("RMSE" AS VARCHAR), CAST("MASE" AS VARCHAR)
         ) AS copy
  FROM backtest_scores
)
SELECT run_id, scored_at, merchant_id, "Model", 'null_merchant' AS issue FROM s WHERE merchant_id IS NULL
UNION ALL
SELECT run_id, scored_at, merchant_id, "Model", 'failed' FROM s
WHERE mape IS NULL OR smape IS NULL OR mae IS NULL OR rmse IS NULL OR mase IS NULL
UNION ALL
SELECT run_id, scored_at, merchant_id, "Model", 'sentinel' FROM s WHERE mape = 1e10 OR mase = 1e8
UNION ALL
SELECT run_id, scored_at, merchant_id, "Model", 'smape_range' FROM s WHERE smape < 0 OR smape > 200
UNION ALL
SELECT run_id, scored_at, merchant_id, "Model", 'rmse_below_mae' FROM s WHERE rmse < mae
UNION ALL
SELECT run_id, scored_at, merchant_id, "Model", 'negative' FROM s
WHERE mape < 0 OR mae < 0 OR rmse < 0 OR mase < 0
UNION ALL
SELECT run_id, scored_at, merchant_id, "Model", 'repeated' FROM s WHERE copy > 1
