-- NaN is tested through its text form, which also catches NaN payloads
-- that isnan() misses in some engines.
-- Most recent saved score of each merchant and model across runs.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY merchant_id, "Model"
    ORDER BY scored_at DESC, run_id DESC,
             CASE WHEN "MAPE" IS NULL OR CAST("MAPE" AS VARCHAR) ILIKE '%nan%' THEN 1 ELSE 0 END,
             CASE WHEN CAST("MAPE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "MAPE" END ASC NULLS LAST,
             "sMAPE" DESC NULLS LAST, "MAE" DESC NULLS LAST, "RMSE" DESC NULLS LAST,
             "MASE" DESC NULLS LAST) AS rn
  FROM backtest_scores WHERE merchant_id IS NOT NULL
)
SELECT run_id, scored_at, merchant_id, "Model", "MAPE", "sMAPE", "MAE", "RMSE", "MASE"
FROM ranked WHERE rn = 1
