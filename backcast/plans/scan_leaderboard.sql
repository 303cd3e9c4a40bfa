-- Every saved score row, repeats kept, with NaN metrics as NULL (NaN is
-- tested through its text form, which this engine reads reliably).
SELECT run_id, scored_at, merchant_id, "Model",
       CASE WHEN CAST("MAPE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "MAPE" END AS "MAPE",
       CASE WHEN CAST("sMAPE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "sMAPE" END AS "sMAPE",
       CASE WHEN CAST("MAE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "MAE" END AS "MAE",
       CASE WHEN CAST("RMSE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "RMSE" END AS "RMSE",
       CASE WHEN CAST("MASE" AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE "MASE" END AS "MASE"
FROM backtest_scores
