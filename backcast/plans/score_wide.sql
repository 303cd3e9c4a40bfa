-- Scores of every present model column of each merchant's saved forecast
-- sheet against its actual column; MASE uses the merchant's panel revenue
-- before the sheet's first month.
WITH long AS (
  SELECT merchant_id, date, actual, 'Naive' AS "Model", 1 AS sheet_order, naive AS f FROM forecast_sheets
  UNION ALL SELECT merchant_id, date, actual, 'Seasonal Naive', 2, seasonal_naive FROM forecast_sheets
  UNION ALL SELECT merchant_id, date, actual, 'SMA(3)', 3, sma_3 FROM forecast_sheets
  UNION ALL SELECT merchant_id, date, actual, 'WMA', 4, wma FROM forecast_sheets
  UNION ALL SELECT merchant_id, date, actual, 'SES', 5, ses FROM forecast_sheets
  UNION ALL SELECT merchant_id, date, actual, 'Holt', 6, holt FROM forecast_sheets
  UNION ALL SELECT merchant_id, date, actual, 'Holt-Winters', 7, holt_winters FROM forecast_sheets
  UNION ALL SELECT merchant_id, date, actual, 'SARIMA', 8, sarima FROM forecast_sheets
), present AS (
  SELECT merchant_id, "Model" FROM long GROUP BY merchant_id, "Model" HAVING count(f) > 0
), pairs AS (
  SELECT l.merchant_id, l."Model", l.sheet_order, l.actual AS y,
         CASE WHEN isnan(l.f) THEN NULL ELSE l.f END AS f
  FROM long l JOIN present USING (merchant_id, "Model")
), firsts AS (
  SELECT merchant_id, min(date) AS sheet_first FROM forecast_sheets GROUP BY merchant_id
), prep AS (
  SELECT merchant_id, CAST(date_trunc('month', date) AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM merchant_months WHERE merchant_id IS NOT NULL
), cells AS (
  SELECT merchant_id, date, count(*) AS n_rows, count(revenue) AS n_rev, max(revenue) AS revenue
  FROM prep GROUP BY merchant_id, date
), before AS (
  SELECT c.*, s.sheet_first FROM cells c JOIN firsts s USING (merchant_id) WHERE c.date < s.sheet_first
), hist AS (
  SELECT merchant_id, min(date) AS first_month, any_value(sheet_first) AS sheet_first,
         count(*) AS n_present, max(n_rows) AS max_rows,
         sum(CASE WHEN n_rev < n_rows THEN 1 ELSE 0 END) AS n_gappy
  FROM before GROUP BY merchant_id
), hist_ok AS (
  SELECT merchant_id, first_month, date_diff('month', first_month, sheet_first) AS tt
  FROM hist
  WHERE n_present = date_diff('month', first_month, sheet_first) AND max_rows = 1 AND n_gappy = 0
), diffs AS (
  SELECT a.merchant_id, avg(abs(a.revenue - b.revenue)) AS d
  FROM before a JOIN before b ON b.merchant_id = a.merchant_id AND b.date = CAST(a.date - INTERVAL 12 MONTH AS DATE)
  GROUP BY a.merchant_id
), scale AS (
  SELECT h.merchant_id,
         CASE WHEN h.tt <= 12 OR d.d IS NULL OR d.d = 0 THEN 1e-8 ELSE d.d END AS scale
  FROM hist_ok h LEFT JOIN diffs d USING (merchant_id)
), scored AS (
  SELECT merchant_id, "Model", sheet_order,
         count(*) = count(f) AS complete,
         100.0 * avg(abs((y - f) / greatest(y, 1e-8))) AS mape,
         100.0 * avg(2.0 * abs(f - y) / greatest(abs(y) + abs(f), 1e-8)) AS smape,
         avg(abs(y - f)) AS mae,
         sqrt(avg((y - f) * (y - f))) AS rmse
  FROM pairs GROUP BY merchant_id, "Model", sheet_order
)
SELECT s.merchant_id, s."Model", s.sheet_order,
       CASE WHEN complete THEN mape END AS "MAPE",
       CASE WHEN complete THEN smape END AS "sMAPE",
       CASE WHEN complete THEN mae END AS "MAE",
       CASE WHEN complete THEN rmse END AS "RMSE",
       CASE WHEN complete THEN mae / c.scale END AS "MASE"
FROM scored s LEFT JOIN scale c USING (merchant_id)
