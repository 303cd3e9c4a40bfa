-- Baseline backtest: the four baseline forecasts of every clean merchant
-- series scored with MAPE, sMAPE, MAE, RMSE and MASE over its last 12 months.
WITH prep AS (
  SELECT merchant_id,
         CAST(date_trunc('month', date) AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM merchant_months
  WHERE merchant_id IS NOT NULL
), cells AS (
  SELECT merchant_id, date, count(*) AS n_rows, count(revenue) AS n_rev, max(revenue) AS revenue
  FROM prep GROUP BY merchant_id, date
), prof AS (
  SELECT merchant_id, min(date) AS first_month,
         date_diff('month', min(date), max(date)) + 1 AS n,
         count(*) AS n_present, max(n_rows) AS max_rows,
         sum(CASE WHEN n_rev < n_rows THEN 1 ELSE 0 END) AS n_gappy
  FROM cells GROUP BY merchant_id
), clean AS (
  SELECT merchant_id, first_month, n, n - 12 AS tt
  FROM prof
  WHERE max_rows = 1 AND n_gappy = 0 AND n_present = n AND n >= 24
), pts AS (
  SELECT c.merchant_id, date_diff('month', k.first_month, c.date) + 1 AS t, k.tt, c.revenue AS y
  FROM cells c JOIN clean k USING (merchant_id)
), per AS (
  SELECT merchant_id, tt,
         max(CASE WHEN t = tt THEN y END) AS y_last,
         max(CASE WHEN t = tt - 1 THEN y END) AS y_prev,
         max(CASE WHEN t = tt - 2 THEN y END) AS y_prev2
  FROM pts GROUP BY merchant_id, tt
), scale AS (
  SELECT a.merchant_id,
         CASE WHEN avg(abs(a.y - b.y)) IS NULL OR avg(abs(a.y - b.y)) = 0 THEN 1e-8
              ELSE avg(abs(a.y - b.y)) END AS scale
  FROM pts a JOIN pts b ON a.merchant_id = b.merchant_id AND b.t = a.t - 12
  WHERE a.t <= a.tt
  GROUP BY a.merchant_id
), fc AS (
  SELECT p.merchant_id, p.t - p.tt AS step, p.y AS actual, m.model, m.model_order,
         CASE m.model_order
           WHEN 1 THEN per.y_last
           WHEN 2 THEN s.y
           WHEN 3 THEN (per.y_prev2 + per.y_prev + per.y_last) / 3.0
           ELSE (1.0 * per.y_prev2 + 2.0 * per.y_prev + 3.0 * per.y_last) / 6.0
         END AS f
  FROM pts p
  JOIN per USING (merchant_id)
  JOIN pts s ON s.merchant_id = p.merchant_id AND s.t = p.t - 12
  CROSS JOIN (VALUES ('Naive', 1), ('Seasonal Naive', 2), ('SMA(3)', 3), ('WMA(1,2,3)', 4))
       AS m(model, model_order)
  WHERE p.t > p.tt
)
SELECT fc.merchant_id, fc.model AS "Model", CAST(fc.model_order AS INTEGER) AS model_order,
       100 * avg(abs((actual - f) / greatest(actual, 1e-8))) AS "MAPE",
       100 * avg(2 * abs(f - actual) / greatest(abs(actual) + abs(f), 1e-8)) AS "sMAPE",
       avg(abs(actual - f)) AS "MAE",
       sqrt(avg((actual - f) * (actual - f))) AS "RMSE",
       avg(abs(actual - f)) / coalesce(max(scale.scale), 1e-8) AS "MASE"
FROM fc LEFT JOIN scale USING (merchant_id)
GROUP BY fc.merchant_id, fc.model, fc.model_order
