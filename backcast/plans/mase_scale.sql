-- Per clean merchant series: mean absolute seasonal (lag 12) difference of
-- training revenue, and the MASE scale derived from it.
WITH prep AS (
  SELECT merchant_id, CAST(date_trunc('month', date) AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM merchant_months WHERE merchant_id IS NOT NULL
), cells AS (
  SELECT merchant_id, date, count(*) AS n_rows, count(revenue) AS n_rev, max(revenue) AS y
  FROM prep GROUP BY merchant_id, date
), prof AS (
  SELECT merchant_id, min(date) AS first_month,
         date_diff('month', min(date), max(date)) + 1 AS n,
         count(*) AS n_present, max(n_rows) AS max_rows,
         sum(CASE WHEN n_rev < n_rows THEN 1 ELSE 0 END) AS n_gappy
  FROM cells GROUP BY merchant_id
), clean AS (
  SELECT merchant_id, first_month, n - 12 AS tt FROM prof
  WHERE max_rows = 1 AND n_gappy = 0 AND n_present = n AND n >= 24
), pts AS (
  SELECT c.merchant_id, date_diff('month', k.first_month, c.date) + 1 AS t, k.tt, c.y
  FROM cells c JOIN clean k USING (merchant_id)
), d AS (
  SELECT a.merchant_id, avg(abs(a.y - b.y)) AS d
  FROM pts a JOIN pts b ON a.merchant_id = b.merchant_id AND b.t = a.t - 12
  WHERE a.t <= a.tt AND a.t > 12
  GROUP BY a.merchant_id
)
SELECT k.merchant_id, d.d,
       CASE WHEN d.d IS NULL OR d.d = 0 THEN 1e-8 ELSE d.d END AS scale
FROM clean k LEFT JOIN d USING (merchant_id)
