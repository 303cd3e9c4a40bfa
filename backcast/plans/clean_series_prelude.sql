-- Clean monthly series shared by several reference queries: non-null
-- merchants, dates floored to the month, NaN revenue as NULL; a series is
-- clean when it spans at least 24 months and each month holds exactly one row
-- with a revenue.  pts numbers its months t = 1..n; tt is the training length.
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
  SELECT c.merchant_id, c.date, date_diff('month', k.first_month, c.date) + 1 AS t, k.tt,
         c.revenue AS y
  FROM cells c JOIN clean k USING (merchant_id)
)
