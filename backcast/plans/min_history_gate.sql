-- Prepared rows (repeats kept) of merchants whose calendar span, gaps
-- counted, is at least max(24, 12 + 6) months.
WITH prep AS (
  SELECT merchant_id,
         CAST(date_trunc('month', date) AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM merchant_months
  WHERE merchant_id IS NOT NULL
), spans AS (
  SELECT merchant_id, date_diff('month', min(date), max(date)) + 1 AS n_months
  FROM prep GROUP BY merchant_id
)
SELECT p.merchant_id, p.date, p.revenue, CAST(s.n_months AS INTEGER) AS n_months
FROM prep p JOIN spans s USING (merchant_id)
WHERE s.n_months >= 24
