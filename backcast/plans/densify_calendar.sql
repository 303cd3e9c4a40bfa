-- Prepared rows (repeats kept) plus one empty row for each month missing
-- between a merchant's own first and last month.
WITH prep AS (
  SELECT merchant_id,
         CAST(date_trunc('month', date) AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM merchant_months
  WHERE merchant_id IS NOT NULL
), spans AS (
  SELECT merchant_id, min(date) AS lo, max(date) AS hi FROM prep GROUP BY merchant_id
), months AS (
  SELECT s.merchant_id, CAST(g.d AS DATE) AS date
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS d) g
)
SELECT merchant_id, date, revenue, false AS is_added FROM prep
UNION ALL
SELECT m.merchant_id, m.date, CAST(NULL AS DOUBLE) AS revenue, true AS is_added
FROM months m
WHERE NOT EXISTS (SELECT 1 FROM prep p WHERE p.merchant_id = m.merchant_id AND p.date = m.date)
