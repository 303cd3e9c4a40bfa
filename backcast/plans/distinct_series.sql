-- Distinct non-null merchants of the feed and their row counts.
SELECT merchant_id, count(*) AS n_rows
FROM merchant_months
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
