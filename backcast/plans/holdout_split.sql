-- Months of each clean series numbered 1..n; the last 12 are the holdout.
SELECT merchant_id, date, y AS revenue, CAST(t AS INTEGER) AS t,
       CASE WHEN t > tt THEN CAST(t - tt AS INTEGER) END AS step,
       t > tt AS is_test
FROM pts
