-- Trailing three-month mean revenue of each clean series, NULL until the
-- window is full.
SELECT merchant_id, date,
       CASE WHEN t >= 3 THEN
         avg(y) OVER (PARTITION BY merchant_id ORDER BY t ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
       END AS rolling_mean
FROM pts
