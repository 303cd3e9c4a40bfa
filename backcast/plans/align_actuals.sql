-- Every baseline forecast step of each clean series beside its holdout month
-- and actual revenue.
, tail AS (
  SELECT p.merchant_id, CAST(p.t - p.tt AS INTEGER) AS step, p.date, p.y AS actual,
         c.y AS y_last, (a.y + b.y + c.y) / 3.0 AS sma,
         (1.0 * a.y + 2.0 * b.y + 3.0 * c.y) / 6.0 AS wma, s.y AS seasonal
  FROM pts p
  JOIN pts a ON a.merchant_id = p.merchant_id AND a.t = p.tt - 2
  JOIN pts b ON b.merchant_id = p.merchant_id AND b.t = p.tt - 1
  JOIN pts c ON c.merchant_id = p.merchant_id AND c.t = p.tt
  JOIN pts s ON s.merchant_id = p.merchant_id
            AND s.t = p.tt - least(12, p.tt) + 1 + ((p.t - p.tt - 1) % least(12, p.tt))
  WHERE p.t > p.tt
)
SELECT merchant_id, 'Naive' AS model, step, date, actual, y_last AS forecast FROM tail
UNION ALL
SELECT merchant_id, 'Seasonal Naive', step, date, actual, seasonal FROM tail
UNION ALL
SELECT merchant_id, 'SMA(3)', step, date, actual, sma FROM tail
UNION ALL
SELECT merchant_id, 'WMA(1,2,3)', step, date, actual, wma FROM tail
