-- Simple moving average: the mean of the last three training values at
-- every holdout step (clean series always have at least 12).
SELECT p.merchant_id, CAST(p.t - p.tt AS INTEGER) AS step, p.date,
       (a.y + b.y + c.y) / 3.0 AS forecast
FROM pts p
JOIN pts a ON a.merchant_id = p.merchant_id AND a.t = p.tt - 2
JOIN pts b ON b.merchant_id = p.merchant_id AND b.t = p.tt - 1
JOIN pts c ON c.merchant_id = p.merchant_id AND c.t = p.tt
WHERE p.t > p.tt
