-- Weighted moving average with weights 1, 2, 3, the newest value weighted
-- most, at every holdout step.
SELECT p.merchant_id, CAST(p.t - p.tt AS INTEGER) AS step, p.date,
       (1.0 * a.y + 2.0 * b.y + 3.0 * c.y) / 6.0 AS forecast
FROM pts p
JOIN pts a ON a.merchant_id = p.merchant_id AND a.t = p.tt - 2
JOIN pts b ON b.merchant_id = p.merchant_id AND b.t = p.tt - 1
JOIN pts c ON c.merchant_id = p.merchant_id AND c.t = p.tt
WHERE p.t > p.tt
