-- Naive forecast: the last training value at every holdout step.
SELECT p.merchant_id, CAST(p.t - p.tt AS INTEGER) AS step, p.date, l.y AS forecast
FROM pts p JOIN pts l ON l.merchant_id = p.merchant_id AND l.t = p.tt
WHERE p.t > p.tt
