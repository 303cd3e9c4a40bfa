-- Seasonal naive forecast: with p = min(12, T), step k takes
-- y[T - p + 1 + (k - 1) mod p], the same month of the last training season.
SELECT p.merchant_id, CAST(p.t - p.tt AS INTEGER) AS step, p.date, s.y AS forecast
FROM pts p JOIN pts s
  ON s.merchant_id = p.merchant_id
 AND s.t = p.tt - least(12, p.tt) + 1 + ((p.t - p.tt - 1) % least(12, p.tt))
WHERE p.t > p.tt
