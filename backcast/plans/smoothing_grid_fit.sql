-- Simple exponential smoothing of each clean series on alpha = 0, 0.01, ..,
-- 1: level starts at the first value, SSE sums one-step errors from the
-- second value on; least SSE wins (ties to the smaller alpha).
, grid AS (
  SELECT CAST(i AS DOUBLE) / 100.0 AS alpha FROM range(0, 101) AS r(i)
), fold AS (
  SELECT p.merchant_id, g.alpha, 1 AS t, p.tt, p.y AS l, CAST(0.0 AS DOUBLE) AS sse
  FROM pts p JOIN grid g ON p.t = 1
  UNION ALL
  SELECT f.merchant_id, f.alpha, f.t + 1, f.tt,
         f.alpha * p.y + (1 - f.alpha) * f.l,
         f.sse + (p.y - f.l) * (p.y - f.l)
  FROM fold f JOIN pts p ON p.merchant_id = f.merchant_id AND p.t = f.t + 1
  WHERE f.t < f.tt
)
SELECT merchant_id, alpha, sse, l AS forecast FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY sse, alpha) AS rn
  FROM fold WHERE t = tt
) WHERE rn = 1
