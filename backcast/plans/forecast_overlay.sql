-- Training history, holdout actuals and the four baseline forecasts of each
-- clean series on one time axis; is_best marks the MAPE winner's rows.
, fc AS (
  SELECT p.merchant_id, p.date, p.y AS actual, c.y AS naive, s.y AS seasonal,
         (a.y + b.y + c.y) / 3.0 AS sma, (1.0 * a.y + 2.0 * b.y + 3.0 * c.y) / 6.0 AS wma
  FROM pts p
  JOIN pts a ON a.merchant_id = p.merchant_id AND a.t = p.tt - 2
  JOIN pts b ON b.merchant_id = p.merchant_id AND b.t = p.tt - 1
  JOIN pts c ON c.merchant_id = p.merchant_id AND c.t = p.tt
  JOIN pts s ON s.merchant_id = p.merchant_id
            AND s.t = p.tt - least(12, p.tt) + 1 + ((p.t - p.tt - 1) % least(12, p.tt))
  WHERE p.t > p.tt
), long AS (
  SELECT merchant_id, date, actual, 'Naive' AS model, 1 AS o, naive AS f FROM fc
  UNION ALL SELECT merchant_id, date, actual, 'Seasonal Naive', 2, seasonal FROM fc
  UNION ALL SELECT merchant_id, date, actual, 'SMA(3)', 3, sma FROM fc
  UNION ALL SELECT merchant_id, date, actual, 'WMA(1,2,3)', 4, wma FROM fc
), mape AS (
  SELECT merchant_id, model, o, 100.0 * avg(abs((actual - f) / greatest(actual, 1e-8))) AS v
  FROM long GROUP BY merchant_id, model, o
), best AS (
  SELECT merchant_id, model FROM (
    SELECT *, row_number() OVER (
      PARTITION BY merchant_id ORDER BY CAST(printf('%.11e', v) AS DOUBLE), o) AS rn
    FROM mape WHERE v IS NOT NULL
  ) WHERE rn = 1
)
SELECT merchant_id, date, 'Train' AS series, y AS value, false AS is_holdout, false AS is_best
FROM pts WHERE t <= tt
UNION ALL
SELECT merchant_id, date, 'Actual', y, true, false FROM pts WHERE t > tt
UNION ALL
SELECT l.merchant_id, l.date, l.model, l.f, true, b.model IS NOT NULL
FROM long l LEFT JOIN best b ON b.merchant_id = l.merchant_id AND b.model = l.model
