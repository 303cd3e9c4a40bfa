-- Merchants, mean MAPE and mean MASE per business vertical and baseline; a
-- merchant's vertical is its most frequent trimmed, lower-cased value.
WITH v AS (
  SELECT merchant_id, lower(trim(vertical)) AS vertical, count(*) AS c
  FROM merchant_months
  WHERE merchant_id IS NOT NULL AND vertical IS NOT NULL
  GROUP BY merchant_id, lower(trim(vertical))
), mv AS (
  SELECT merchant_id, vertical FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY c DESC, vertical) AS rn FROM v
  ) WHERE rn = 1
)
SELECT mv.vertical, lb."Model", count(*) AS n,
       avg(CASE WHEN NOT isnan(lb."MAPE") THEN lb."MAPE" END) AS "mean_MAPE",
       avg(CASE WHEN NOT isnan(lb."MASE") THEN lb."MASE" END) AS "mean_MASE"
FROM baseline_leaderboard lb LEFT JOIN mv USING (merchant_id)
GROUP BY mv.vertical, lb."Model"
