-- Model columns of saved forecast sheets (not null on all of a merchant's
-- rows) whose usable values number other than 12.
WITH long AS (
  SELECT merchant_id, 'Naive' AS model, naive AS f FROM forecast_sheets
  UNION ALL SELECT merchant_id, 'Seasonal Naive', seasonal_naive FROM forecast_sheets
  UNION ALL SELECT merchant_id, 'SMA(3)', sma_3 FROM forecast_sheets
  UNION ALL SELECT merchant_id, 'WMA', wma FROM forecast_sheets
  UNION ALL SELECT merchant_id, 'SES', ses FROM forecast_sheets
  UNION ALL SELECT merchant_id, 'Holt', holt FROM forecast_sheets
  UNION ALL SELECT merchant_id, 'Holt-Winters', holt_winters FROM forecast_sheets
  UNION ALL SELECT merchant_id, 'SARIMA', sarima FROM forecast_sheets
)
SELECT merchant_id, model, CAST(12 AS INTEGER) AS expected,
       count(CASE WHEN f IS NOT NULL AND NOT CAST(f AS VARCHAR) ILIKE '%nan%' THEN 1 END) AS got
FROM long
GROUP BY merchant_id, model
HAVING count(f) > 0 AND count(CASE WHEN f IS NOT NULL AND NOT CAST(f AS VARCHAR) ILIKE '%nan%' THEN 1 END) <> 12
