-- Rows of merchant M00012345, compared exactly, repeats kept.
SELECT merchant_id, date, revenue, loaded_at FROM merchant_months
WHERE merchant_id = 'M00012345'
