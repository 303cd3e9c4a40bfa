-- Every feed row with its date floored to the month and NaN revenue as NULL.
SELECT merchant_id, CAST(date_trunc('month', date) AS DATE) AS date,
       CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
       marketing_spend, promo_month, macro_index
FROM merchant_months
