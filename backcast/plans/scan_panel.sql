-- Every feed row with NaN doubles as NULL, the month of its date, and whether
-- it can be used (merchant, date and revenue present).
SELECT merchant_id, date, CAST(date_trunc('month', date) AS DATE) AS month, region, vertical,
       CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, orders,
       CASE WHEN isnan(avg_order_value) THEN NULL ELSE avg_order_value END AS avg_order_value,
       CASE WHEN isnan(marketing_spend) THEN NULL ELSE marketing_spend END AS marketing_spend,
       promo_month,
       CASE WHEN isnan(seasonal_index) THEN NULL ELSE seasonal_index END AS seasonal_index,
       CASE WHEN isnan(macro_index) THEN NULL ELSE macro_index END AS macro_index,
       CASE WHEN isnan(mktg_rev_ratio) THEN NULL ELSE mktg_rev_ratio END AS mktg_rev_ratio,
       CASE WHEN isnan(cac_per_order) THEN NULL ELSE cac_per_order END AS cac_per_order,
       loaded_at,
       merchant_id IS NOT NULL AND date IS NOT NULL
         AND revenue IS NOT NULL AND NOT isnan(revenue) AS valid
FROM merchant_months
