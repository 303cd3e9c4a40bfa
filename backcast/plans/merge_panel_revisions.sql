-- Latest delivered version of each merchant month: greatest loaded_at, then
-- the greater revenue (nulls last); later columns only break exact ties.
WITH rows AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS date, merchant_id, region, vertical,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         orders, avg_order_value, marketing_spend, promo_month, seasonal_index,
         macro_index, mktg_rev_ratio, cac_per_order, loaded_at
  FROM merchant_months WHERE merchant_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY merchant_id, date
    ORDER BY loaded_at DESC, revenue DESC NULLS LAST, region DESC NULLS LAST,
             vertical DESC NULLS LAST, orders DESC NULLS LAST,
             avg_order_value DESC NULLS LAST, marketing_spend DESC NULLS LAST,
             promo_month DESC NULLS LAST, seasonal_index DESC NULLS LAST,
             macro_index DESC NULLS LAST, mktg_rev_ratio DESC NULLS LAST,
             cac_per_order DESC NULLS LAST) AS rn
  FROM rows
)
SELECT date, merchant_id, region, vertical, revenue, orders, avg_order_value,
       marketing_spend, promo_month, seasonal_index, macro_index, mktg_rev_ratio,
       cac_per_order, loaded_at
FROM ranked WHERE rn = 1
