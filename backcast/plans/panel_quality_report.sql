-- Data problems per non-null merchant of the raw feed.
WITH rows AS (
  SELECT * FROM merchant_months WHERE merchant_id IS NOT NULL
), months AS (
  SELECT merchant_id, date_trunc('month', date) AS month, count(DISTINCT (region, vertical, revenue, orders,
         avg_order_value, marketing_spend, promo_month, seasonal_index, macro_index,
         mktg_rev_ratio, cac_per_order, loaded_at, date)) AS n_versions
  FROM rows GROUP BY 1, 2
), per_month AS (
  SELECT merchant_id,
         count(*) AS n_present,
         sum(CASE WHEN n_versions >= 2 THEN 1 ELSE 0 END) AS n_repeated_months,
         date_diff('month', min(month), max(month)) + 1 AS span,
         sum(n_versions) AS n_versions
  FROM months GROUP BY merchant_id
), per_row AS (
  SELECT merchant_id,
         count(*) AS n_rows,
         sum(CASE WHEN revenue IS NULL OR isnan(revenue) THEN 1 ELSE 0 END) AS n_null_revenue,
         sum(CASE WHEN revenue <= 0 THEN 1 ELSE 0 END) AS n_nonpositive,
         sum(CASE WHEN day(date) <> 1 THEN 1 ELSE 0 END) AS n_offday,
         sum(CASE WHEN loaded_at > CAST(date_trunc('month', date) AS DATE) + INTERVAL 1 MONTH
                                   + INTERVAL 60 DAY THEN 1 ELSE 0 END) AS n_late
  FROM rows GROUP BY merchant_id
)
SELECT r.merchant_id, r.n_rows, r.n_rows - m.n_versions AS n_exact_repeats,
       m.n_repeated_months, m.span - m.n_present AS n_missing_months,
       r.n_null_revenue, r.n_nonpositive, r.n_offday, r.n_late
FROM per_row r JOIN per_month m USING (merchant_id)
