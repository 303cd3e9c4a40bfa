-- Dense monthly series (first to last month) of merchants that never have two
-- rows in one month, with drivers and revenue one and twelve months earlier.
WITH prep AS (
  SELECT merchant_id,
         CAST(date_trunc('month', date) AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         marketing_spend, promo_month, macro_index
  FROM merchant_months
  WHERE merchant_id IS NOT NULL
), cells AS (
  SELECT merchant_id, date, count(*) AS n_rows, max(revenue) AS revenue,
         max(marketing_spend) AS marketing_spend, max(promo_month) AS promo_month,
         max(macro_index) AS macro_index
  FROM prep GROUP BY merchant_id, date
), spans AS (
  SELECT merchant_id, min(date) AS lo, max(date) AS hi
  FROM cells GROUP BY merchant_id HAVING max(n_rows) = 1
), months AS (
  SELECT s.merchant_id, CAST(g.d AS DATE) AS date
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS d) g
), dense AS (
  SELECT m.merchant_id, m.date, c.revenue, c.marketing_spend, c.promo_month, c.macro_index
  FROM months m LEFT JOIN cells c USING (merchant_id, date)
), lagged AS (
  SELECT d.*, a.revenue AS rev_lag1, b.revenue AS rev_lag12
  FROM dense d
  LEFT JOIN dense a ON a.merchant_id = d.merchant_id AND a.date = CAST(d.date - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN dense b ON b.merchant_id = d.merchant_id AND b.date = CAST(d.date - INTERVAL 12 MONTH AS DATE)
)
