-- Regression inputs per month of each clean series: back-filled drivers and
-- revenue lags, eleven month flags, the target and the holdout flag.
, filled AS (
  SELECT merchant_id, date, revenue AS y,
         coalesce(marketing_spend, first_value(marketing_spend IGNORE NULLS) OVER w, 0) AS marketing_spend,
         coalesce(promo_month, first_value(promo_month IGNORE NULLS) OVER w, 0) AS promo_month,
         coalesce(macro_index, first_value(macro_index IGNORE NULLS) OVER w, 0) AS macro_index,
         coalesce(rev_lag1, first_value(rev_lag1 IGNORE NULLS) OVER w, 0) AS rev_lag1,
         coalesce(rev_lag12, first_value(rev_lag12 IGNORE NULLS) OVER w, 0) AS rev_lag12
  FROM lagged
  WINDOW w AS (PARTITION BY merchant_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), clean AS (
  SELECT merchant_id, min(date) AS first_month, count(*) AS n
  FROM dense GROUP BY merchant_id
  HAVING count(revenue) = count(*) AND count(*) >= 24
)
SELECT f.merchant_id, f.date, f.y, f.marketing_spend, f.promo_month, f.macro_index,
       f.rev_lag1, f.rev_lag12,
       CAST(month(f.date) = 2 AS INTEGER) AS m_2, CAST(month(f.date) = 3 AS INTEGER) AS m_3,
       CAST(month(f.date) = 4 AS INTEGER) AS m_4, CAST(month(f.date) = 5 AS INTEGER) AS m_5,
       CAST(month(f.date) = 6 AS INTEGER) AS m_6, CAST(month(f.date) = 7 AS INTEGER) AS m_7,
       CAST(month(f.date) = 8 AS INTEGER) AS m_8, CAST(month(f.date) = 9 AS INTEGER) AS m_9,
       CAST(month(f.date) = 10 AS INTEGER) AS m_10, CAST(month(f.date) = 11 AS INTEGER) AS m_11,
       CAST(month(f.date) = 12 AS INTEGER) AS m_12,
       date_diff('month', c.first_month, f.date) + 1 > c.n - 12 AS is_test
FROM filled f JOIN clean c USING (merchant_id)
