-- Status of every merchant's series: ok or the first reason it cannot be
-- backtested (duplicate_period, too_short, missing_target, fit_failed), with
-- the reason naming the month or model at fault.
WITH prep AS (
  SELECT merchant_id,
         CAST(date_trunc('month', date) AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM merchant_months
  WHERE merchant_id IS NOT NULL
), cells AS (
  SELECT merchant_id, date, count(*) AS n_rows, count(revenue) AS n_rev, max(revenue) AS revenue
  FROM prep GROUP BY merchant_id, date
), c AS (
  SELECT *,
         lag(date) OVER (PARTITION BY merchant_id ORDER BY date) AS prev,
         min(date) OVER (PARTITION BY merchant_id) AS first_month,
         date_diff('month', min(date) OVER (PARTITION BY merchant_id),
                   max(date) OVER (PARTITION BY merchant_id)) + 1 AS n_months
  FROM cells
), per AS (
  SELECT merchant_id, sum(n_rows) AS n_rows, any_value(n_months) AS n_months,
         min(date) FILTER (WHERE n_rows > 1) AS dup_month,
         arg_min(n_rows, date) FILTER (WHERE n_rows > 1) AS dup_rows,
         min(CASE WHEN prev IS NOT NULL AND date_diff('month', prev, date) > 1
                  THEN CAST(prev + INTERVAL 1 MONTH AS DATE) END) AS gap_month,
         min(CASE WHEN n_rev < n_rows THEN date END) AS null_month,
         min(CASE WHEN date_diff('month', first_month, date) + 1 <= n_months - 12 AND revenue <= 0
                  THEN date END) AS nonpos_month
  FROM c GROUP BY merchant_id
)
SELECT merchant_id,
       CASE WHEN dup_month IS NOT NULL THEN 'duplicate_period'
            WHEN n_months < 24 THEN 'too_short'
            WHEN least(gap_month, null_month) IS NOT NULL THEN 'missing_target'
            WHEN n_months - 12 < 24 OR nonpos_month IS NOT NULL THEN 'fit_failed'
            ELSE 'ok' END AS status,
       CASE WHEN dup_month IS NOT NULL THEN printf('month %s holds %d rows', dup_month, dup_rows)
            WHEN n_months < 24 THEN printf('span of %d months is under %d', n_months, 24)
            WHEN gap_month IS NOT NULL AND (null_month IS NULL OR gap_month <= null_month)
              THEN printf('month %s has no row', gap_month)
            WHEN null_month IS NOT NULL THEN printf('month %s has no revenue', null_month)
            WHEN n_months - 12 < 24
              THEN printf('Holt-Winters needs %d training months, has %d', 24, n_months - 12)
            WHEN nonpos_month IS NOT NULL
              THEN printf('Holt-Winters needs positive training revenue; month %s is not', nonpos_month)
       END AS reason,
       CAST(n_months AS INTEGER) AS n_months, CAST(n_rows AS BIGINT) AS n_rows
FROM per
