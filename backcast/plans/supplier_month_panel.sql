-- Supplier-month panel from order lines (1996-2000), a supplier standing in
-- for a merchant; money summed as two-place decimals.
WITH lines AS (
  SELECT l_suppkey, l_orderkey,
         CAST(date_trunc('month', l_shipdate) AS DATE) AS date,
         CAST(l_extendedprice AS DECIMAL(12,2)) AS price,
         CAST(l_discount AS DECIMAL(3,2)) AS disc
  FROM lineitem
  WHERE l_shipdate >= DATE '1996-01-01' AND l_shipdate < DATE '2001-01-01'
), monthly AS (
  SELECT l_suppkey, date,
         sum(price * (1 - disc)) AS rev,
         sum(price * disc) AS spend,
         count(DISTINCT l_orderkey) AS n_orders,
         CASE WHEN sum(disc) > 0.055 * count(*) THEN 1 ELSE 0 END AS promo
  FROM lines GROUP BY l_suppkey, date
), totals AS (
  SELECT date, sum(rev) AS total FROM monthly GROUP BY date
), indices AS (
  SELECT date,
         12 * CAST(sum(total) OVER (PARTITION BY month(date)) AS DOUBLE)
            / CAST(sum(total) OVER () AS DOUBLE) AS seasonal_index,
         60 * CAST(total AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) AS macro_index
  FROM totals
)
SELECT m.date,
       printf('M%03d', m.l_suppkey) AS merchant_id,
       r.r_name AS region,
       printf('V%d', m.l_suppkey % 5) AS vertical,
       CAST(m.rev AS DOUBLE) AS revenue,
       m.n_orders AS orders,
       CAST(m.rev AS DOUBLE) / m.n_orders AS avg_order_value,
       CAST(m.spend AS DOUBLE) AS marketing_spend,
       m.promo AS promo_month,
       i.seasonal_index,
       i.macro_index,
       CAST(m.spend AS DOUBLE) / CAST(m.rev AS DOUBLE) AS mktg_rev_ratio,
       CAST(m.spend AS DOUBLE) / m.n_orders AS cac_per_order
FROM monthly m
JOIN indices i ON i.date = m.date
JOIN supplier s ON s.s_suppkey = m.l_suppkey
JOIN nation n ON n.n_nationkey = s.s_nationkey
JOIN region r ON r.r_regionkey = n.n_regionkey
