-- Rank of every baseline within its merchant by MAPE; missing values last,
-- ties (equal to 12 significant digits) by model order.
SELECT merchant_id, "Model", v AS value,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY CAST(printf('%.11e', v) AS DOUBLE) ASC NULLS LAST, model_order)
            AS INTEGER) AS rank
FROM (SELECT *, CASE WHEN NOT isnan("MAPE") THEN "MAPE" END AS v FROM baseline_leaderboard)
