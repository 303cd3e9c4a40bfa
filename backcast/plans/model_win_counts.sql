-- Merchants won by each baseline under MAPE (winless ones with 0) and their
-- share of all merchants with a winner.
WITH best AS (
  SELECT merchant_id, "Model" FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY CAST(printf('%.11e', "MAPE") AS DOUBLE), model_order) AS rn
    FROM baseline_leaderboard WHERE "MAPE" IS NOT NULL AND NOT isnan("MAPE")
  ) WHERE rn = 1
), models AS (
  SELECT * FROM (VALUES ('Naive', 1), ('Seasonal Naive', 2), ('SMA(3)', 3), ('WMA(1,2,3)', 4))
    AS t("Model", model_order)
), wins AS (
  SELECT "Model", count(*) AS wins FROM best GROUP BY "Model"
), counted AS (
  SELECT m."Model", CAST(coalesce(w.wins, 0) AS BIGINT) AS wins
  FROM models m LEFT JOIN wins w USING ("Model")
)
SELECT "Model", wins,
       CASE WHEN sum(wins) OVER () > 0 THEN CAST(wins AS DOUBLE) / sum(wins) OVER () END AS share
FROM counted
