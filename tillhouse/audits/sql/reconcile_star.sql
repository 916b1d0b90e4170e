-- A star that was just built has every order once, with its stored values.
-- uses: judged_orders
SELECT date_key // 100 AS month, count(*) AS orders,
  count(*) FILTER (reasons = '') AS facts, count(*) FILTER (reasons != '') AS rejects,
  0::BIGINT AS missing, 0::BIGINT AS surplus, 0::BIGINT AS stale
FROM judged_orders
GROUP BY 1
