-- uses: utc_orders
WITH marked AS (
  SELECT *, dt > lag(dt) OVER (PARTITION BY branch_id ORDER BY dt) + INTERVAL 30 MINUTE AS opens
  FROM utc_orders
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY branch_id ORDER BY dt) AS session FROM marked
)
SELECT branch_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS order_count,
  sum(quantity)::BIGINT AS units
FROM numbered
GROUP BY branch_id, session
