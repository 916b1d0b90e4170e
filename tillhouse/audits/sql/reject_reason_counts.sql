-- uses: judged_orders
SELECT branch_id, reason, count(*) AS order_count, count(*) FILTER (reasons = reason) AS sole_count,
  count(*) / max(branch_orders) AS share
FROM (
  SELECT *, unnest(string_split(reasons, ',')) AS reason
  FROM (SELECT *, count(*) OVER (PARTITION BY branch_id) AS branch_orders FROM judged_orders)
)
WHERE reasons != ''
GROUP BY branch_id, reason
