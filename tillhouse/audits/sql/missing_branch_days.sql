-- uses: trading_days, utc_orders
WITH absent AS (
  SELECT *, sale_day - (row_number() OVER (PARTITION BY branch_id ORDER BY sale_day))::INTEGER AS run
  FROM (SELECT *, unnest((SELECT list(sale_day) FROM trading_days)) AS sale_day FROM nds_branch)
  ANTI JOIN utc_orders USING (branch_id, sale_day)
)
SELECT branch_id, min(sale_day) AS first_day, max(sale_day) AS last_day,
  count(*)::INTEGER AS day_count, branch
FROM absent
GROUP BY branch_id, branch, run
