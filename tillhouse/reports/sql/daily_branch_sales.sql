-- uses: valid_sales, trading_days
WITH daily AS (
  SELECT branch_id, branch, date_key, count(*) AS n, sum(total) AS amount
  FROM valid_sales SEMI JOIN trading_days USING (date_key)
  GROUP BY ALL
), grid AS (
  SELECT *, unnest((SELECT list(date_key) FROM trading_days)) AS date_key
  FROM (SELECT DISTINCT branch_id, branch FROM daily)
)
SELECT branch_id, date_key, branch, coalesce(n, 0) AS sale_count, coalesce(amount, 0) AS revenue,
  sum(revenue) OVER in_time AS running_revenue,
  (sum(revenue) OVER last_week)::DOUBLE / count(*) OVER last_week AS week_average
FROM grid LEFT JOIN daily USING (branch_id, branch, date_key)
WINDOW in_time AS (PARTITION BY branch_id ORDER BY date_key),
  last_week AS (PARTITION BY branch_id ORDER BY date_key ROWS 6 PRECEDING)
