-- uses: utc_orders, trading_days
WITH daily AS (
  SELECT branch_id, sale_day, count(*) AS n
  FROM utc_orders SEMI JOIN trading_days USING (sale_day)
  GROUP BY ALL
), grid AS (
  SELECT *, unnest((SELECT list(sale_day) FROM trading_days)) AS sale_day
  FROM (SELECT DISTINCT branch_id FROM daily)
), counted AS (
  SELECT branch_id, sale_day, coalesce(n, 0) AS order_count,
    median(order_count) OVER (PARTITION BY branch_id, isodow(sale_day)) AS usual
  FROM grid LEFT JOIN daily USING (branch_id, sale_day)
)
SELECT branch_id, strftime(sale_day, '%Y%m%d')::INTEGER AS date_key, order_count, usual,
  median(abs(order_count - usual)) OVER (PARTITION BY branch_id, isodow(sale_day)) AS spread,
  CASE WHEN order_count > usual + 5 * greatest(spread, 1) THEN 'high'
       WHEN order_count < usual - 5 * greatest(spread, 1) THEN 'low' ELSE 'normal' END AS verdict
FROM counted
