-- uses: valid_sales, trading_days
SELECT *, sale_count / if(day IN (1, 7), 12, 13) AS sales_per_day,
  sale_count = max(sale_count) OVER (PARTITION BY branch_id, day) AS peak
FROM (
  SELECT branch_id, isodow(dt)::INTEGER AS day, hour(dt)::INTEGER AS hour, count(*) AS sale_count,
    sum(total) AS revenue
  FROM valid_sales SEMI JOIN trading_days USING (date_key)
  GROUP BY ALL
)
