-- uses: valid_sales
WITH weekly AS (
  SELECT productline_id, date_trunc('week', dt)::DATE AS week_start, sum(total) AS revenue
  FROM valid_sales
  GROUP BY ALL
)
SELECT w.productline_id, w.week_start, isoyear(w.week_start)::INTEGER AS year,
  week(w.week_start)::INTEGER AS week_number, w.revenue, coalesce(p.revenue, 0) AS previous_revenue,
  w.revenue::DOUBLE / p.revenue::DOUBLE AS growth_factor,
  (rank() OVER (PARTITION BY w.week_start ORDER BY w.revenue DESC))::INTEGER AS revenue_rank
FROM weekly w
LEFT JOIN weekly p ON p.productline_id = w.productline_id AND p.week_start = w.week_start - 7
